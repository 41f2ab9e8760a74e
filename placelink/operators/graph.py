"""Connected components and greedy one-to-one assignment over edge lists."""

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.operators.joins import lookup_join
from placelink.operators.ranking import Order, number_rows
from placelink.runtime import materialize

# Maximum number of edges that a task holds in memory or processes as one group.
MAX_EDGES_PER_TASK = 500_000

# Number of pairs in a task's lookahead window during assignment.
_PAIR_WINDOW_SIZE = 2048

# Pickle the task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_components(
    rows: DataFrame, key: str, edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` label shared by all rows whose ``key`` is connected through ``edges``.

    ``edges`` has two string key columns. Each component is labelled with the key of one of its members.
    """
    labels = connected_components(edges, task_links).toDF(key, "component")
    return rows.join(labels, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every key connected to another. Keys may be string, binary or numeric.

    Each iteration contracts every task's local subgraph into root nodes, then connects the roots
    assigned to the same node by different tasks. Roots are chosen in a new random order each time, which
    shrinks the graph by a constant factor, so a chain of n nodes takes about log n iterations
    (randomised contraction: Boegeholz, Brand and Todor 2020).
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    node_window = Window.partitionBy("node").orderBy("root")
    parent_mappings, edge_count = [], edges.count()
    for seed in count():
        roots = _compute_local_roots(
            edges, seed, math.ceil(edge_count / task_links), task_links
        )
        roots = roots.withColumns(
            {
                "parent": F.first("root").over(node_window),
                "nth": F.row_number().over(node_window),
            }
        )
        roots = materialize(roots)
        parent_mappings.append(roots.filter("nth = 1").select("node", "parent"))
        edges = roots.filter("root != parent").selectExpr("root AS a", "parent AS b")
        if not (edge_count := edges.count()):
            return reduce(_compress_paths, reversed(parent_mappings)).toDF(
                "node", "component"
            )
        edges = edges.distinct()


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by new edges and return each node's root, the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def greedy_assignment(
    pairs: DataFrame,
    left: str,
    right: str,
    order: Order,
    task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return a one-to-one matching, accepting each pair in ``order`` unless either key is already assigned.

    ``left`` and ``right`` name string key columns with disjoint values, and ``order`` must be a total order.
    Connected components are processed independently. Each iteration resolves the first ``task_links`` pairs
    of every component, which covers nearly all components in full, then drops the remaining pairs
    that use an assigned key.
    """
    pairs = materialize(pairs)
    pending = materialize(
        with_components(pairs, left, pairs.select(left, right), task_links)
    )
    accepted = []
    while True:
        numbered = number_rows(pending, ["component", *order], "_turn")
        component_offsets = numbered.groupBy("component").agg(
            F.min("_turn").alias("_first_turn")
        )
        numbered = lookup_join(numbered, component_offsets, ["component"])
        is_in_batch = F.expr(f"_turn - _first_turn < {task_links}")
        # A slice groups components that start in the same block of task_links rows, so it has under 2 * task_links pairs.
        batch = numbered.filter(is_in_batch).withColumn(
            "_slice", F.expr(f"_first_turn DIV {task_links}")
        )
        assigned = batch.groupBy("_slice").applyInArrow(
            lambda rows: _assign_pairs_greedily(rows, left, right), batch.schema
        )
        accepted.append(materialize(assigned.select(*pairs.columns)))

        pending = numbered.filter(~is_in_batch).select(*pending.columns)
        for key in (left, right):
            pending = lookup_join(pending, accepted[-1].select(key), [key], "left_anti")
        pending = materialize(pending)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, accepted)


def _compute_local_roots(
    edges: DataFrame, seed: int, num_partitions: int, task_links: int
) -> DataFrame:
    """Return each ``node`` with its local ``root`` in every edge chunk that contains it."""
    endpoints = [
        f"struct(xxhash64({column}, {seed}) AS rank, {column} AS node)"
        for column in ("a", "b")
    ]
    ranked = edges.selectExpr(
        f"greatest({', '.join(endpoints)}) AS high",
        f"least({', '.join(endpoints)}) AS low",
    )
    ranked = ranked.select("high.*", "low.*").toDF(
        "high_rank", "high", "low_rank", "low"
    )
    # Range partitioning usually colocates a node's edges but still splits those of high-degree nodes.
    partitioned = (
        ranked.repartitionByRange(num_partitions, "high_rank", "low_rank")
        if num_partitions > 1
        else ranked.repartition(1)
    )
    key_type = edges.schema["a"].dataType.simpleString()
    sorted_edges = partitioned.sortWithinPartitions("high_rank", "low_rank")
    return sorted_edges.mapInArrow(
        partial(_contract_edge_chunks, task_links), f"node {key_type}, root {key_type}"
    )


def _contract_edge_chunks(
    task_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= task_links:
            yield _contract_edges(buffer[:task_links])
            buffer = buffer[task_links:]
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node reachable within that chunk."""
    endpoints = pa.concat_arrays(
        [*edges["high"].chunks, *edges["low"].chunks]
    ).dictionary_encode()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[endpoints.indices] = np.concatenate([edges["high_rank"], edges["low_rank"]])
    rank_order = np.argsort(rank, kind="stable")
    nodes = endpoints.dictionary.take(rank_order)
    high, low = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(union_components(np.arange(len(nodes)), high, low)),
        }
    )


def _compress_paths(later: DataFrame, earlier: DataFrame) -> DataFrame:
    ancestors = later.toDF("parent", "ancestor")
    return earlier.join(ancestors, "parent", "left").selectExpr(
        "node", "coalesce(ancestor, parent) AS parent"
    )


def _assign_pairs_greedily(pairs: pa.Table, left: str, right: str) -> pa.Table:
    """Return a slice's accepted pairs. Among pairs with unassigned keys, each round accepts those first for both keys."""
    pairs = pairs.sort_by("_turn")
    keys = pa.concat_arrays(
        [*pairs[left].chunks, *pairs[right].chunks]
    ).dictionary_encode()
    endpoints = keys.indices.to_numpy().reshape(2, -1)
    is_assigned = np.zeros(len(keys.dictionary), bool)
    is_accepted = np.zeros(len(pairs), bool)
    for pending in np.array_split(
        np.arange(len(pairs)), math.ceil(len(pairs) / _PAIR_WINDOW_SIZE)
    ):
        while len(pending := pending[~is_assigned[endpoints[:, pending]].any(axis=0)]):
            selected = pending[
                np.intersect1d(
                    *(
                        np.unique(side_keys, return_index=True)[1]
                        for side_keys in endpoints[:, pending]
                    )
                )
            ]
            is_accepted[selected] = is_assigned[endpoints[:, selected]] = True
    return pairs.filter(is_accepted)
