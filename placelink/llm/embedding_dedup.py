"""Near-duplicate detection for embeddings: lattice LSH generates candidate pairs, verified by float64 cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.llm.buckets import (
    deal_into_tiles,
    iter_matching_pairs,
    with_component_ids,
    rebatch_by_tile,
)
from placelink.llm.lattice import LatticeHash
from placelink.operators.graph import union_components
from placelink.operators.joins import lookup_join
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import materialize

MIN_COSINE = 0.95

# Cells are split into parts of about this many vectors.
PART_ROWS = 1024

# Number of vectors that a task hashes per batch.
_HASH_BATCH_ROWS = 1024


def find_embedding_groups(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = MIN_COSINE,
    hashing: LatticeHash = LatticeHash(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows matched with a similarity of at least ``min_cosine``, and ``component_id``
    is the smallest id in the row's connected component. Pairs below the threshold never match; ``hashing``
    controls the small false negative rate. Other input columns are ignored.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of
    different dimensions never match each other. Identical vectors, including duplicate rows, always match
    and are searched only once. Null ids sort last. Empty input returns an empty result.
    """
    is_finite = F.forall(
        vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = is_finite & F.exists(vector_column, lambda x: x != 0)
    digest = F.when(is_valid, F.unhex(F.md5(F.col(vector_column).cast("string"))))
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).alias("vector"),
        digest.alias("digest"),
    )

    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    hashed_schema = f"{distinct_vectors.schema.toDDL()}, cells array<long>"
    hashed = distinct_vectors.mapInArrow(
        partial(_add_cells, hashing, min_cosine), hashed_schema
    )
    nodes = materialize(hashed.withColumn("node", F.monotonically_increasing_id()))

    tiles = deal_into_tiles(
        _assign_candidate_cells(nodes).join(
            nodes.select("node", "vector", "copies", "cells"), "node"
        ),
        part_rows,
    )
    verify_pairs = partial(_link_tiles, hashing.tables, min_cosine)
    links = materialize(
        tiles.mapInArrow(verify_pairs, "node long, root long, partners long")
    )

    components = with_component_ids(
        nodes.drop("vector", "cells"), links.select("node", "root")
    )
    match_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        rows.drop("vector"),
        components.join(match_counts, "node", "left"),
        ["digest"],
        "left",
    ).select(
        F.col("id").alias(id_column),
        F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _assign_candidate_cells(nodes: DataFrame) -> DataFrame:
    """Assign each vector to the cells where it must be compared. Single-vector cells, the majority, are skipped.

    Near-duplicates share dozens of cells. A vector's ``anchor`` is its largest cell, and vectors with the same
    anchor are compared only there. In any other cell, those with the most frequent anchor are marked passive.
    """
    memberships = nodes.select("node", F.explode("cells").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    anchor = F.max(F.struct("size", "bucket")).over(Window.partitionBy("node"))[
        "bucket"
    ]
    candidates = materialize(
        lookup_join(memberships, bucket_sizes, ["bucket"]).withColumn("anchor", anchor)
    )

    anchor_counts = (
        candidates.filter("anchor != bucket")
        .groupBy("bucket", "anchor")
        .agg(F.count("*").alias("passive_rows"))
    )
    top_anchors = first_row_per_group(
        anchor_counts, ["bucket"], [F.desc("passive_rows"), "anchor"]
    )
    assignments = lookup_join(
        candidates,
        top_anchors.withColumnRenamed("anchor", "commonest"),
        ["bucket"],
        "left",
    )
    assignments = assignments.fillna(0, "passive_rows").selectExpr(
        "* EXCEPT (size, commonest)",
        "anchor <=> commonest AS is_passive",
        "size - passive_rows AS active_rows",
    )
    return assignments.filter("active_rows > 0")


def _add_cells(
    hashing: LatticeHash, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_ROWS):
            for rows, units in _group_by_dimension(
                batch[start : start + _HASH_BATCH_ROWS]
            ):
                cells = hashing.cells(units, min_cosine)
                offsets = np.arange(0, cells.size + 1, cells[0].size, dtype=np.int32)
                yield rows.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                )


def _link_tiles(
    tables: int, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one row per vector and tile, with its match count and component root within that tile."""
    for tiles in rebatch_by_tile(batches):
        for rows, units in _group_by_dimension(tiles):
            cells = rows["cells"].flatten().to_numpy().reshape(len(rows), tables, -1)
            buckets, anchors, copies = (
                rows[column].to_numpy() for column in ("bucket", "anchor", "copies")
            )
            roots = np.arange(len(rows))
            match_counts = np.zeros(len(rows), np.int64)
            for left, right in iter_matching_pairs(
                rows, partial(_meets_min_cosine, units, min_cosine)
            ):
                is_canonical_cell = (
                    _canonical_pair_cells(cells, anchors, left, right) == buckets[left]
                )
                left = left[is_canonical_cell]
                right = right[is_canonical_cell]
                np.add.at(match_counts, left, copies[right])
                np.add.at(match_counts, right, copies[left])
                roots = union_components(roots, left, right)
            links = pa.record_batch(
                {
                    "node": rows["node"],
                    "root": rows["node"].take(roots),
                    "partners": match_counts,
                }
            )
            yield links.filter(match_counts > 0)


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, preserving order, and yield each group with its L2-normalized vectors."""
    dimensions = pc.list_value_length(rows["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        group = rows.filter(dimensions == dimension)
        vectors = (
            group["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Rescale first, since squaring very large or very small elements would overflow or underflow.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield group, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _meets_min_cosine(
    units: np.ndarray, min_cosine: float, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return units[left] @ units[right].mT >= min_cosine


def _canonical_pair_cells(
    cells: np.ndarray, anchors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the single cell in which each pair is counted: its common anchor, or else its first shared cell."""
    canonical_cells = anchors[left]
    pending = np.flatnonzero(canonical_cells != anchors[right])
    for table, position in np.ndindex(cells.shape[1:]):
        if not len(pending):
            break
        canonical_cells[pending] = cells[left[pending], table, position]
        pending = pending[
            (cells[right[pending], table] != canonical_cells[pending, None]).all(axis=1)
        ]
    return canonical_cells
