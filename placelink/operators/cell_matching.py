"""Single-shuffle matching for rules that never pair stores across geohash cells.

Both stores in a pair share a cell, and each key encodes its cell, so the task that joins a cell can also
select its best matches and identify its unmatched stores.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import GI_ONLY, MATCHED, TH_ONLY, MatchConfig
from placelink.operators.joins import TILE_PAIRS, TILE_ROWS
from placelink.operators.matching import match_order
from placelink.operators.pairing import outer_cell_join, score_pairs
from placelink.operators.prepare import Prepared

# Pickle the task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_cross_task_cells(prepared: Prepared) -> DataFrame:
    """Return the cells a single task cannot resolve: those larger than a tile or containing a GI store with a null key.

    All GI stores with a null key compete for a single match, regardless of their cell.
    """
    gi_df = prepared.gi.selectExpr(
        "geohash_1200m", "true AS is_gi", "generated_id IS NULL AS lacks_key"
    )
    pair_count_sql = "count_if(is_gi) * count_if(NOT is_gi)"
    return (
        gi_df.union(prepared.th.selectExpr("geohash_1200m", "false", "false"))
        .groupBy("geohash_1200m")
        .agg(
            F.expr(
                f"any(lacks_key) OR count(*) > {TILE_ROWS} OR {pair_count_sql} > {TILE_PAIRS} AS is_entangled"
            )
        )
        .filter("is_entangled")
        .select("geohash_1200m")
    )


def match_within_cells(
    prepared: Prepared, config: MatchConfig, store_filter: Column | None = None
) -> DataFrame:
    """Return the best matches, plus unmatched stores as pairs with one side null, each with its ``record_status``.

    The input must exclude the cells returned by ``find_cross_task_cells``. If ``store_filter`` is given,
    at least one store in each pair must satisfy it.
    """
    pairs_df = score_pairs(
        outer_cell_join(prepared.gi, prepared.th, config, store_filter), config
    )
    pairs_df = pairs_df.withColumn(
        "record_status", F.when(F.col("match_score") > config.threshold, MATCHED)
    )
    # Either side can be null in the output.
    schema = pairs_df.schema.toNullable()
    resolved_df = pairs_df.sortWithinPartitions("cell", *match_order()).mapInArrow(
        _resolve_cell_batches, schema
    )
    return resolved_df.filter("left_is_touched OR right_is_touched")


def _resolve_cell_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve complete cells, buffering the last cell of each batch because it may continue in the next."""
    pending = []
    for batch in filter(len, batches):
        last_cell_start = pc.index(batch["cell"], batch["cell"][-1]).as_py()
        if last_cell_start or pending and pending[-1]["cell"][-1] != batch["cell"][-1]:
            yield from _resolve_cells(
                pa.Table.from_batches([*pending, batch[:last_cell_start]])
            )
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield from _resolve_cells(pa.Table.from_batches(pending))


def _resolve_cells(pairs: pa.Table) -> list[pa.RecordBatch]:
    """Return the best matches and unmatched stores for complete cells. Each cell's pairs must be sorted best first."""
    results = [
        matches := _first_row_per_key(
            pairs.filter(pairs["record_status"].is_valid()), "left_generated_id"
        )
    ]
    for side, status in (("left_", GI_ONLY), ("right_", TH_ONLY)):
        stores = pairs.select(
            [column for column in pairs.column_names if column.startswith(side)]
        )
        is_matched = pc.is_in(
            stores[f"{side}generated_id"],
            matches[f"{side}generated_id"],
            skip_nulls=True,
        )
        unmatched = _first_row_per_key(
            stores.filter(pc.and_not(stores[f"{side}row"].is_valid(), is_matched)),
            f"{side}row",
        )
        results.append(
            unmatched.append_column("record_status", pa.repeat(status, len(unmatched)))
        )
    return pa.concat_tables(results, promote_options="permissive").to_batches()


def _first_row_per_key(table: pa.Table, key: str) -> pa.Table:
    encoded_keys = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
    return table.take(np.unique(encoded_keys, return_index=True)[1])
