"""Streaming upserts from the delivery feed into the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, DELETION_MARKER, MatchConfig
from placelink.operators.feed import latest_deliveries, filter_valid_deliveries
from placelink.operators.joins import lookup_join
from placelink.operators.prepare import (
    with_pairing_columns,
    filter_coordinates,
    with_surrogate_keys,
    survivor_order,
)
from placelink.operators.ranking import first_row_per_group
from placelink.schemas import STORE_LIST
from placelink.sources.sinks import KeyedTable
from placelink.sources.warehouse import Warehouse
from placelink.streaming.inbox import (
    batch_run_name,
    consume_deliveries,
    process_available_batches,
)

_SURVIVOR_KEY = ("source", "name_hash", "geohash_1200m")
_SURVIVOR_VALUES = ("generated_id", "original_id", "name", "latitude", "longitude")


def upsert_latest_stores(warehouse: Warehouse, feed: DataFrame) -> KeyedTable:
    """Upsert the latest record for each store. Duplicate or out-of-order changes never overwrite a newer one."""
    job = "latest_stores"
    latest_table = KeyedTable(warehouse.table("source", job), latest_deliveries)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deletion_flag = (
            F.col("name").eqNullSafe(DELETION_MARKER).alias("marked_for_deletion")
        )
        latest_table.upsert(
            batch_df.select("source", *STORE_LIST.names, "delivery_id", deletion_flag),
            batch_run_name(job, batch_id),
        )

    process_available_batches(warehouse, job, feed, process_batch)
    return latest_table


def upsert_survivors(
    warehouse: Warehouse, feed: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> KeyedTable:
    """Deduplicate and upsert incoming stores. A later duplicate can replace the surviving record."""
    job = "prepared_survivors"
    survivors_table = KeyedTable(warehouse.table("raw", job), _select_survivors)

    def process_batch(batch_df: DataFrame, run_name: str) -> None:
        prepared_df = with_surrogate_keys(
            with_pairing_columns(
                filter_coordinates(filter_valid_deliveries(batch_df)), config
            )
        )
        survivors_table.upsert(
            prepared_df.selectExpr(
                *_SURVIVOR_KEY, *_SURVIVOR_VALUES, "1L AS deliveries"
            ),
            run_name,
        )

    consume_deliveries(warehouse, job, feed, process_batch)
    return survivors_table


def _select_survivors(rows: DataFrame) -> DataFrame:
    """Return the surviving record of each duplicate group, with the group's total delivery count."""
    survivors = first_row_per_group(
        rows.drop("deliveries"), _SURVIVOR_KEY, survivor_order("original_id")
    )
    totals = rows.groupBy(*_SURVIVOR_KEY).agg(F.sum("deliveries").alias("deliveries"))
    return lookup_join(survivors, totals, _SURVIVOR_KEY)
