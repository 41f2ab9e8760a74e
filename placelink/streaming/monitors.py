"""Streaming monitors for the volume, completeness and freshness of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import SOURCES
from placelink.functions.geo import USABLE, position_status
from placelink.functions.names import is_blank
from placelink.functions.times import utc_hour
from placelink.quality.freshness import aggregate_activity, find_freshness_gaps
from placelink.runtime import materialize
from placelink.sources.sinks import KeyedTable
from placelink.sources.table import Table
from placelink.sources.warehouse import Warehouse
from placelink.streaming.inbox import (
    batch_run_name,
    consume_deliveries,
    process_available_batches,
)

_HOUR_KEY = ("source", "hour_start")


def track_hourly_quality(warehouse: Warehouse, feed: DataFrame) -> KeyedTable:
    """Count deliveries and quality issues per source and hour; late rows count toward their event-time hour."""
    job = "hourly_feed_quality"
    metrics_table = KeyedTable(warehouse.table("etl", job), _aggregate_hourly_metrics)
    consume_deliveries(
        warehouse,
        job,
        feed,
        lambda batch_df, run_name: metrics_table.upsert(
            _delivery_metrics(batch_df), run_name
        ),
    )
    return metrics_table


def track_freshness_gaps(warehouse: Warehouse, stores: DataFrame) -> Table:
    """Maintain a table of freshness gaps in a stream of source-tagged rows; late rows update the gaps.

    The streaming state is two timestamps per source and day, so it grows with days, not row count.
    """
    table = warehouse.table("etl", "freshness_gaps")

    def write_gaps(activity_df: DataFrame, batch_id: int) -> None:
        # Materialize even when a replay skips the write; otherwise the batch's state would not be committed.
        table.replace(
            materialize(find_freshness_gaps(activity_df)),
            batch_run_name(table.name, batch_id),
        )

    process_available_batches(
        warehouse, table.name, aggregate_activity(stores), write_gaps, mode="complete"
    )
    return table


def _delivery_metrics(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's source and hour, with a 0/1 indicator per metric."""
    metric_conditions = {
        "deliveries": F.lit(True),
        "null_ids": F.isnull("id"),
        "missing_names": is_blank("name"),
        "unusable_positions": position_status() != USABLE,
    }
    return deliveries.select(
        F.when(F.col("source").isin(*SOURCES), F.col("source"))
        .otherwise("OTHER")
        .alias("source"),
        utc_hour("updated_at").alias("hour_start"),
        *(
            condition.cast("long").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def _aggregate_hourly_metrics(tallies: DataFrame) -> DataFrame:
    sums = (
        F.sum(column).alias(column)
        for column in tallies.columns
        if column not in _HOUR_KEY
    )
    return tallies.groupBy(*_HOUR_KEY).agg(*sums)
