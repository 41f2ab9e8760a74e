"""Process the change feed, in which both sources deliver a full row for each changed store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import (
    DEFAULT_CONFIG,
    DELETION_MARKER,
    GI,
    SOURCES,
    TH,
    MatchConfig,
)
from placelink.functions.geo import haversine_meters
from placelink.functions.times import hours_between, timestamp_literal
from placelink.operators.prepare import with_pairing_columns
from placelink.operators.ranking import first_row_per_group, with_previous
from placelink.operators.sieve import BloomFilter, bloom_filter_join

STORE_KEY = ("id", "source")


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with a known source and a non-null store ID."""
    return feed.filter(_is_valid())


def invalid_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with a null or unknown source, or a null store ID."""
    return feed.filter(~F.coalesce(_is_valid(), F.lit(False)))


def list_batch_numbers(feed: DataFrame) -> list[int]:
    """Return the feed's distinct batch numbers (one per night) in ascending order."""
    return sorted(row.batch_no for row in feed.select("batch_no").distinct().collect())


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each store, by event time rather than arrival time."""
    return first_row_per_group(
        filter_valid_deliveries(feed),
        STORE_KEY,
        [F.desc_nulls_last("updated_at"), F.desc("delivery_id")],
    )


def apply_feed(stores: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the source-tagged stores, replacing all of a store's rows with its latest delivery.

    ``delivery_id`` identifies the delivery a row came from, and is null for rows unaffected by the feed.
    """
    delivered_keys = filter_valid_deliveries(feed).select(*STORE_KEY).distinct()
    unchanged = bloom_filter_join(stores, delivered_keys, STORE_KEY, "left_anti")
    latest = latest_deliveries(feed).select(*stores.columns, "delivery_id")
    return unchanged.unionByName(latest, allowMissingColumns=True)


def get_affected_rows(stores: DataFrame, feed: DataFrame, batch_no: int) -> DataFrame:
    """Return all versions of a batch's stores up to and including that batch, covering every location it affects."""
    deliveries = filter_valid_deliveries(feed).filter(F.col("batch_no") <= batch_no)
    delivered_keys = (
        deliveries.filter(F.col("batch_no") == batch_no).select(*STORE_KEY).distinct()
    )
    return bloom_filter_join(
        stores.unionByName(deliveries.select(*stores.columns)),
        delivered_keys,
        STORE_KEY,
        "left_semi",
    )


def detect_store_edits(
    feed: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each delivery with the store's previous one to detect renames, moves and out-of-order arrivals."""
    tracked_columns = [
        "delivery_id",
        "name_cleaned",
        "latitude",
        "longitude",
        "geohash_150m",
    ]
    deliveries = with_pairing_columns(
        filter_valid_deliveries(feed).distinct(), config
    ).select(*STORE_KEY, "updated_at", *tracked_columns)
    lagged = with_previous(
        deliveries,
        STORE_KEY,
        [F.asc_nulls_first("updated_at"), "delivery_id"],
        tracked_columns,
    )
    changed_cell = F.col("geohash_150m") != F.col("previous.geohash_150m")
    meters = haversine_meters(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    return lagged.filter(F.isnotnull("previous")).select(
        "delivery_id",
        "source",
        "id",
        F.col("previous.delivery_id").alias("previous_delivery_id"),
        F.expr("name_cleaned IS DISTINCT FROM previous.name_cleaned").alias("renamed"),
        F.when(changed_cell.isNotNull(), meters).alias("moved_meters"),
        changed_cell.alias("changed_cell"),
        F.expr("previous.delivery_id > delivery_id").alias("out_of_order"),
    )


def compute_feed_latency(
    feed: DataFrame, loaded_at: Mapping[int, datetime], late_hours: float = 24
) -> DataFrame:
    """Compute delivery latency per source and batch. ``loaded_at`` maps each batch number to its load timestamp."""
    load_times = (
        F.when(F.col("batch_no") == batch, timestamp_literal(ts))
        for batch, ts in loaded_at.items()
    )
    delay = hours_between(
        "updated_at", F.coalesce(*load_times, F.lit(None).cast("timestamp"))
    )
    deliveries = (
        filter_valid_deliveries(feed)
        .select("delivery_id", "source", "batch_no", delay.alias("delay"))
        .distinct()
    )
    return deliveries.groupBy("source", "batch_no").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.isnull("delay")).alias("undated"),
        F.count_if(F.col("delay") > late_hours).alias("late"),
        F.avg("delay").alias("avg_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
    )


def get_deletion_requests(feed: DataFrame) -> DataFrame:
    """Return ``id``, ``source`` and ``requested_at`` for stores whose latest delivery is a deletion request."""
    is_deletion = F.col("name") == DELETION_MARKER
    deletions = latest_deliveries(
        BloomFilter.of(feed.filter(is_deletion), STORE_KEY).passing(feed)
    ).filter(is_deletion)
    return deletions.selectExpr(*STORE_KEY, "updated_at AS requested_at")


def find_pending_deletions(dimension: DataFrame, feed: DataFrame) -> DataFrame:
    """Return dimension rows for stores whose latest delivery is a deletion request. Loads do not apply deletions."""
    source_ids = explode_source_ids(
        dimension, "store_id", "store_name", "record_status"
    )
    return bloom_filter_join(source_ids, get_deletion_requests(feed), STORE_KEY)


def explode_source_ids(stores: DataFrame, *columns: str) -> DataFrame:
    """Unpivot dimension or history rows to one row per ``source`` and non-null ``id``, retaining ``columns``."""
    stack_expr = (
        f"stack(2, '{GI}', gi_original_id, '{TH}', th_original_id) AS (source, id)"
    )
    return stores.selectExpr(*columns, stack_expr).filter(F.isnotnull("id"))


def _is_valid() -> Column:
    return F.col("source").isin(*SOURCES) & F.isnotnull("id")
