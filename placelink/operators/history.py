"""Store dimension history (SCD Type 2): validity intervals, point-in-time joins and stable keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.functions.keys import UNKNOWN_STORE_IDS
from placelink.functions.times import timestamp_literal
from placelink.operators.feed import (
    STORE_KEY,
    explode_source_ids,
    filter_valid_deliveries,
)
from placelink.operators.graph import with_components
from placelink.operators.joins import Tiles, lookup_join
from placelink.operators.sieve import BloomFilter, bloom_filter_join
from placelink.runtime import materialize

HISTORY_COLUMNS = (
    "store_id",
    "store_name",
    "latitude",
    "longitude",
    "gi_original_id",
    "th_original_id",
    "match_score",
    "record_status",
    "change_type",
)


def build_history_entries(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Build the history entries for a run. They have no end timestamp, which keeps the history append-only."""
    return changes.select(
        *HISTORY_COLUMNS, timestamp_literal(as_of).alias("valid_from")
    )


def build_dimension_history(entries: DataFrame) -> DataFrame:
    """Add the exclusive end timestamp ``valid_to`` and the ``is_current`` flag to each entry.

    The window only processes store ids with multiple entries, deduplicated to one row per id and run.
    """
    join_keys = ["store_id", "valid_from"]
    next_start = F.lead("valid_from").over(
        Window.partitionBy("store_id").orderBy("valid_from")
    )
    version_starts = (
        BloomFilter.of_repeats(entries, ["store_id"])
        .passing(entries.select(*join_keys))
        .distinct()
    )
    closed_versions = materialize(
        version_starts.withColumn("valid_to", next_start).filter(
            F.isnotnull("valid_to")
        )
    )
    return bloom_filter_join(entries, closed_versions, join_keys, "left").withColumn(
        "is_current", F.isnull("valid_to")
    )


def join_deliveries_as_of(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Join each valid delivery to the dimension version of its store that was in effect at ``updated_at``.

    The history only changes at run timestamps, so versions are resolved once per store and preceding run.
    Deliveries are then equi-joined to the result, which avoids comparing them with non-matching versions.
    """
    dimension_columns = ["store_id", "store_name", "record_status", "valid_from"]
    join_keys = [*STORE_KEY, "run_at"]
    deduplicated = (
        filter_valid_deliveries(feed)
        .select("delivery_id", "source", "id", "updated_at")
        .distinct()
    )
    deliveries = materialize(
        deduplicated.withColumn("run_at", _latest_run_time_as_of("updated_at", history))
    )
    deliveries_with_run = deliveries.filter(F.isnotnull("run_at"))
    versions = bloom_filter_join(
        explode_source_ids(history, *dimension_columns, "valid_to"),
        deliveries_with_run.select(*join_keys).distinct(),
        STORE_KEY,
    )
    effective_versions = materialize(
        versions.filter(
            "valid_from <= run_at AND (valid_to IS NULL OR run_at < valid_to)"
        )
    )
    # The same id can be a hot key in both the feed and the history.
    matched = Tiles(deliveries_with_run, effective_versions, join_keys).join()
    unmatched = lookup_join(
        deliveries,
        effective_versions.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    return unmatched.unionByName(matched, allowMissingColumns=True).select(
        *deduplicated.columns, *dimension_columns
    )


def assign_stable_store_keys(entries: DataFrame) -> DataFrame:
    """Group store ids connected by shared source ids and use the oldest id in each group as its stable key."""
    known_entries = entries.filter(~F.col("store_id").isin(*UNKNOWN_STORE_IDS))

    # Link all store ids that share a source id to a single hub, so each needs only one edge.
    id_mappings = explode_source_ids(known_entries, "store_id")
    repeated_mappings = materialize(
        BloomFilter.of_repeats(id_mappings, STORE_KEY).passing(id_mappings).distinct()
    )
    hubs = repeated_mappings.groupBy(*STORE_KEY).agg(
        F.min("store_id").alias("hub"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        repeated_mappings, hubs.filter("holders > 1"), STORE_KEY
    ).select("store_id", "hub")

    # Most store ids share no source id and therefore form singleton components.
    linked_filter = BloomFilter.of(repeated_mappings, ["store_id"])
    nodes, singletons = (
        df.groupBy("store_id").agg(F.min("valid_from").alias("first_seen_at"))
        for df in (
            linked_filter.passing(known_entries),
            linked_filter.failing(known_entries),
        )
    )
    members = materialize(with_components(nodes, "store_id", edges))
    components = members.groupBy("component").agg(
        F.expr("min(struct(first_seen_at, store_id)).store_id AS stable_key"),
        F.count("*").alias("family_size"),
    )
    keyed_members = lookup_join(members, components, ["component"]).drop("component")
    return keyed_members.unionByName(
        singletons.selectExpr("*", "store_id AS stable_key", "1L AS family_size")
    )


def _latest_run_time_as_of(timestamp_column: str, history: DataFrame) -> Column:
    """Return the latest version start or end at or before ``timestamp_column``, or null if there is none."""
    boundaries = history.select(
        F.explode(F.array("valid_from", "valid_to")).alias("at")
    ).dropna()
    # Only one row per run is collected to the driver.
    run_times = F.lit(
        [
            micros
            for (micros,) in boundaries.select(F.unix_micros("at")).distinct().collect()
        ]
    ).cast("array<long>")
    return F.timestamp_micros(
        F.array_max(
            F.filter(
                run_times, lambda micros: micros <= F.unix_micros(timestamp_column)
            )
        )
    )
