"""Queries that run each streaming job over all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.config import GI, TH
from placelink.operators.prepare import tag_source
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.streaming import dimension, matching, monitors, stores


def stream_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after loading the delivery stream in nightly batches.

    Unlike the batch job, each load prepares only its own deliveries rather than the full store lists.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.first_load()
    dimension.stream_unify(warehouse, inputs.stream("store_feed"), EXPORTED_AT)
    return warehouse.dimension.read()


def stream_latest_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each store, handling late and duplicate deliveries.

    Records are ordered by event time, not arrival time, so an older change never overwrites a newer one.
    """
    inputs = Inputs(spark, folder)
    return stores.upsert_latest_stores(
        inputs.empty_warehouse(), inputs.stream("store_feed")
    ).read()


def stream_prepared_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the delivery stream and return the surviving record of each group.

    A later duplicate can replace the surviving record, whereas an incremental load would append it.
    """
    inputs = Inputs(spark, folder)
    return stores.upsert_survivors(
        inputs.empty_warehouse(), inputs.stream("store_feed")
    ).read()


def stream_match_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Match each delivery against the other source's prepared table.

    Shows whether the store exists in the other source without waiting for the nightly load.
    """
    inputs = Inputs(spark, folder)
    return matching.match_arrivals(
        inputs.empty_warehouse(), inputs.stream("store_feed"), inputs.prepared
    ).read()


def stream_pair_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Join GI and TH deliveries that report the same store within one day of each other.

    A change is confirmed when both sources agree. Each pair is written exactly once, however late either side arrives.
    """
    inputs = Inputs(spark, folder)
    return matching.pair_arrivals(
        inputs.empty_warehouse(), inputs.stream("store_feed")
    ).read()


def stream_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery volume, completeness and coordinate quality by source and hour.

    Duplicate deliveries are counted once, and late deliveries are assigned to their event-time hour.
    """
    inputs = Inputs(spark, folder)
    return monitors.track_hourly_quality(
        inputs.empty_warehouse(), inputs.stream("store_feed")
    ).read()


def stream_freshness_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than one day between a source's consecutive rows.

    Records past outages, which a check of only the latest row would miss. A late row updates the gap it falls in.
    """
    inputs = Inputs(spark, folder)
    stores_stream = tag_source(inputs.stream("gi_stores"), GI).union(
        tag_source(inputs.stream("th_stores"), TH)
    )
    return monitors.track_freshness_gaps(inputs.empty_warehouse(), stores_stream).read()
