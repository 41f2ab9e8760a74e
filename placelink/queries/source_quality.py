"""Data quality queries for the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.plans.ingestion import reconcile_source_rows, land_stores
from placelink.quality import audits, metrics, sketches, suites
from placelink.quality.checks import list_violations
from placelink.quality.freshness import check_freshness
from placelink.queries.inputs import EXPORTED_AT, Inputs


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of each source's latest row at export time, with a freshness status.

    More than one day is a warning and more than two is an error, as the source may have stopped sending data.
    """
    return check_freshness(Inputs(spark, folder).stores, EXPORTED_AT)


def standardize_landed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the landed store list from strings to the source types and report each row's first malformed field.

    Valid rows are written as a typed source table. Malformed rows are quarantined with their raw values.
    """
    inputs = Inputs(spark, folder)
    return land_stores(
        inputs.empty_warehouse(),
        "landed_stores",
        inputs.table("landed_stores"),
        EXPORTED_AT,
    )


def account_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that are kept, dropped as duplicates or rejected for invalid coordinates.

    The counts reconcile with each source's total, and dropped rows are quarantined to prevent silent data loss.
    """
    inputs = Inputs(spark, folder)
    return reconcile_source_rows(inputs.empty_warehouse(), inputs.stores, EXPORTED_AT)


def check_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared checks that each delivery fails.

    Identifies individual deliveries so that they can be reported to their source.
    """
    violations_df = list_violations(
        Inputs(spark, folder).feed, suites.FEED_CHECKS, ["delivery_id", "batch_no"]
    )
    return violations_df.select(
        "delivery_id", "check_name", "severity", "batch_no"
    ).distinct()


def duplicate_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids within each source and flag those with conflicting rows.

    Exact duplicates are harmless, but one id with two names can cause a store id collision.
    """
    return audits.duplicate_ids(Inputs(spark, folder).stores)


def duplicate_source_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate stores with identical coordinates and name.

    Different ids within a group mean that the source assigned multiple ids to one store.
    """
    return audits.duplicate_positions(Inputs(spark, folder).stores)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and range of names and coordinates per source and day.

    These are the metrics behind ``column_anomalies``, useful for investigating a flagged day.
    """
    return metrics.profile_columns(
        Inputs(spark, folder).stores, suites.SOURCE_SERIES, by=["source"]
    ).drop("series")


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's daily row count and flag anomalies against the previous two weeks.

    Detects missed and duplicate loads.
    """
    volumes_df = metrics.compute_daily_metrics(
        Inputs(spark, folder).stores, suites.SOURCE_VOLUME, by=["source"]
    )
    return metrics.flag_anomalies(volumes_df, ["source"])


def column_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's daily null, zero and range metrics and flag anomalies.

    Detects loads with a normal row count but corrupt values.
    """
    profile_df = metrics.compute_daily_metrics(
        Inputs(spark, folder).stores, suites.SOURCE_SERIES, by=["source"]
    )
    return metrics.flag_anomalies(profile_df, ["source", "column_name", "metric"])


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weekly and cumulative distinct counts of ids, names and cells per source.

    A cumulative count that stops growing means that the source is only resending existing data.
    """
    return sketches.estimate_distinct_counts(Inputs(spark, folder).stores)


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent words in cleaned names, as candidates for new stop words.

    Every word that accounts for at least 0.5% of a source's words is reported with an estimated count.
    """
    return sketches.estimate_frequent_words(Inputs(spark, folder).stores)
