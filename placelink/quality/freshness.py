"""Source freshness checks and detection of historical gaps between updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import SOURCES
from placelink.functions.times import hours_between, timestamp_literal, period_number
from placelink.operators.aggregates import aggregate_rows, quoted
from placelink.quality.checks import ERROR, PASS, WARN

WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 24, 48

ACTIVITY_KEY = ("source", "period")


def check_freshness(
    stores: DataFrame,
    as_of: datetime,
    warn_hours: float = WARN_AFTER_HOURS,
    error_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Assign each source a status from the age of its latest row. A source with no timestamps gets ``ERROR``."""
    latest_update_exprs = (
        {
            "source": quoted(source),
            "newest_at": f"max(updated_at) FILTER (WHERE source = {quoted(source)})",
        }
        for source in SOURCES
    )
    ages = aggregate_rows(stores, latest_update_exprs).withColumn(
        "age_hours", hours_between("newest_at", timestamp_literal(as_of))
    )
    return ages.withColumn(
        "status", _grade_freshness(F.col("age_hours"), warn_hours, error_hours)
    )


def aggregate_activity(stores: DataFrame) -> DataFrame:
    """Return each source's first and last update time per ``WARN_AFTER_HOURS`` period. Supports streaming input.

    A reportable gap cannot fit within one period, so this is all that ``find_freshness_gaps`` needs.
    """
    with_period = stores.filter(F.isnotnull("updated_at")).withColumn(
        "period", period_number("updated_at", WARN_AFTER_HOURS)
    )
    return with_period.groupBy(*ACTIVITY_KEY).agg(
        F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at")
    )


def find_freshness_gaps(activity: DataFrame) -> DataFrame:
    """Find gaps between a source's updates that exceed a freshness threshold, given ``aggregate_activity`` output."""
    next_update_at = F.lead("first_at").over(
        Window.partitionBy("source").orderBy("period")
    )
    gaps = activity.select(
        "source",
        F.col("last_at").alias("silent_from"),
        next_update_at.alias("silent_until"),
    )
    gaps = gaps.withColumn("gap_hours", hours_between("silent_from", "silent_until"))
    hours = F.col("gap_hours")
    return gaps.filter(hours > WARN_AFTER_HOURS).withColumn(
        "status", _grade_freshness(hours, WARN_AFTER_HOURS, ERROR_AFTER_HOURS)
    )


def _grade_freshness(hours: Column, warn_hours: float, error_hours: float) -> Column:
    return (
        F.when(hours <= warn_hours, PASS)
        .when(hours <= error_hours, WARN)
        .otherwise(ERROR)
    )
