"""Daily column metrics and anomaly detection.

A single aggregation reduces the table to one row per day. All later steps, including window
functions, scale with the number of days rather than the size of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.functions.times import utc_day
from placelink.operators.aggregates import aggregate_rows, quoted
from placelink.quality.checks import ERROR, RowCheck

# SQL aggregate for each metric. A ``_percent`` metric is its ``_count`` as a percentage of the day's rows.
_AGGREGATES = {
    "row_count": "count(*)",
    "null_count": "count_if({} IS NULL)",
    "missing_count": "count_if(coalesce(trim({}), '') = '')",
    "zero_count": "count_if({} = 0)",
    "min": "min({})",
    "max": "max({})",
    "average": "avg({})",
    "stddev": "stddev_samp({})",
}

_LABEL_COLUMNS = ("series", "column_name", "metric")

# Differences below this are treated as floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MetricSeries:
    """A metric for one column, computed over the rows matching ``where``."""

    name: str
    column: str
    metric: str
    where: str = "true"


@dataclass(frozen=True)
class AnomalyRule:
    """A daily value is anomalous if it is more than ``max_z_score`` standard deviations from the trailing mean."""

    baseline_days: int = 14
    min_baseline_values: int = 7
    max_z_score: float = 3


def build_metric_series(
    column: str, *metrics: str, where: str = "true"
) -> list[MetricSeries]:
    """Build a series named ``column:metric`` for each metric."""
    return [
        MetricSeries(f"{column}:{metric}", column, metric, where) for metric in metrics
    ]


def build_volume_series(column: str, *values: str) -> list[MetricSeries]:
    """Build a row count series named ``volume:value`` for each given value of ``column``."""
    return [
        MetricSeries(
            f"volume:{value}", column, "row_count", f"{column} = {quoted(value)}"
        )
        for value in values
    ]


def profile_columns(
    df: DataFrame,
    series: Sequence[MetricSeries],
    by: Sequence[str] = (),
    time_column: str = "updated_at",
) -> DataFrame:
    """Compute each series' ``value`` for every UTC day with rows. Null timestamps are grouped under a null day.

    NaN and infinite values are treated as null.
    """
    return _finalize_metric_values(_aggregate_by_day(df, series, by, time_column))


def compute_daily_metrics(
    df: DataFrame,
    series: Sequence[MetricSeries],
    by: Sequence[str] = (),
    time_column: str = "updated_at",
) -> DataFrame:
    """Compute each series' ``value`` for every day in the data's date range. Counts are 0 on days with no rows."""
    return _finalize_metric_values(
        _aggregate_and_fill_days(df, series, by, time_column)
    )


def compute_cumulative_metrics(
    df: DataFrame, series: Sequence[MetricSeries], time_column: str = "updated_at"
) -> DataFrame:
    """Compute each series' cumulative ``value`` through each day from the daily aggregates."""
    if unsupported := [
        spec.name for spec in series if spec.metric in ("average", "stddev")
    ]:
        raise ValueError(
            f"These series cannot be accumulated: {', '.join(unsupported)}"
        )
    cumulative_window = Window.partitionBy("series").orderBy("day")
    cumulative_value = (
        F.when(F.col("metric") == "min", F.min("figure").over(cumulative_window))
        .when(F.col("metric") == "max", F.max("figure").over(cumulative_window))
        .otherwise(F.sum("figure").over(cumulative_window))
    )
    daily_aggregates = _aggregate_and_fill_days(df, series, (), time_column)
    return _finalize_metric_values(
        daily_aggregates.withColumns(
            {"figure": cumulative_value, "rows": F.sum("rows").over(cumulative_window)}
        )
    )


def flag_anomalies(
    metrics: DataFrame,
    keys: Sequence[str] = ("series",),
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Flag anomalies by comparing each day's ``value`` with the trailing baseline of its series, identified by ``keys``.

    If the baseline has zero variance, ``z_score`` is null and any deviation is an anomaly.
    """
    baseline_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-rule.baseline_days, -1)
    )
    can_evaluate = F.isnotnull("value") & (
        F.count("value").over(baseline_window) >= rule.min_baseline_values
    )
    with_baseline = metrics.withColumns(
        {
            "baseline_mean": F.when(can_evaluate, F.avg("value").over(baseline_window)),
            "spread": F.stddev("value").over(baseline_window),
        }
    )
    deviation = _zero_within_tolerance(F.col("value") - F.col("baseline_mean"))
    z_score = F.try_divide(deviation, _zero_within_tolerance(F.col("spread")))
    is_anomaly = F.coalesce(
        F.abs(z_score) > rule.max_z_score, deviation != 0, F.lit(False)
    )
    return with_baseline.select(
        *keys,
        "day",
        "value",
        "baseline_mean",
        z_score.alias("z_score"),
        is_anomaly.alias("is_anomaly"),
    )


def mark_last_day(metrics: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Add ``is_last_day``, which marks the latest day of each series identified by ``keys``."""
    return metrics.withColumn(
        "is_last_day", F.col("day") == F.max("day").over(Window.partitionBy(*keys))
    )


def build_anomaly_checks(
    series: Sequence[MetricSeries], volume_severity: str
) -> list[RowCheck]:
    """Build checks on ``is_anomaly`` and ``is_last_day``: one per volume series, and one per column for the other series.

    Each check reports anomalies from all days as its observed value, but fails only for those on the last day.
    """
    series_by_check = defaultdict(list)
    for spec in series:
        check_key = (
            (spec.name, volume_severity)
            if spec.metric == "row_count"
            else (f"anomaly:{spec.column}", ERROR)
        )
        series_by_check[check_key].append(quoted(spec.name))
    anomaly_conditions = {
        check_key: f"is_anomaly AND series IN ({', '.join(names)})"
        for check_key, names in series_by_check.items()
    }
    return [
        RowCheck(
            name,
            f"is_last_day AND {condition}",
            severity,
            observed=f"count_if({condition})",
        )
        for (name, severity), condition in anomaly_conditions.items()
    ]


def _aggregate_by_day(
    df: DataFrame, series: Sequence[MetricSeries], by: Sequence[str], time_column: str
) -> DataFrame:
    """Compute the raw aggregate (``figure``) and input row count (``rows``) for each series and day with data."""
    column_types = dict(df.dtypes)
    metric_exprs = []
    for spec in series:
        is_float = column_types[spec.column] in ("float", "double")
        value_sql = (
            f"if(abs({spec.column}) < double('inf'), {spec.column}, NULL)"
            if is_float
            else spec.column
        )
        aggregate_sql = _AGGREGATES[spec.metric.replace("_percent", "_count")].format(
            value_sql
        )
        metric_exprs.append(
            {
                "series": quoted(spec.name),
                "column_name": quoted(spec.column),
                "metric": quoted(spec.metric),
                "figure": f"double({aggregate_sql} FILTER (WHERE {spec.where}))",
                "rows": f"count_if({spec.where})",
            }
        )
    return aggregate_rows(
        df.withColumn("day", utc_day(time_column)), metric_exprs, [*by, "day"]
    )


def _aggregate_and_fill_days(
    df: DataFrame, series: Sequence[MetricSeries], by: Sequence[str], time_column: str
) -> DataFrame:
    """Aggregate rows with non-null timestamps by day, and fill date gaps with empty aggregates."""
    daily_aggregates = _aggregate_by_day(
        df.filter(F.isnotnull(time_column)), series, by, time_column
    )
    next_day = F.lead("day").over(Window.partitionBy(*by, "series").orderBy("day"))
    date_ranges = daily_aggregates.withColumn(
        "last_day", F.coalesce(F.date_sub(next_day, 1), "day")
    )
    return date_ranges.selectExpr(
        "*", "explode(sequence(day, last_day)) AS filled_day"
    ).selectExpr(
        *by,
        "filled_day AS day",
        *_LABEL_COLUMNS,
        "CASE WHEN filled_day = day THEN figure WHEN metric RLIKE '_(count|percent)$' THEN 0 END AS figure",
        "if(filled_day = day, rows, 0) AS rows",
    )


def _finalize_metric_values(aggregates: DataFrame) -> DataFrame:
    value = F.expr(
        "if(endswith(metric, '_percent'), try_divide(100 * figure, rows), figure)"
    )
    return aggregates.withColumn("value", value).drop("figure", "rows")


def _zero_within_tolerance(value: Column) -> Column:
    return F.when(F.abs(value) < _TOLERANCE, 0.0).otherwise(value)
