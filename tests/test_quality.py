"""Test that data quality checks, freshness checks and anomaly detection catch injected faults."""

import math
from datetime import timedelta

import pytest

from placelink.quality import metrics
from placelink.quality.freshness import check_freshness
from placelink.runtime import create_local_dataframe
from tests.support import day, collect_sorted_rows


@pytest.fixture
def shops(spark):
    rows = [
        (1, "shop", 10.0),
        (1, "l'atelier", 0.0),
        (None, None, math.nan),
        (None, None, None),
        (2, "kiosk", None),
    ]
    return create_local_dataframe(spark, rows, "id int, kind string, size double")


@pytest.mark.parametrize(
    ("hours", "status"),
    [(-1, "pass"), (24, "pass"), (24.5, "warn"), (48, "warn"), (49, "error")],
)
def test_freshness_status_reflects_age_and_empty_source_is_error(spark, hours, status):
    df = create_local_dataframe(
        spark,
        [("GI", day(5) - timedelta(hours=hours))],
        "source string, updated_at timestamp",
    )
    freshness_rows = collect_sorted_rows(
        check_freshness(df, day(5)), "source", "age_hours", "status"
    )
    assert freshness_rows == [("GI", hours, status), ("TH", None, "error")]


def test_empty_day_and_bulk_load_are_flagged_once_baseline_exists(spark):
    volumes = {**dict.fromkeys(range(1, 20), 5), 9: 0, 15: 40}
    rows = [
        ("shop", day(day_number, 23))
        for day_number, count in volumes.items()
        for _ in range(count)
    ]
    loads_df = create_local_dataframe(spark, rows, "kind string, updated_at timestamp")
    metric_rows = metrics.flag_anomalies(
        metrics.compute_daily_metrics(
            loads_df, metrics.build_volume_series("kind", "shop")
        )
    ).collect()
    assert {row.day.day: row.value for row in metric_rows} == volumes
    assert sorted(
        row.day.day for row in metric_rows if row.baseline_mean is None
    ) == list(range(1, 8))
    assert {
        row.day.day: row.z_score is None for row in metric_rows if row.is_anomaly
    } == {9: True, 15: False}


def test_profile_counts_nan_and_infinity_as_null(spark):
    rows = [(size, day(1)) for size in (0.0, 4.0, math.nan, -math.inf, None)]
    series = metrics.build_metric_series(
        "size", "null_percent", "zero_count", "min", "average"
    )
    profile_df = metrics.profile_columns(
        create_local_dataframe(spark, rows, "size double, updated_at timestamp"), series
    )
    assert dict(collect_sorted_rows(profile_df, "metric", "value")) == {
        "null_percent": 60,
        "zero_count": 1,
        "min": 0,
        "average": 2,
    }
