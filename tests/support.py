"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placelink.functions.geo import EARTH_RADIUS_METERS, METERS_PER_DEGREE
from placelink.queries.inputs import TABLES
from placelink.queries.plain_sql import expand_sql_template
from placelink.runtime import create_local_dataframe
from placelink.sources.warehouse import Warehouse

TAGGED_STORES_SCHEMA = "source string, id long, name string, latitude double, longitude double, updated_at timestamp"


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp for the given day and hour in April 2024."""
    return datetime(2024, 4, day_of_month, hour, tzinfo=timezone.utc)


def offset_latitude(latitude: float, meters: float) -> float:
    """Return the latitude shifted north by ``meters``."""
    return latitude + meters / METERS_PER_DEGREE


def great_circle_meters(start: Sequence[float], end: Sequence[float]) -> float:
    """Return the great-circle distance in meters between two ``(latitude, longitude)`` points."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METERS * math.asin(min(1, math.sqrt(haversine)))


def random_positions(
    rng: Random, per_place: int, degrees: float
) -> list[tuple[float, float]]:
    """Generate random coordinates near a mid-latitude point, (0, 0), the antimeridian and the North Pole."""
    positions = [
        (90 - rng.uniform(0, degrees), rng.uniform(-180, 180)) for _ in range(per_place)
    ]
    for latitude, longitude in ((48.0, 2.0), (0.0, 0.0), (-16.5, 180.0)):
        for _ in range(per_place):
            jittered_longitude = longitude + rng.uniform(-degrees, degrees)
            positions.append(
                (
                    latitude + rng.uniform(-degrees, degrees),
                    (jittered_longitude + 180) % 360 - 180,
                )
            )
    return positions


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def create_tagged_stores_df(
    spark: SparkSession, gi_rows: list[tuple], th_rows: list[tuple]
) -> DataFrame:
    """Create a source-tagged DataFrame from two lists of ``(id, name, latitude, longitude)`` tuples."""
    rows = [
        (source, *row, day(1))
        for source, source_rows in (("GI", gi_rows), ("TH", th_rows))
        for row in source_rows
    ]
    return create_local_dataframe(spark, rows, TAGGED_STORES_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(sql: str, input_dir: Path) -> pa.Table:
    """Run a DuckDB statement over the tables in ``input_dir``, expanding any SQL file references."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.read_parquet(str(input_dir / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(expand_sql_template(sql)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, in any order and within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns_floats_last = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        _sorted_rows(table.select(columns_floats_last)) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (columns_floats_last, actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_all_prepared_stores_are_in_the_dimension(warehouse: Warehouse) -> None:
    """Assert that every prepared store key is part of a ``store_id`` in the dimension table."""
    store_id_parts = {
        part
        for (store_id,) in collect_sorted_rows(warehouse.dimension.read(), "store_id")
        for part in store_id.split("_")
    }
    assert {
        key
        for (key,) in collect_sorted_rows(
            warehouse.read_prepared().together(), "generated_id"
        )
    } <= store_id_parts


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 6))
    return (0, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-7)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
