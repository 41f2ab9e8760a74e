"""Schemas of the input tables and column order of the derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORE_LIST = _build_schema(
    id=_LONG, name=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE, updated_at=_INSTANT
)

LANDED_STORES = _build_schema(
    id=_TEXT, name=_TEXT, latitude=_TEXT, longitude=_TEXT, updated_at=_TEXT
)

STORE_FEED = StructType(
    [*_build_schema(delivery_id=_LONG, batch_no=_INT, source=_TEXT), *STORE_LIST]
)

MATCH_REVIEWS = _build_schema(
    review_id=_LONG,
    gi_id=_LONG,
    th_id=_LONG,
    is_same=BooleanType(),
    reviewed_at=_INSTANT,
)

AUDIT_LOG = _build_schema(
    model_name=_TEXT,
    schema_name=_TEXT,
    database_name=_TEXT,
    run_started_at=TimestampNTZType(),
    run_completed_at=_INSTANT,
    execution_duration_seconds=_LONG,
    rows_affected=_LONG,
    target_name=_TEXT,
    invocation_id=_TEXT,
    status=_TEXT,
    error_message=_TEXT,
    run_by=_TEXT,
    created_at=_INSTANT,
)

VERSION_EVENTS = _build_schema(
    event_id=_LONG,
    database_name=_TEXT,
    version_id=_LONG,
    action=_TEXT,
    invocation_id=_TEXT,
    event_at=_INSTANT,
)

PREPARED_COLUMNS = (
    "generated_id",
    "original_id",
    "name",
    "name_cleaned",
    "name_hash",
    "geohash_1200m",
    "geohash_150m",
    "latitude",
    "longitude",
    "source",
    "updated_at",
)

DIMENSION_COLUMNS = (
    "store_id",
    "store_name",
    "latitude",
    "longitude",
    "closest_lon",
    "closest_lat",
    "gi_name_cleaned",
    "th_name_cleaned",
    "th_name_hash",
    "gi_name_hash",
    "distance_meters",
    "gi_original_id",
    "th_original_id",
    "name_similarity",
    "match_score",
    "record_status",
    "geohash_1200m",
    "geohash_150m",
    "data_quality_flag",
    "updated_at",
    "change_type",
    "previous_updated_at",
)
