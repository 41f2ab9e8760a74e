"""Parsing and type casting for landed store lists in which every field is a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.schemas import LANDED_STORES

# Accepted input formats. Anchored with ``\z`` because ``$`` would allow a trailing newline.
_COORDINATE_PATTERN = r"^[+-]?\d+([.,]\d+)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}(?:Z|[+-]{_HOUR_MINUTE_PATTERN}))\z"
_DAY_MONTH_YEAR_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})\z"


def standardize_landed(landed_df: DataFrame) -> DataFrame:
    """Cast landed rows to the source types without failing on malformed values.

    Malformed values become null, and ``bad_field`` names the first such column. The id remains a
    string, and the ``landed`` struct preserves the raw row.
    """
    trimmed_cols = {
        column: F.nullif(F.trim(column), F.lit(""))
        for column in ("id", "latitude", "longitude", "updated_at")
    }
    parsed_cols = {
        "latitude": _parse_coordinate(trimmed_cols["latitude"]),
        "longitude": _parse_coordinate(trimmed_cols["longitude"]),
        "updated_at": _parse_timestamp(trimmed_cols["updated_at"]),
    }
    parsed_df = landed_df.withColumns(
        {
            "id": trimmed_cols["id"],
            **parsed_cols,
            "landed": F.struct(*LANDED_STORES.names),
        }
    )
    bad_field_exprs = (
        F.when(F.isnull(column) & (F.trim(f"landed.{column}") != ""), column)
        for column in parsed_cols
    )
    return parsed_df.select(
        *LANDED_STORES.names, F.coalesce(*bad_field_exprs).alias("bad_field"), "landed"
    )


def filter_parsed_rows(standardized_df: DataFrame) -> DataFrame:
    """Return the typed rows that have no parse errors."""
    return standardized_df.filter(F.isnull("bad_field")).select(*LANDED_STORES.names)


def filter_malformed_rows(standardized_df: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, with their raw values and ``bad_field``."""
    return standardized_df.filter(F.isnotnull("bad_field")).select(
        "landed.*", "bad_field"
    )


def _parse_coordinate(text: Column) -> Column:
    return F.when(
        text.rlike(_COORDINATE_PATTERN), F.translate(text, ",", ".").try_cast("double")
    )


def _parse_timestamp(text: Column) -> Column:
    text = F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1 00:00:00")
    local_timestamp = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast(
        "timestamp"
    )
    # Apply the UTC offset manually because Spark's parser rejects offsets beyond 18 hours.
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (21, 24)
    )
    offset_seconds = F.coalesce((hours * 60 + minutes) * 60, F.lit(0))
    sign = F.when(F.substring(text, 20, 1) == "-", -1).otherwise(1)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.timestamp_seconds(F.unix_seconds(local_timestamp) - sign * offset_seconds),
    )
