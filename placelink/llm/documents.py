"""Shared operator helpers for sanitizing text, counting words and passing input columns through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count(column: str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_columns(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the input columns and append ``new_columns``, which replace any of the same name."""
    passthrough_columns = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *(value.alias(name) for name, value in new_columns.items()),
    )
