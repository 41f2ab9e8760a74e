"""Reduce shuffle size by omitting hashes and cleaned names that can be recomputed from other columns.

Hashes do not compress and account for half the bytes of a prepared store row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.keys import generated_id
from placelink.functions.names import clean_name

_OMITTED_MARKER = ""

# A cleaned name can be empty but never contains a symbol, so this marker is unambiguous.
_NAME_OMITTED_MARKER = "="


def pack_hashes(rows: DataFrame) -> DataFrame:
    """Replace recomputable ``name_hash`` and ``generated_id`` values with empty strings, for any column prefix."""
    return rows.withColumns(
        {
            column: F.when(F.col(column) == expr, _OMITTED_MARKER).otherwise(
                F.col(column)
            )
            for column, expr in _computed_hash_columns(rows).items()
        }
    )


def unpack_hashes(rows: DataFrame) -> DataFrame:
    """Restore the hashes omitted by ``pack_hashes``."""
    return rows.withColumns(unpacked_hash_columns(rows))


def unpacked_hash_columns(rows: DataFrame) -> dict[str, Column]:
    """Map each packed hash column to an expression that restores its original value."""
    return {
        column: F.when(F.col(column) == _OMITTED_MARKER, expr).otherwise(F.col(column))
        for column, expr in _computed_hash_columns(rows).items()
    }


def slimmed(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Apply ``pack_hashes`` and omit the ``name_cleaned`` values that can be recomputed with ``stop_words``.

    Name columns are moved last so that the preceding strings have the same offsets in every row, which compresses well.
    """
    packed_names = {
        column: F.when(F.col(column) == expr, _NAME_OMITTED_MARKER).otherwise(
            F.col(column)
        )
        for column, expr in _cleaned_name_columns(rows, stop_words).items()
    }
    return (
        pack_hashes(rows)
        .withColumns(packed_names)
        .select(*sorted(rows.columns, key=lambda column: column.endswith("name")))
    )


def restore_derived_columns(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Restore the cleaned names and hashes omitted by ``slimmed``."""
    return unpack_hashes(with_cleaned_names(rows, stop_words))


def with_cleaned_names(
    rows: DataFrame, stop_words: Sequence[str], condition: Column | bool = True
) -> DataFrame:
    """Restore omitted cleaned names in the rows matching ``condition``. Hashes stay packed."""
    return rows.withColumns(
        {
            column: F.when(
                (F.col(column) == _NAME_OMITTED_MARKER) & condition, expr
            ).otherwise(F.col(column))
            for column, expr in _cleaned_name_columns(rows, stop_words).items()
        }
    )


def _cleaned_name_columns(
    rows: DataFrame, stop_words: Sequence[str]
) -> dict[str, Column]:
    columns = rows.columns
    name_cols = (
        column
        for column in columns
        if column.endswith("name") and f"{column}_cleaned" in columns
    )
    return {
        f"{name_col}_cleaned": clean_name(name_col, stop_words)
        for name_col in name_cols
    }


def _computed_hash_columns(rows: DataFrame) -> dict[str, Column]:
    hash_specs = {
        "name_hash": (F.md5, ["name_cleaned"]),
        "generated_id": (generated_id, ["original_id", "geohash_150m"]),
    }
    columns, hash_exprs = rows.columns, {}
    for column in columns:
        for suffix, (hash_fn, input_cols) in hash_specs.items():
            input_cols = [
                column.removesuffix(suffix) + input_col for input_col in input_cols
            ]
            if column.endswith(suffix) and set(input_cols) <= set(columns):
                hash_exprs[column] = hash_fn(*input_cols)
    return hash_exprs
