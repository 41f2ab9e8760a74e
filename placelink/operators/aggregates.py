"""Single-pass aggregation for reports with a fixed set of output rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute one row per group for each row spec, which maps column names to SQL aggregates or literals.

    All rows share one scan and one aggregation. Without ``group_by``, they are returned even for empty input.
    """
    structs = (
        f"struct({', '.join(f'{sql} AS `{column}`' for column, sql in spec.items())})"
        for spec in row_specs
    )
    aggregated_df = df.groupBy(*group_by).agg(
        F.expr(f"array({', '.join(structs)}) AS _rows")
    )
    return aggregated_df.select(*group_by, F.inline("_rows"))


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
