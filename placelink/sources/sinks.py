"""Table write strategies: append with schema evolution, insert-only by key, and upsert."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placelink.operators.joins import lookup_join
from placelink.sources.table import Table, get_column_types

logger = logging.getLogger(__name__)


class SchemaDiff(NamedTuple):
    """Column differences between the incoming schema and the stored table's schema."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def diff_schemas(existing_schema: StructType, target_schema: StructType) -> SchemaDiff:
    """Return the columns that ``target_schema`` adds, removes or changes the type of."""
    old = get_column_types(existing_schema)
    new = get_column_types(target_schema)
    return SchemaDiff(
        added=[name for name in new if name not in old],
        removed=[name for name in old if name not in new],
        retyped=[name for name in new if old.get(name, new[name]) != new[name]],
    )


def sync_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align ``df`` to ``target_schema``: add missing columns as null, drop extra ones and cast types."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"cast({quoted_names.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in get_column_types(target_schema).items()
    )
    return df.selectExpr(*casts)


def append_synced(table: Table, rows: DataFrame, run: str) -> None:
    """Append ``rows``. If the schema has changed, rewrite the table with the new schema."""
    if table.exists() and any(schema_diff := diff_schemas(table.schema(), rows.schema)):
        logger.info("Changing the columns of %s: %s", table.path, schema_diff)
        table.replace(rows.unionByName(sync_columns(table.read(), rows.schema)), run)
    else:
        table.append(rows, run)


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a null-safe anti join."""
    existing_keys = sync_columns(
        existing_df, StructType([rows.schema[column] for column in key_columns])
    ).distinct()
    return lookup_join(rows, existing_keys, key_columns, "left_anti")


def append_new(
    table: Table, rows: DataFrame, key_columns: Sequence[str], run: str
) -> None:
    """Append the rows with a new key, or all rows if the table does not exist yet."""
    append_synced(
        table,
        filter_new_keys(rows, table.read(), key_columns) if table.exists() else rows,
        run,
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where frequent upserts write only the incoming rows.

    Upserts are appended and merged at read time by ``combine``, a commutative and associative
    reduction to one row per key. The table is compacted after ``max_pending`` appends.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_pending: int = 16

    def upsert(self, rows: DataFrame, run: str) -> None:
        """Upsert ``rows``, unless the run has already written to the table."""
        if self.table.exists() and len(self.table.writes_in()) > self.max_pending:
            self.table.replace(self.combine(self.table.read().unionByName(rows)), run)
        else:
            self.table.append(self.combine(rows), run)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        writes = self.table.writes_in()
        df = self.table.read_written(*writes)
        return self.combine(df) if len(writes) > 1 else df
