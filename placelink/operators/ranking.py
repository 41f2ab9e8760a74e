"""Ranking and ordering operators that stay parallel on heavily skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.runtime import materialize

Order = Sequence[Column | str]

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_column`` if given.

    Spark applies the limit on both sides of the shuffle, so no task sends more than ``k`` rows of
    a group, however large the group is. Null keys form a group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("_rank", row_number).filter(f"_rank <= {k}")
    return (
        ranked.withColumnRenamed("_rank", rank_column)
        if rank_column
        else ranked.drop("_rank")
    )


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order, 1)


def number_rows(df: DataFrame, order: Order, number: str) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to one partition.

    Rows are sorted into range partitions and numbered within each. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(number, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({number}, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return sorted_df.withColumn(
        number, F.expr(f"{offset_sql} + ({number} & {2**_ROW_BITS - 1})")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the group's preceding row, or null for its first row.

    This is a skew-resistant ``lag`` for groups too large for one task. It self-joins on global row
    numbers, which are evenly distributed regardless of group size.
    """
    numbered = number_rows(df, [*keys, *order], "_row")
    shifted = numbered.select(
        (F.col("_row") + 1).alias("_row"),
        F.struct(*keys).alias("_group"),
        F.struct(*columns).alias("previous"),
    )
    same_group = F.col("_group") == F.struct(*keys)
    return numbered.join(shifted, "_row", "left").select(
        *df.columns, F.when(same_group, F.col("previous")).alias("previous")
    )
