"""Skew-resistant equi-joins that distribute hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from placelink.runtime import create_local_dataframe, materialize

# Approximate per-tile limits on rows per side and on pairs. Keys that exceed them are split.
TILE_ROWS = 25_000
TILE_PAIRS = 1_000_000

# Maximum number of fixed-width keys to broadcast. Key lists are counted before broadcasting.
BROADCAST_KEYS = 200_000

_TILE_KEY = ["_left_part", "_right_part"]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join against a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) only splits a hot key in ``rows`` if both sides come directly from a shuffle.
    A lookup just aggregated on the join key does not, so the null-safe comparison is used to force one.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


class Tiles:
    """Two join inputs whose hot keys are salted into tiles of bounded size.

    AQE detects skew by input size, so it misses keys with few input rows but many output pairs.
    This class counts rows per key first and salts each hot key's rows into buckets on both sides.
    Each combination of a left and a right bucket (a tile) becomes a separate join key. The salt
    is a hash of the row's content, so it is deterministic across task retries.

    Pass materialized inputs: both are read eagerly to count keys, and again for the join.
    Deduplicate them first, because identical rows always get the same salt.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        max_rows: int = TILE_ROWS,
        max_pairs: int = TILE_PAIRS,
    ) -> None:
        if any(left.schema[key].dataType != right.schema[key].dataType for key in on):
            raise TypeError(
                f"The keys {list(on)} must have the same types on both sides"
            )
        self._left = left
        self._right = right
        self._on = list(on)
        self._key = f"xxhash64({', '.join(on)})"
        self._hot_keys = self._find_hot_keys(max_rows, max_pairs)

    def join(self) -> DataFrame:
        """Return the same rows as a regular inner join of the inputs."""
        if self._hot_keys is None:
            return self._left.join(self._right, self._on)
        left, right = self._dealt(self._hot_keys)
        # Force a sort-merge join: only a shuffle distributes the tiles, and Spark cannot estimate the replicated size.
        return left.hint("merge").join(right, [*self._on, *_TILE_KEY]).drop(*_TILE_KEY)

    def mapped(self, transform: Callable[[DataFrame], DataFrame]) -> Tiles:
        """Return a copy with ``transform`` applied to both inputs. It must keep rows distinct and keys unchanged."""
        tiles = copy(self)
        tiles._left, tiles._right = transform(self._left), transform(self._right)
        return tiles

    def cogroup(self, split_right: bool = True) -> PandasCogroupedOps:
        """Cogroup the inputs by tile. A left and a right row with equal keys share exactly one tile.

        If ``split_right`` is false, each left row is grouped with all right rows for its key.
        """
        if self._hot_keys is None:
            return self._left.groupBy(*self._on).cogroup(self._right.groupBy(*self._on))
        hot_keys = (
            self._hot_keys
            if split_right
            else self._hot_keys.withColumn("_right_parts", F.lit(1))
        )
        left, right = (
            df.groupBy(*self._on, *_TILE_KEY) for df in self._dealt(hot_keys)
        )
        return left.cogroup(right)

    def is_crowded(self, max_buckets: int = 1) -> bool:
        """Return whether any key has more than ``max_buckets`` salt buckets on both sides."""
        return (
            self._hot_keys is not None and not self._crowded_keys(max_buckets).isEmpty()
        )

    def split_crowded(
        self, df: DataFrame, max_buckets: int = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Split one input into rows whose key exceeds ``max_buckets`` salt buckets on both sides, and the rest."""
        skewed_keys = self._crowded_keys(max_buckets)
        join_condition = F.expr(f"{self._key} = _key")
        return df.join(skewed_keys, join_condition, "left_semi"), df.join(
            skewed_keys, join_condition, "left_anti"
        )

    def crowded_and_other(self) -> tuple[Tiles, Tiles]:
        """Split into tiles for keys that are skewed on both sides and tiles for the remaining keys."""
        skewed, remaining = copy(self), copy(self)
        skewed._left, remaining._left = self.split_crowded(self._left)
        skewed._right, remaining._right = self.split_crowded(self._right)
        return skewed, remaining

    def _crowded_keys(self, max_buckets: int) -> DataFrame:
        return self._hot_keys.where(f"least(_left_parts, _right_parts) > {max_buckets}")

    def _find_hot_keys(self, max_rows: int, max_pairs: int) -> DataFrame | None:
        """Return each hot key's hash and salt bucket count per side, or ``None`` if no key needs splitting."""
        left = self._left.selectExpr(f"{self._key} AS _key", "true AS is_left")
        key_counts = (
            left.union(self._right.selectExpr(self._key, "false"))
            .groupBy("_key")
            .agg(
                F.expr("count_if(is_left) AS left_rows"),
                F.expr("count_if(NOT is_left) AS right_rows"),
            )
        )
        bucket_count_exprs = []
        for side, other_side in (("left", "right"), ("right", "left")):
            # Use equal bucket sizes when both sides are large, and larger buckets when the other side is small.
            rows_per_bucket = f"least({max_rows}, greatest({math.isqrt(max_pairs)}, try_divide({max_pairs}, {other_side}_rows)))"
            bucket_count_exprs.append(
                f"int(greatest(ceil({side}_rows / {rows_per_bucket}), 1)) AS _{side}_parts"
            )
        hot_keys = key_counts.selectExpr("_key", *bucket_count_exprs).where(
            "_left_parts > 1 OR _right_parts > 1"
        )
        collected_keys = hot_keys.take(BROADCAST_KEYS + 1)
        if len(collected_keys) > BROADCAST_KEYS:
            return materialize(hot_keys)
        return (
            F.broadcast(
                create_local_dataframe(
                    hot_keys.sparkSession, collected_keys, hot_keys.schema
                )
            )
            if collected_keys
            else None
        )

    def _dealt(self, hot_keys: DataFrame) -> Iterator[DataFrame]:
        """Yield both inputs with each row salted into one bucket and replicated for every bucket of the other side."""
        for df, side, other_side in (
            (self._left, "left", "right"),
            (self._right, "right", "left"),
        ):
            columns = [f"`{column}`" for column in df.columns]
            yield df.join(hot_keys, F.expr(f"{self._key} = _key"), "left").selectExpr(
                *columns,
                f"if(_{side}_parts > 1, pmod(hash({', '.join(columns)}), _{side}_parts), 0) AS _{side}_part",
                f"explode(sequence(0, coalesce(_{other_side}_parts, 1) - 1)) AS _{other_side}_part",
            )
