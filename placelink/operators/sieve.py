"""Bloom filters that avoid shuffling rows which cannot match in a join or grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.operators.joins import lookup_join
from placelink.runtime import materialize

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
WORDS, _BITS_PER_KEY = 2**20, 4

# At this many keys the false positive rate is about 0.5%. More keys raise it but never cause false negatives.
SIEVE_KEYS = 4 * WORDS


class BloomFilter:
    """A Bloom filter of bounded size, which is broadcast regardless of how many keys it holds.

    False positives are possible, but false negatives are not. Rows with equal keys, including nulls,
    always get the same result. Keys are hashed with ``xxhash64``, so their data types must match.
    """

    def __init__(self, hashes: DataFrame, key: Sequence[Column | str]) -> None:
        word_index, mask = _place(F.col("hash"))
        self._words = F.broadcast(
            hashes.toDF("hash")
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )
        word_index, mask = _place(F.xxhash64(*key))
        self._is_held = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[Column | str]) -> BloomFilter:
        """Build a Bloom filter from all keys in ``rows``."""
        return cls(rows.select(F.xxhash64(*key)), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[Column | str]) -> BloomFilter:
        """Build a Bloom filter from the duplicate keys in ``rows``. Finding them shuffles one hash per row."""
        counts = rows.groupBy(F.xxhash64(*key).alias("hash")).count()
        return cls(materialize(counts.filter("count > 1").select("hash")), key)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(self._words, self._is_held, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(self._words, self._is_held, "left_anti")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` that shuffles only the rows that may have a match. Both inputs may be scanned twice."""
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in on):
        return lookup_join(rows, lookup, on, how)
    bloom_filter = BloomFilter.of(lookup, on)
    joined = lookup_join(bloom_filter.passing(rows), lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.failing(rows), allowMissingColumns=True)


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index and bitmask for a hash."""
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return key_hash.bitwiseAND(WORDS - 1), mask
