"""Prepare store lists: validate coordinates, clean names, add geohashes, deduplicate and generate keys.

The operators take rows with a ``source`` column and treat each source separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.config import DEFAULT_CONFIG, GI, SOURCES, STOP_WORDS, TH, MatchConfig
from placelink.functions.geo import geohash, is_usable_position
from placelink.functions.keys import generated_id
from placelink.functions.names import clean_name
from placelink.functions.times import timestamp_literal
from placelink.operators.ranking import first_row_per_group, nulls_last
from placelink.operators.sieve import BloomFilter
from placelink.runtime import run_in_parallel, materialize
from placelink.schemas import PREPARED_COLUMNS

# Rows with equal values in these columns are duplicates of the same store.
DUPLICATE_KEY = ("geohash_1200m", "name_cleaned", "source")

# ``name_cleaned`` carries its stop words as column metadata, which Spark stores in every Parquet file.
_STOP_WORDS_KEY = "stop_words"


class Prepared(NamedTuple):
    """The prepared rows of the primary and the secondary source."""

    gi: DataFrame
    th: DataFrame

    def together(self) -> DataFrame:
        """Return the union of both sources."""
        return self.gi.unionByName(self.th)

    def under_rule(self, config: MatchConfig) -> Prepared:
        """These rows, prepared again from their names if they were cleaned with other stop words than the rule's."""
        if all(has_matching_stop_words(stores.schema, config) for stores in self):
            return self
        return prepare_lists(
            self.together().withColumnRenamed("original_id", "id"), None, config
        )

    def recleaned(self, config: MatchConfig) -> Prepared:
        """Return all rows with their names cleaned using the stop words in ``config``.

        Rows are not deduplicated again, and the stored hashes still distinguish them.
        """
        updates = {"name_cleaned": clean_name("name", config.stop_words)}
        return Prepared(
            *(
                (
                    df
                    if has_matching_stop_words(df.schema, config)
                    else df.withColumns(updates)
                )
                for df in self
            )
        )


def has_matching_stop_words(schema: StructType, config: MatchConfig) -> bool:
    """False if prepared rows say that they were cleaned with other stop words than the rule's."""
    expected = _serialize_stop_words(config)
    return all(
        field.metadata.get(_STOP_WORDS_KEY, expected) == expected for field in schema
    )


def tag_source(stores: DataFrame, source: str) -> DataFrame:
    """Prepend a ``source`` column with the given label."""
    return stores.select(F.lit(source).alias("source"), "*")


def filter_source(stores: DataFrame, source: str) -> DataFrame:
    """Return the rows from the given source."""
    return stores.filter(F.col("source") == source)


def other_source() -> Column:
    """Return an expression for the source that a row is matched against."""
    return F.when(F.col("source") == GI, TH).otherwise(GI)


def filter_coordinates(stores: DataFrame) -> DataFrame:
    """Drop rows whose coordinates are missing, zero or out of range."""
    return stores.filter(is_usable_position())


def clean_names(
    stores: DataFrame, column: str = "name", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add ``name_cleaned``."""
    return stores.withColumn("name_cleaned", clean_name(column, stop_words))


def hash_names(stores: DataFrame) -> DataFrame:
    """Add ``name_hash``, the MD5 of ``name_cleaned``."""
    return stores.withColumn("name_hash", F.md5("name_cleaned"))


def with_geohashes(stores: DataFrame) -> DataFrame:
    """Add ``geohash_150m`` and the coarser blocking key ``geohash_1200m``, both null for invalid coordinates."""
    geohashed = stores.withColumn(
        "geohash_150m", F.when(is_usable_position(), geohash(7))
    )
    return geohashed.withColumn("geohash_1200m", F.substring("geohash_150m", 1, 6))


def with_pairing_columns(
    stores: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the cleaned name, name hash and geohashes needed for pairing, without dropping any rows."""
    return hash_names(clean_names(with_geohashes(stores), stop_words=config.stop_words))


def survivor_order(id_column: str = "id") -> list[Column]:
    """Return the sort order that picks which duplicate to keep: highest id, then position farthest from (0, 0)."""
    return [
        F.desc_nulls_last(id_column),
        F.expr("abs(latitude) + abs(longitude)").desc(),
        *nulls_last("name", "latitude", "longitude"),
    ]


def deduplicate(stores: DataFrame) -> DataFrame:
    """Keep one row per source, cleaned name and geohash cell, breaking ties by the latest ``updated_at``."""
    return first_row_per_group(
        stores, DUPLICATE_KEY, [*survivor_order(), F.desc_nulls_last("updated_at")]
    )


def with_surrogate_keys(stores: DataFrame) -> DataFrame:
    """Add ``generated_id`` and rename the source's ``id`` to ``original_id``."""
    keyed = stores.withColumn("generated_id", generated_id("id", "geohash_150m"))
    return keyed.withColumnRenamed("id", "original_id")


def prepare_source(
    stores: DataFrame,
    as_of: datetime | None,
    config: MatchConfig = DEFAULT_CONFIG,
    sieved: bool = False,
) -> DataFrame:
    """Convert source-tagged rows to prepared rows. Each task deduplicates locally before the single shuffle.

    ``as_of`` becomes every row's ``updated_at``, which incremental runs use to detect new rows.
    If it is ``None``, rows keep their source timestamps.

    If ``sieved`` is set, a Bloom filter lets almost all unique rows skip the shuffle. The input is then
    scanned three times, the first time eagerly, and each output partition is sorted by geohash cell.
    """
    timestamped = (
        stores
        if as_of is None
        else stores.withColumn("updated_at", timestamp_literal(as_of))
    )
    cleaned = clean_names(
        with_geohashes(filter_coordinates(timestamped)), stop_words=config.stop_words
    )
    if sieved:
        # Using explode makes Spark compute the key once instead of for every bit the Bloom filter tests.
        keyed = cleaned.withColumn(
            "_group", F.explode(F.array(F.xxhash64(*DUPLICATE_KEY)))
        )
        duplicate_filter = BloomFilter.of_repeats(keyed, ["_group"])
        deduplicated = duplicate_filter.failing(keyed).unionByName(
            deduplicate(duplicate_filter.passing(keyed))
        )
        # Sort before adding the hashes to reduce memory use.
        deduplicated = deduplicated.sortWithinPartitions("geohash_1200m")
    else:
        # geohash_150m is cheaper to recompute than to shuffle.
        deduplicated = deduplicate(cleaned.drop("geohash_150m")).withColumn(
            "geohash_150m", geohash(7)
        )
    prepared = with_surrogate_keys(hash_names(deduplicated)).selectExpr(
        *PREPARED_COLUMNS
    )
    return prepared.withMetadata(
        "name_cleaned", {_STOP_WORDS_KEY: _serialize_stop_words(config)}
    )


def prepare_lists(
    stores: DataFrame, as_of: datetime | None, config: MatchConfig = DEFAULT_CONFIG
) -> Prepared:
    """Prepare and materialize both sources, for jobs that reuse them without writing prepared tables."""
    jobs = [
        partial(
            materialize, prepare_source(filter_source(stores, source), as_of, config)
        )
        for source in SOURCES
    ]
    return Prepared(*run_in_parallel(stores.sparkSession, jobs))


def _serialize_stop_words(config: MatchConfig) -> str:
    return ", ".join(sorted(set(config.stop_words)))
