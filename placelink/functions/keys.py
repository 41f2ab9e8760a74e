"""Key expressions for prepared stores and dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.config import SOURCES

# Placeholder ids shared by all rows without a source id. They do not identify a store.
UNKNOWN_STORE_IDS = ("UNKNOWN", *(f"{source}_UNKNOWN" for source in SOURCES))


def generated_id(source_id: str, cell: str) -> Column:
    """Build a prepared store's surrogate key, which changes with its cell and is null if the source id is null."""
    return F.md5(F.concat(F.col(source_id).cast("string"), cell))


def matched_store_id(gi_key: Column | str, th_key: Column | str) -> Column:
    """Build the store id for a matched pair."""
    return F.coalesce(F.concat(gi_key, F.lit("_"), th_key), F.lit("UNKNOWN"))


def single_store_id(source: str, key: Column | str) -> Column:
    """Build the store id for a store found in only one source."""
    return F.concat(F.lit(f"{source}_"), F.coalesce(key, F.lit("UNKNOWN")))


def superseded_store_ids(matched_id: str) -> Column:
    """Return the two single-source ids that a matched store id replaces, or null if its keys are unknown."""
    keys = F.split(matched_id, "_")
    single_source_ids = [
        single_store_id(source, F.get(keys, index))
        for index, source in enumerate(SOURCES)
    ]
    return F.when(F.size(keys) == 2, F.array(*single_source_ids))


def node_key(
    source: Column | str = "source",
    cell: Column | str = "geohash_1200m",
    name_hash: str = "name_hash",
) -> Column:
    """Build a readable key for a newly prepared row. Unlike ``generated_id``, it is unique and non-null."""
    return F.concat_ws(":", source, cell, F.coalesce(name_hash, F.lit("")))
