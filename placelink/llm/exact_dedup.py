"""Exact deduplication that handles heavy hitters before the shuffle to avoid skew. Runs entirely in the JVM.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null is
treated as empty, and texts of any length are compared in full by SHA-256. The smallest id in each duplicate
group is kept; null ids sort last. Empty input returns an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.documents import pack_columns, unpack_columns, sanitize_text
from placelink.operators.joins import lookup_join
from placelink.operators.ranking import first_row_per_group, nulls_last
from placelink.runtime import materialize

# A digest is a heavy hitter if it occurs in more than this share of all rows, so there are fewer than 10,000.
HEAVY_HITTER_SHARE = 1e-4

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(column: str) -> Column:
    """Return the lowercase hex SHA-256 of a text after collapsing each whitespace run to one space."""
    return F.sha2(F.regexp_replace(sanitize_text(column), _IRREGULAR_SPACE, " "), 256)


def find_exact_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Identical rows each count towards ``group_size`` and get the same result. Other input columns are ignored.
    """
    digests = _compute_digests(docs, id_column, text_column)
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, heavy_share)), "digest", "left"
    )
    non_skewed = joined.filter("group_size IS NULL").select("digest", "id")
    non_skewed = lookup_join(
        non_skewed,
        _group_by_digest(non_skewed).filter("group_size > 1"),
        ["digest"],
        "left",
    )
    keep_id = F.coalesce("keep_id", "id")
    return (
        joined.filter("group_size IS NOT NULL")
        .unionByName(non_skewed)
        .select(
            F.col("id").alias(id_column),
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return exactly one row per distinct text with all columns unchanged, even if entire rows are duplicated.

    Duplicates of heavy hitters are filtered out map-side, before the shuffle.
    """
    heavy_hitters = find_heavy_hitters(
        _compute_digests(docs, id_column, text_column), heavy_share
    )
    rows = pack_columns(docs, id=F.col(id_column), digest=text_digest(text_column))
    candidates = rows.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        "group_size IS NULL OR id <=> keep_id"
    )
    return unpack_columns(first_row_per_group(candidates, ["digest"], nulls_last("id")))


def find_heavy_hitters(
    digests: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each heavy hitter (fewer than ``1 / heavy_share`` rows).

    ``freqItems`` is Spark's Misra-Gries summary: each task keeps ``1 / heavy_share`` counters, and the
    summaries are merged. It can return false positives, so its candidates are verified with exact counts.
    """
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    candidates = keyed.freqItems(["key"], heavy_share).select(
        F.explode("key_freqItems").alias("key")
    )
    exact_counts = _group_by_digest(
        keyed.join(F.broadcast(candidates), "key", "left_semi")
    )
    return materialize(
        exact_counts.filter(
            F.col("group_size") > max(1.0, heavy_share * digests.count())
        )
    )


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return materialize(
        docs.select(
            F.col(id_column).alias("id"), text_digest(text_column).alias("digest")
        )
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
