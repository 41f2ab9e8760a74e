"""Detect and apply changes between a stored dimension and incoming rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import MATCHED
from placelink.functions.rules import first_matching_label
from placelink.operators.joins import lookup_join
from placelink.operators.sieve import BloomFilter, bloom_filter_join
from placelink.runtime import materialize

INSERT = "INSERT"
AMBIGUOUS_KEY = "AMBIGUOUS_KEY"
NO_CHANGE = "NO_CHANGE"

# The first matching condition sets an incoming row's change type. Changes to or from null are ignored.
CHANGE_TYPES = {
    INSERT: "previous IS NULL",
    AMBIGUOUS_KEY: "key_repeats",
    "SCORE_CHANGED": "match_score != previous.match_score",
    "STATUS_CHANGED": "record_status != previous.record_status",
    "NAME_CHANGED": "store_name != previous.store_name",
    "LOCATION_CHANGED": "latitude != previous.latitude OR longitude != previous.longitude",
    NO_CHANGE: "true",
}

# Columns overwritten on update. All others keep the values from the store's initial load.
UPDATED_COLUMNS = (
    "store_name",
    "latitude",
    "longitude",
    "record_status",
    "gi_original_id",
    "th_original_id",
    "match_score",
    "data_quality_flag",
    "change_type",
    "updated_at",
)

_COMPARED_COLUMNS = (
    "record_status",
    "store_name",
    "latitude",
    "longitude",
    "match_score",
)


def prefilter_stored_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter stored rows to the incoming store ids without shuffling them. May keep Bloom filter false positives."""
    return BloomFilter.of(incoming, [F.col("store_id").cast("string")]).passing(stored)


def prune_unchanged_rows(
    left: DataFrame, right: DataFrame, only_of_one: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Drop from both dimensions nearly all store ids that appear once in each with the same compared values.

    Only two hashes per row are shuffled to find them. Every other id keeps all its rows on both sides;
    with ``only_of_one``, this is guaranteed only for ids present in ``left``.
    """
    row_hash = F.xxhash64(
        "store_id", *_COMPARED_COLUMNS, *map(F.isnull, _COMPARED_COLUMNS)
    )
    hashed_dfs = (
        df.select(F.xxhash64("store_id").alias("id"), row_hash.alias(side))
        for side, df in (("one", left), ("other", right))
    )
    changed_ids_df = (
        next(hashed_dfs)
        .unionByName(next(hashed_dfs), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("count(*) = 2 AND max(one) <=> max(other) AS is_unchanged"),
            F.count("one").alias("in_one"),
        )
        .filter(
            "NOT is_unchanged AND in_one > 0" if only_of_one else "NOT is_unchanged"
        )
    )
    changed_id_filter = BloomFilter(
        materialize(changed_ids_df.select("id")), ["store_id"]
    )
    return changed_id_filter.passing(left), changed_id_filter.passing(right)


def with_previous_values(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``previous`` struct with the stored values for each incoming row's store id.

    ``key_repeats`` flags ids that are duplicated in either table. Both tables are aggregated to one row per id
    before the join, so an id shared by millions of rows causes no fan-out. Nearly all rows with a new id
    bypass the shuffle. Both inputs are scanned several times, so they should be materialized.
    """
    stored_id_filter = BloomFilter.of(stored, [F.col("store_id").cast("string")])
    candidates_df = stored_id_filter.passing(incoming)
    new_df = stored_id_filter.failing(incoming)
    previous_df = (
        stored.select(
            "store_id", F.struct(*_COMPARED_COLUMNS, "updated_at").alias("previous")
        )
        .unionByName(candidates_df.select("store_id"), allowMissingColumns=True)
        .groupBy("store_id")
        .agg(F.max("previous").alias("previous"), F.expr("count(*) > 2 AS key_repeats"))
        .filter(F.isnotnull("previous"))
    )
    return lookup_join(candidates_df, previous_df, ["store_id"], "left").unionByName(
        new_df, allowMissingColumns=True
    )


def classify_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the new and changed incoming rows, labelled with their ``change_type``.

    ``AMBIGUOUS_KEY`` marks rows that cannot be matched one-to-one to a stored row because their id is duplicated.
    """
    change_columns = {
        "change_type": first_matching_label(CHANGE_TYPES),
        "previous_updated_at": F.expr("if(key_repeats, NULL, previous.updated_at)"),
    }
    classified_df = with_previous_values(incoming, stored).withColumns(change_columns)
    return classified_df.filter(F.col("change_type") != NO_CHANGE).select(
        *incoming.columns
    )


def get_ambiguous_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that a merge skips because their key is ambiguous."""
    return changes.filter(F.col("change_type") == AMBIGUOUS_KEY)


def get_applicable_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that a merge applies."""
    return changes.filter(F.col("change_type") != AMBIGUOUS_KEY)


def get_inserts(changes: DataFrame) -> DataFrame:
    """Return the changes that insert a new store."""
    return changes.filter(F.col("change_type") == INSERT)


def get_updates(changes: DataFrame) -> DataFrame:
    """Return the changes that update a stored row. There is at most one per store id."""
    return changes.filter(~F.col("change_type").isin(INSERT, AMBIGUOUS_KEY))


def merge_upsert(
    stored: DataFrame,
    changes: DataFrame,
    update_columns: Sequence[str] = UPDATED_COLUMNS,
) -> DataFrame:
    """Return the dimension with the classified changes upserted. Updates may set nulls; rows are never deleted."""
    updates_df = get_updates(changes).select(
        "store_id", F.struct(*update_columns).alias("new")
    )
    select_exprs = [
        (
            f"if(new IS NULL, {column}, new.{column}) AS {column}"
            if column in update_columns
            else column
        )
        for column in stored.columns
    ]
    merged_df = bloom_filter_join(stored, updates_df, ["store_id"], "left").selectExpr(
        *select_exprs
    )
    return merged_df.unionByName(get_inserts(changes))


def dimension_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two versions of the dimension.

    ``drift`` is ``REMOVED`` or ``ADDED`` if the store id exists in only one version, and ``CHANGED`` otherwise.
    """
    columns = ["store_id", *_COMPARED_COLUMNS]
    before, after = prune_unchanged_rows(before, after)
    combined_df = before.selectExpr(*columns, "false AS later").unionByName(
        after.selectExpr(*columns, "true AS later")
    )
    counts_df = combined_df.groupBy(*columns).agg(
        F.expr("count_if(NOT later) AS rows_before"),
        F.expr("count_if(later) AS rows_after"),
    )
    drift = first_matching_label(
        {"REMOVED": "NOT any(later)", "ADDED": "every(later)", "CHANGED": "true"}
    )
    store_drift_df = combined_df.groupBy("store_id").agg(drift.alias("drift"))
    return lookup_join(
        counts_df.filter("rows_before != rows_after"), store_drift_df, ["store_id"]
    )


def version_turnover(versions: Sequence[DataFrame]) -> DataFrame:
    """Count the rows, matches, and distinct store ids added and removed in each successive version (``run_no``).

    An empty version is omitted unless it removed ids. Each id is shuffled as its 16-byte MD5 with two bitmasks
    per 64 runs: ``holds`` marks the runs that contain it, and ``held`` the runs whose previous run did.
    """
    run_dfs = (
        df.select(F.lit(n).alias("run_no"), "store_id", "record_status")
        for n, df in enumerate(versions)
    )
    combined_df = reduce(DataFrame.union, run_dfs)
    counts_df = combined_df.groupBy("run_no").agg(
        F.count("*").alias("dimension_rows"),
        F.count_if(F.col("record_status") == MATCHED).alias("matched_rows"),
    )
    current_run_sql = "run_no DIV 64, shiftleft(1L, run_no), 0L"
    next_run_sql = "(run_no + 1) DIV 64, 0L, shiftleft(1L, run_no + 1)"
    turnover_df = (
        combined_df.selectExpr("unhex(md5(store_id)) AS id", "run_no")
        .selectExpr(
            "id", f"stack(2, {current_run_sql}, {next_run_sql}) AS (runs, holds, held)"
        )
        .groupBy("id", "runs")
        .agg(F.bit_or("holds").alias("holds"), F.bit_or("held").alias("held"))
        .groupBy("runs", "holds", "held")
        .agg(F.count("*").alias("ids"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(holds ^ held, bit) = 1")
        .groupBy(F.expr("int(runs * 64 + bit) AS run_no"))
        .agg(
            F.expr("sum(ids * getbit(holds, bit)) AS added_ids"),
            F.expr("sum(ids * getbit(held, bit)) AS removed_ids"),
        )
        .filter(F.col("run_no") < len(versions))
    )
    return counts_df.join(turnover_df, "run_no", "full").fillna(0)
