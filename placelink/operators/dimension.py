"""Build the store dimension: one row per match and one per single-source store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import (
    DEFAULT_CONFIG,
    GI,
    GI_ONLY,
    MATCHED,
    SOURCES,
    TH,
    TH_ONLY,
    MatchConfig,
)
from placelink.functions.keys import (
    matched_store_id,
    single_store_id,
    superseded_store_ids,
)
from placelink.functions.names import clean_name
from placelink.functions.rules import QUALITY_FLAGS, first_matching_label
from placelink.functions.times import EPOCH, timestamp_literal
from placelink.operators.cell_matching import match_within_cells, find_cross_task_cells
from placelink.operators.joins import lookup_join
from placelink.operators.matching import select_best_match
from placelink.operators.narrowing import prune_to_match_candidates
from placelink.operators.pairing import find_best_match_candidates, materialize_compact
from placelink.operators.prepare import Prepared
from placelink.operators.sieve import BloomFilter, bloom_filter_join
from placelink.runtime import run_in_parallel, materialize
from placelink.schemas import DIMENSION_COLUMNS

INITIAL_LOAD = "INITIAL_LOAD"

MATCHED_STORE_COLUMNS = ("store_id", "store_name", "latitude", "longitude")


def unify(prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the full dimension. The prepared rows are read several times, so materialize them first."""
    return _unify(prepared, config)


def unify_since_watermark(
    prepared: Prepared, watermark: datetime, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build dimension rows incrementally for the prepared rows loaded after ``watermark``.

    Only pairs with at least one new row are ranked, so an existing GI store can gain a second, even weaker, match.
    """
    is_new = is_loaded_after(watermark)
    new = Prepared(prepared.gi.filter(is_new), prepared.th.filter(is_new))
    gi, th = prune_to_match_candidates(prepared, new.together(), config)
    if not config.across_cells:
        # Existing stores are only needed in cells with a new store from the other source, however many such cells exist.
        gi, th = (
            new_rows.unionByName(
                BloomFilter.of(other_new_rows, ["geohash_1200m"]).passing(
                    stores.filter(~is_new.eqNullSafe(True))
                )
            )
            for stores, new_rows, other_new_rows in (
                (gi, new.gi, new.th),
                (th, new.th, new.gi),
            )
        )
    return _unify(Prepared(gi, th), config, touching=is_new)


def get_high_water_mark(df: DataFrame, column: str = "updated_at") -> datetime:
    """Return the latest timestamp in ``column``, or the Unix epoch if there is none."""
    return EPOCH + timedelta(
        microseconds=df.agg(F.unix_micros(F.max(column))).first()[0] or 0
    )


def is_loaded_after(watermark: datetime, column: str = "updated_at") -> Column:
    """Return a predicate for rows strictly newer than ``watermark``."""
    return F.col(column) > timestamp_literal(watermark)


def build_golden_records(best_matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one record per match with GI's name, coordinates and geohashes, TH's coordinates, and both keys."""
    return best_matches.selectExpr(
        "left_generated_id AS gi_generated_id",
        "right_generated_id AS th_generated_id",
        "left_name AS store_name",
        "left_latitude AS latitude",
        "left_longitude AS longitude",
        "left_geohash_1200m AS geohash_1200m",
        "left_geohash_150m AS geohash_150m",
        "right_latitude AS closest_lat",
        "right_longitude AS closest_lon",
        *_alias_source_columns(GI, "left_"),
        *_alias_source_columns(TH, "right_"),
        "distance_meters",
        "name_similarity",
        "match_score",
        "greatest(left_updated_at, right_updated_at) AS updated_at",
        *extra_columns,
    )


def materialize_matches(
    best_matches: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Materialize the best matches for reuse and return their golden records with store IDs."""
    store_id = matched_store_id("gi_generated_id", "th_generated_id")
    matches = build_golden_records(materialize_compact(best_matches, config))
    return matches.withColumns({"store_id": store_id, "record_status": F.lit(MATCHED)})


def build_single_source_records(stores: DataFrame, source: str) -> DataFrame:
    """Build one record per unmatched store, omitting the match-only columns."""
    return stores.withColumn(
        "store_id", single_store_id(source, "generated_id")
    ).selectExpr(
        "store_id",
        "name AS store_name",
        "latitude",
        "longitude",
        "geohash_1200m",
        "geohash_150m",
        *_alias_source_columns(source),
        "0D AS match_score",
        f"'{source}_ONLY' AS record_status",
        "updated_at",
    )


def filter_unmatched_rows(
    stores: DataFrame, matched_keys: DataFrame, use_bloom_filter: bool = False
) -> DataFrame:
    """Return the prepared rows whose ``generated_id`` is null or absent from the single-column ``matched_keys``.

    With ``use_bloom_filter``, both inputs are read several times, but for nearly all stores at most the key is shuffled.
    """
    join_key = ["generated_id"]
    keys = matched_keys.toDF(*join_key).filter("generated_id IS NOT NULL")
    if not use_bloom_filter:
        return lookup_join(stores, keys.distinct(), join_key, "left_anti")
    matched_filter = BloomFilter.of(keys, join_key)
    flagged_keys = (
        matched_filter.passing(stores)
        .selectExpr(*join_key, "false AS is_matched")
        .union(keys.selectExpr(*join_key, "true"))
    )
    false_positive_keys = (
        flagged_keys.groupBy(*join_key)
        .agg(F.expr("any(is_matched) AS is_matched"))
        .filter("NOT is_matched")
    )
    false_positives = bloom_filter_join(
        stores,
        materialize(false_positive_keys.select(*join_key)),
        join_key,
        "left_semi",
    )
    return matched_filter.failing(stores).unionByName(false_positives)


def union_statuses(
    matches: DataFrame, gi_only: DataFrame, th_only: DataFrame
) -> DataFrame:
    """Union matched, GI-only and TH-only rows, filling missing columns with nulls."""
    return matches.unionByName(gi_only, allowMissingColumns=True).unionByName(
        th_only, allowMissingColumns=True
    )


def to_dimension_rows(records: DataFrame, change_type: str = INITIAL_LOAD) -> DataFrame:
    """Add the data quality flag and change-tracking columns, then project to the dimension schema."""
    metadata_columns = {
        "data_quality_flag": first_matching_label(QUALITY_FLAGS),
        "change_type": F.lit(change_type),
        "previous_updated_at": F.lit(None).cast("timestamp"),
    }
    return records.withColumns(metadata_columns).select(*DIMENSION_COLUMNS)


def assemble_dimension(
    best_matches: DataFrame,
    stores: Prepared,
    change_type: str = INITIAL_LOAD,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build dimension rows for the best matches and for the ``stores`` left unmatched."""
    # Only cross-cell matching passes full store lists here, where Bloom filters are worth their extra jobs.
    matches = materialize_matches(best_matches, config)
    use_bloom_filter = config.across_cells
    gi_only = build_single_source_records(
        filter_unmatched_rows(
            stores.gi, matches.select("gi_generated_id"), use_bloom_filter
        ),
        GI,
    )
    th_only = build_single_source_records(
        filter_unmatched_rows(
            stores.th, matches.select("th_generated_id"), use_bloom_filter
        ),
        TH,
    )
    return to_dimension_rows(union_statuses(matches, gi_only, th_only), change_type)


def filter_status(dimension: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return the rows with one of the given record statuses."""
    return dimension.filter(F.col("record_status").isin(*statuses))


def matched_stores(dimension: DataFrame) -> DataFrame:
    """Return the ID, name and coordinates of stores found in both sources."""
    return filter_status(dimension, [MATCHED]).select(*MATCHED_STORE_COLUMNS)


def filter_unmatched_stores(dimension: DataFrame) -> DataFrame:
    """Return the rows for stores found in only one source."""
    return filter_status(dimension, [GI_ONLY, TH_ONLY])


def reclean_unmatched_stores(dimension: DataFrame, config: MatchConfig) -> DataFrame:
    """Return unmatched stores with names recleaned using the configured stop words, leaving hashes unchanged."""
    stores = filter_unmatched_stores(dimension)
    for source in SOURCES:
        cleaned = F.when(
            F.col("record_status") == f"{source}_ONLY",
            clean_name("store_name", config.stop_words),
        )
        stores = stores.withColumn(f"{source.lower()}_name_cleaned", cleaned)
    return stores


def drop_superseded_rows(
    dimension: DataFrame, matches: DataFrame, few_matches: bool = False
) -> DataFrame:
    """Drop the single-source rows of stores that appear in ``matches``.

    Unless ``few_matches`` is set, a Bloom filter first prunes the IDs that have no single-source row.
    """
    superseded = matches.select(
        F.explode(superseded_store_ids("store_id")).alias("store_id")
    )
    if not few_matches:
        single_source_filter = BloomFilter.of(
            dimension.filter(F.substring_index("store_id", "_", 1).isin(*SOURCES)),
            ["store_id"],
        )
        superseded = single_source_filter.passing(superseded)
    return bloom_filter_join(
        dimension, materialize(superseded.distinct()), ["store_id"], "left_anti"
    )


def _unify(
    prepared: Prepared, config: MatchConfig, touching: Column | None = None
) -> DataFrame:
    """Match each cell within its join task where possible, falling back to pairwise matching for other stores."""

    def match_pairwise(stores: Prepared) -> DataFrame:
        output_stores = (
            stores
            if touching is None
            else Prepared(*(df.filter(touching) for df in stores))
        )
        pairs = find_best_match_candidates(*stores, config, touching=touching)
        best_matches = (
            _select_best_matches(materialize_compact(pairs, config))
            if config.across_cells
            else select_best_match(pairs)
        )
        return assemble_dimension(best_matches, output_stores, config=config)

    if config.across_cells:
        return match_pairwise(prepared)
    cross_task_cells = materialize(find_cross_task_cells(prepared))
    if cross_task_cells.isEmpty():
        return _outcomes_to_dimension_rows(
            match_within_cells(prepared, config, touching)
        )
    cell_filter = BloomFilter.of(cross_task_cells, cross_task_cells.columns)
    fallback_stores = run_in_parallel(
        cross_task_cells.sparkSession,
        [partial(materialize, cell_filter.passing(df)) for df in prepared],
    )
    local_outcomes = match_within_cells(
        Prepared(*map(cell_filter.failing, prepared)), config, touching
    )
    return _outcomes_to_dimension_rows(local_outcomes).unionByName(
        match_pairwise(Prepared(*fallback_stores))
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Select the best match for each left key, skipping the shuffle for keys with a single pair."""
    # Use explode so the key is computed once rather than for every bit that the Bloom filter tests.
    keyed = pairs.withColumn("_key", F.explode(F.array("left_generated_id")))
    duplicate_filter = BloomFilter.of_repeats(keyed, ["_key"])
    return (
        select_best_match(duplicate_filter.passing(keyed))
        .unionByName(duplicate_filter.failing(keyed))
        .drop("_key")
    )


def _outcomes_to_dimension_rows(outcomes: DataFrame) -> DataFrame:
    """Convert ``match_within_cells`` output to dimension rows. TH-only stores use their own values in place of GI's."""
    is_matched, is_th_only = (
        F.col("record_status") == status for status in (MATCHED, TH_ONLY)
    )
    overrides = {"match_score": F.coalesce("match_score", F.lit(0.0))}
    for column in ("name", "latitude", "longitude", "geohash_1200m", "geohash_150m"):
        overrides[f"left_{column}"] = F.when(
            is_th_only, F.col(f"right_{column}")
        ).otherwise(F.col(f"left_{column}"))
    for column in ("right_latitude", "right_longitude"):
        overrides[column] = F.when(is_matched, F.col(column))
    store_id = (
        F.when(is_matched, matched_store_id("gi_generated_id", "th_generated_id"))
        .when(is_th_only, single_store_id(TH, "th_generated_id"))
        .otherwise(single_store_id(GI, "gi_generated_id"))
    )
    return to_dimension_rows(
        build_golden_records(
            outcomes.withColumns(overrides), "record_status"
        ).withColumn("store_id", store_id)
    )


def _alias_source_columns(source: str, prefix: str = "") -> list[str]:
    columns = ("original_id", "name_cleaned", "name_hash")
    return [f"{prefix}{column} AS {source.lower()}_{column}" for column in columns]
