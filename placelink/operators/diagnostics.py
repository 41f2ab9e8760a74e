"""Diagnose unmatched stores using their nearest candidates in the other source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, GI_ONLY, TH, MatchConfig
from placelink.functions.keys import UNKNOWN_STORE_IDS
from placelink.functions.packing import (
    pack_hashes,
    restore_derived_columns,
    slimmed,
    unpack_hashes,
    unpacked_hash_columns,
    with_cleaned_names,
)
from placelink.functions.rules import (
    FAILURE_REASONS,
    NO_CANDIDATES,
    SUGGESTIONS,
    first_matching_label,
)
from placelink.operators.aggregates import aggregate_rows, quoted
from placelink.operators.dimension import filter_unmatched_stores
from placelink.operators.nearest import find_nearest_pairs, find_isolated_probes
from placelink.operators.pairing import TIE_BREAKS, score_pairs
from placelink.operators.prepare import Prepared
from placelink.operators.ranking import nulls_last, number_rows, top_k_per_group
from placelink.operators.sieve import BloomFilter


def rank_candidates(
    dimension: DataFrame, prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pair each unmatched store (left) with its nearest prepared stores from the other source (right).

    Candidates may already be matched. They are ranked by distance alone, so names are compared
    only for the top-k pairs. Rows that share a store ID are ranked together.
    """
    k = config.candidates_per_store
    stop_words = config.stop_words
    candidates = prepared.together().drop("updated_at")
    # The search only needs hashes to break ties between candidates with identical coordinates.
    colocated_filter = BloomFilter.of_repeats(
        candidates, ["source", "latitude", "longitude"]
    )
    candidates = slimmed(colocated_filter.failing(candidates), stop_words).unionByName(
        colocated_filter.passing(candidates)
    )
    probes = slimmed(_normalize_unmatched_stores(dimension), stop_words)
    pairs = find_nearest_pairs(
        probes, candidates, "source", k, config.search_meters, TIE_BREAKS
    )
    tie_breaks = [
        *(f"right_{column}" for column in TIE_BREAKS),
        "left_name_hash",
        "left_geohash_1200m",
    ]
    nearest = _top_k_nearest_with_ties(pairs, k, tie_breaks, stop_words)
    order = nulls_last("distance_meters", *tie_breaks)
    return score_pairs(
        top_k_per_group(nearest, ["left_store_id"], order, k, "candidate_rank"), config
    )


def unmatched_diagnostics(
    dimension: DataFrame, prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ranked candidates, each with a match failure reason and a suggested action.

    Distances are rounded only after ranking and labelling. Stores without candidates are
    omitted; use ``find_isolated_stores`` to list them.
    """
    labels = {
        "failure_reason": first_matching_label(FAILURE_REASONS),
        "suggestion": first_matching_label(SUGGESTIONS),
    }
    labelled = rank_candidates(dimension, prepared, config).withColumns(labels)
    return labelled.selectExpr(
        "left_store_id AS store_id",
        "left_record_status AS source",
        "left_name AS unmatched_name",
        "left_name_cleaned AS unmatched_name_cleaned",
        "left_name_hash AS unmatched_name_hash",
        "left_latitude AS unmatched_lat",
        "left_longitude AS unmatched_lon",
        "left_geohash_1200m AS unmatched_geohash_1200m",
        "left_geohash_150m AS unmatched_geohash_150m",
        "right_geohash_1200m AS closest_geohash_1200m",
        "right_geohash_150m AS closest_geohash_150m",
        "candidate_rank",
        "right_name AS closest_candidate_name",
        "right_name_cleaned AS closest_candidate_name_cleaned",
        "right_name_hash AS closest_candidate_name_hash",
        "right_original_id AS closest_candidate_id",
        "right_latitude AS closest_candidate_lat",
        "right_longitude AS closest_candidate_lon",
        "name_similarity AS name_similarity_score",
        "round(distance_meters) AS distance_meters",
        "match_score AS potential_match_score",
        "failure_reason",
        "suggestion",
        "left_updated_at AS updated_at",
    )


def get_nearest_candidates(diagnostics: DataFrame) -> DataFrame:
    """Return the nearest candidate's row for each store in the diagnostics."""
    return diagnostics.filter("candidate_rank = 1")


def sort_for_review(diagnostics: DataFrame) -> DataFrame:
    """Sort the diagnostics by descending potential match score, then by distance."""
    return unpack_hashes(
        pack_hashes(diagnostics).orderBy(
            F.desc_nulls_last("potential_match_score"), "distance_meters"
        )
    )


def build_review_queue(diagnostics: DataFrame) -> DataFrame:
    """Assign each candidate a global position in the manual review queue, highest score first."""
    columns = [
        "store_id",
        "candidate_rank",
        "unmatched_name",
        "closest_candidate_name",
        "potential_match_score",
        "distance_meters",
        "suggestion",
    ]
    order = [
        F.desc_nulls_last("potential_match_score"),
        "distance_meters",
        "store_id",
        "candidate_rank",
    ]
    return number_rows(diagnostics.select(*columns), order, "queue_position").select(
        "queue_position", *columns
    )


def compute_failure_distribution(diagnostics: DataFrame) -> DataFrame:
    """Compute the count and share of stores per failure reason, based on each store's nearest candidate."""
    aggregations = (
        {
            "failure_reason": reason,
            "stores": f"count_if(failure_reason = {reason})",
            "total": "count(*)",
        }
        for reason in map(quoted, FAILURE_REASONS)
    )
    counts = aggregate_rows(get_nearest_candidates(diagnostics), aggregations).filter(
        "stores > 0"
    )
    return counts.selectExpr("failure_reason", "stores", "stores / total AS share")


def find_isolated_stores(
    dimension: DataFrame, prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return unmatched stores with no candidate in the search radius, and the distance to the nearest one."""
    stores = _normalize_unmatched_stores(dimension).select(
        "source", "store_id", "record_status", "name", "latitude", "longitude"
    )
    return find_isolated_probes(
        stores, prepared.together(), "source", config.search_meters
    ).selectExpr(
        "store_id",
        "record_status AS source",
        "name AS store_name",
        "latitude",
        "longitude",
        f"'{NO_CANDIDATES}' AS failure_reason",
        "nearest_meters",
    )


def _top_k_nearest_with_ties(
    pairs: DataFrame, k: int, tie_breaks: list[str], stop_words: Sequence[str]
) -> DataFrame:
    """Shuffle compact pairs by store ID, keep the ``k`` nearest including ties, and restore derived columns.

    Any number of stores can share an unknown ID, so their ties are broken before the shuffle.
    """
    is_unknown = F.col("left_store_id").isin(*UNKNOWN_STORE_IDS)
    pairs = with_cleaned_names(pairs, stop_words, is_unknown)
    hashes = unpacked_hash_columns(pairs)
    unknown_id_order = (
        F.when(is_unknown, hashes.get(column, F.col(column))).asc_nulls_last()
        for column in tie_breaks
    )
    rank = F.rank().over(
        Window.partitionBy("left_store_id").orderBy(
            "distance_meters", *unknown_id_order
        )
    )
    return restore_derived_columns(
        pairs.withColumn("_place", rank).filter(F.col("_place") <= k).drop("_place"),
        stop_words,
    )


def _normalize_unmatched_stores(dimension: DataFrame) -> DataFrame:
    """Project single-source rows from both sources to a common schema, with ``source`` set to the one to search."""
    return filter_unmatched_stores(dimension).selectExpr(
        f"if(record_status = '{GI_ONLY}', '{TH}', '{GI}') AS source",
        "store_id",
        "record_status",
        "store_name AS name",
        "coalesce(gi_name_cleaned, th_name_cleaned) AS name_cleaned",
        "coalesce(gi_name_hash, th_name_hash) AS name_hash",
        "latitude",
        "longitude",
        "geohash_1200m",
        "geohash_150m",
        "updated_at",
    )
