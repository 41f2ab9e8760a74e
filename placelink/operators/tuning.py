"""What-if analysis for evaluating changes to the matching rule before release."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.functions.keys import node_key
from placelink.functions.names import normalize_name, words
from placelink.functions.rules import CLOSE_BUT_DIFFERENT_NAME, first_matching_label
from placelink.operators.aggregates import aggregate_rows
from placelink.operators.diagnostics import get_nearest_candidates
from placelink.operators.matching import find_best_matches
from placelink.operators.pairing import PAIRING_COLUMNS, find_similar_pairs
from placelink.operators.prepare import Prepared
from placelink.runtime import run_in_parallel, materialize

SWEEP_SIMILARITY_THRESHOLDS = (70, 75, 80, 85, 90, 95)
SWEEP_DISTANCES_METERS = (50, 100, 150, 200, 500)

_EFFECT_CONDITIONS = {
    "GAINED": "old_score IS NULL",
    "LOST": "new_score IS NULL",
    "SWITCHED": "old_th_generated_id IS DISTINCT FROM new_th_generated_id",
    "RESCORED": "old_score != new_score",
}


def sweep_thresholds(
    prepared: Prepared,
    similarities: Sequence[int] = SWEEP_SIMILARITY_THRESHOLDS,
    meters: Sequence[int] = SWEEP_DISTANCES_METERS,
) -> DataFrame:
    """Count the pairs and stores matched by each combination of similarity and distance thresholds.

    All combinations are aggregated together from a single join at the loosest thresholds.
    """
    gi, th = (
        df.select(node_key().alias("store"), "name_cleaned", "latitude", "longitude")
        for df in prepared
    )
    pairs = find_similar_pairs(gi, th, max(meters), min(similarities))
    unpivoted = pairs.selectExpr(
        "stack(2, true, left_store, false, right_store) AS (is_gi, store)",
        "name_similarity",
        "distance_meters",
    )
    grid = list(product(similarities, meters))
    per_store = unpivoted.groupBy("store", "is_gi").agg(
        *(
            F.expr(
                f"count_if(name_similarity > {s} AND distance_meters < {m}) AS pairs_{s}_{m}"
            )
            for s, m in grid
        )
    )
    totals = (
        {
            "min_similarity": str(s),
            "max_meters": str(m),
            "pairs": f"coalesce(sum(if(is_gi, pairs_{s}_{m}, 0)), 0)",
            "gi_rows": f"count_if(is_gi AND pairs_{s}_{m} > 0)",
            "th_rows": f"count_if(NOT is_gi AND pairs_{s}_{m} > 0)",
        }
        for s, m in grid
    )
    return aggregate_rows(per_store, totals)


def compute_rule_change_impact(
    prepared: Prepared, revised: MatchConfig, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the GI stores whose match would be gained, lost, switched or rescored under the ``revised`` config."""
    return _compare_best_matches(
        find_best_matches(prepared, config),
        find_best_matches(prepared.under_rule(revised), revised),
    )


def compute_revised_cleaning_impact(
    prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the GI stores whose match would be gained, lost, switched or rescored by using ``normalize_name``."""
    # Keep the stored hashes as tie-breakers, so that only the name cleaning can change a best match.
    normalized_dfs = (
        stores.withColumn("name_cleaned", normalize_name("name", config.stop_words))
        for stores in prepared
    )
    jobs = [
        partial(materialize, stores.select("generated_id", *PAIRING_COLUMNS))
        for stores in normalized_dfs
    ]
    normalized = Prepared(*run_in_parallel(prepared.gi.sparkSession, jobs))
    return _compare_best_matches(
        find_best_matches(prepared, config), find_best_matches(normalized, config)
    )


def count_mismatched_name_words(diagnostics: DataFrame) -> DataFrame:
    """Count how often each word appears in only one name of a nearby pair, and how often it is the only difference."""
    nearby_pairs = get_nearest_candidates(diagnostics).filter(
        F.col("failure_reason") == CLOSE_BUT_DIFFERENT_NAME
    )
    store_words = words("unmatched_name_cleaned")
    candidate_words = words("closest_candidate_name_cleaned")
    differences = nearby_pairs.select(
        F.concat(
            F.array_except(store_words, candidate_words),
            F.array_except(candidate_words, store_words),
        ).alias("words")
    )
    return (
        differences.selectExpr("explode(words) AS word", "size(words) = 1 AS alone")
        .groupBy("word")
        .agg(
            F.count("*").alias("one_sided_rows"),
            F.count_if("alone").alias("sole_difference_rows"),
        )
    )


def _compare_best_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = (
        best_matches.filter("left_generated_id IS NOT NULL").selectExpr(
            "left_generated_id AS gi_generated_id",
            f"right_generated_id AS {prefix}_th_generated_id",
            f"match_score AS {prefix}_score",
        )
        for prefix, best_matches in (("old", before), ("new", after))
    )
    compared = old.join(new, "gi_generated_id", "full").withColumn(
        "effect", first_matching_label(_EFFECT_CONDITIONS)
    )
    return compared.filter(F.isnotnull("effect")).select(
        "gi_generated_id",
        "effect",
        "old_th_generated_id",
        "new_th_generated_id",
        "old_score",
        "new_score",
    )
