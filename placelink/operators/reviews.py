"""Resolve data stewards' verdicts on store pairs and use them to evaluate or override the matching rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, SOURCES, TH, MatchConfig
from placelink.operators.aggregates import aggregate_rows
from placelink.operators.joins import Tiles, lookup_join
from placelink.operators.matching import match_order, rename_sides_to_sources
from placelink.operators.pairing import (
    PAIRING_COLUMNS,
    find_accepted_pairs,
    prefix_side_columns,
    find_best_match_candidates,
    with_distance,
    score_pairs,
)
from placelink.operators.prepare import (
    Prepared,
    clean_names,
    filter_coordinates,
    hash_names,
    filter_source,
)
from placelink.operators.ranking import first_row_per_group, nulls_last
from placelink.runtime import materialize

# GI stores whose id is divisible by this value are held out from training, along with all their pairs.
HOLDOUT_MODULUS = 4


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_same`` verdict for each ``gi_id`` and ``th_id`` pair."""
    decided = reviews.filter(F.isnotnull("is_same"))
    latest = first_row_per_group(
        decided, ["gi_id", "th_id"], [F.desc("reviewed_at"), F.desc("review_id")]
    )
    return latest.select("gi_id", "th_id", "is_same")


def build_reviewed_pairs(
    stores: DataFrame, reviews: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join the latest verdicts to each store's latest valid row, score the pairs and add a ``held_out`` flag."""
    pairs = get_latest_verdicts(reviews)
    latest_first = [
        F.desc_nulls_last("updated_at"),
        *nulls_last("name", "latitude", "longitude"),
    ]
    for source, side in ((GI, "left"), (TH, "right")):
        join_key = f"{source.lower()}_id"
        source_df = first_row_per_group(
            filter_coordinates(filter_source(stores, source)), ["id"], latest_first
        )
        source_df = source_df.selectExpr(
            f"id AS {join_key}", "name", "latitude", "longitude"
        )
        source_df = hash_names(clean_names(source_df, stop_words=config.stop_words))
        pairs = lookup_join(
            pairs, prefix_side_columns(source_df, side, [join_key]), [join_key]
        )
    scored = score_pairs(with_distance(pairs), config)
    return scored.withColumn("held_out", F.col("gi_id") % HOLDOUT_MODULUS == 0)


def evaluate_match_rules(
    reviewed_pairs: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute precision, recall and F1 using each tier's score as the acceptance threshold."""
    tier_aggregates = (
        {
            "min_score": f"int({score})",
            "true_positives": f"count_if(is_same AND match_score >= {score})",
            "false_positives": f"count_if(NOT is_same AND match_score >= {score})",
            "false_negatives": f"count_if(is_same AND (match_score >= {score}) IS NOT TRUE)",
            "true_negatives": f"count_if(NOT is_same AND (match_score >= {score}) IS NOT TRUE)",
        }
        for score in sorted({tier.score for tier in config.tiers})
    )
    return aggregate_rows(reviewed_pairs, tier_aggregates).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
        "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1",
    )


def apply_review_verdicts(
    prepared: Prepared, reviews: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each GI store's best match, excluding rejected pairs and preferring confirmed ones at any distance."""
    gi, th = (
        stores.select("generated_id", "original_id", *PAIRING_COLUMNS)
        for stores in prepared
    )
    ids = ["left_original_id", "right_original_id"]
    verdicts = materialize(get_latest_verdicts(reviews).toDF(*ids, "is_same"))

    # Only stores with a rejected pair may need to fall back to a lower-ranked candidate.
    rejected = verdicts.filter("NOT is_same")
    rejected_ids = rejected.selectExpr("left_original_id AS original_id").distinct()
    with_rejection, without_rejection = (
        lookup_join(gi, rejected_ids, ["original_id"], how)
        for how in ("left_semi", "left_anti")
    )
    rule_matches = find_accepted_pairs(with_rejection, th, config).join(
        rejected, ids, "left_anti"
    )
    rule_matches = rule_matches.unionByName(
        find_best_match_candidates(without_rejection, th, config)
    )
    confirmed = materialize(
        Tiles(
            verdicts.filter("is_same").select(*ids),
            prefix_side_columns(gi, "left"),
            ids[:1],
        ).join()
    )
    confirmed = score_pairs(
        with_distance(
            Tiles(confirmed, prefix_side_columns(th, "right"), ids[1:]).join()
        ),
        config,
    )

    candidates = confirmed.withColumn("decided_by", F.lit("REVIEW")).unionByName(
        rule_matches.withColumn("decided_by", F.lit("RULE"))
    )
    best_matches = first_row_per_group(
        candidates,
        ["left_generated_id"],
        [F.col("decided_by") != "REVIEW", *match_order()],
    )
    return rename_sides_to_sources(best_matches).select(
        "gi_generated_id",
        "th_generated_id",
        "gi_original_id",
        "th_original_id",
        "distance_meters",
        "match_score",
        "decided_by",
    )


def find_orphan_reviews(stores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviews that reference an id missing from the corresponding source."""
    checked = reviews.select("review_id", "gi_id", "th_id")
    for source in SOURCES:
        side = source.lower()
        ids = (
            filter_source(stores, source)
            .selectExpr(f"id AS {side}_id", f"false AS {side}_missing")
            .distinct()
        )
        checked = lookup_join(checked, ids, [f"{side}_id"], "left").fillna(
            {f"{side}_missing": True}
        )
    return checked.filter("gi_missing OR th_missing")
