"""Queries for data steward reviews and match rule tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.config import MatchConfig
from placelink.operators import reviews, tuning
from placelink.operators.matching import generate_candidate_pairs
from placelink.quality.sketches import estimate_pair_quantiles
from placelink.queries.inputs import Inputs


def reviewed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest data steward verdict for each pair, with its match features and score.

    These are the labels for rule evaluation and model training. A quarter of the GI stores are held out.
    """
    return (
        Inputs(spark, folder)
        .reviewed()
        .select(
            "gi_id",
            "th_id",
            "is_same",
            "distance_meters",
            "name_similarity",
            "match_score",
            "held_out",
        )
    )


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviews that reference a store missing from its source list.

    Their verdicts can no longer be applied or used for training.
    """
    inputs = Inputs(spark, folder)
    return reviews.find_orphan_reviews(inputs.stores, inputs.table("match_reviews"))


def evaluate_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision and recall of each confidence tier against the data stewards' verdicts.

    Shows the minimum score at which a match can be accepted without manual review.
    """
    return reviews.evaluate_match_rules(Inputs(spark, folder).reviewed())


def apply_review_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GI store's match, with the data stewards' verdicts overriding the match rule.

    A rejected pair is never selected, and a confirmed pair takes precedence regardless of distance.
    """
    inputs = Inputs(spark, folder)
    return reviews.apply_review_verdicts(inputs.prepared, inputs.table("match_reviews"))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stores that would match under alternative similarity and distance thresholds.

    When the pair count grows faster than the store count, a looser rule mostly adds ambiguity.
    """
    return tuning.sweep_thresholds(Inputs(spark, folder).prepared)


def revised_cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches that accent- and case-insensitive name cleaning would add, remove or change.

    Persisted hashes depend on the cleaning logic, so assess the impact before scheduling a rebuild.
    """
    return tuning.compute_revised_cleaning_impact(Inputs(spark, folder).prepared)


def cell_border_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches that ignoring geohash cell boundaries would add or change.

    Shows the per-store impact of enabling ``across_cells``.
    """
    return tuning.compute_rule_change_impact(
        Inputs(spark, folder).prepared, MatchConfig(across_cells=True)
    )


def approx_candidate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distance and similarity quantiles for accepted and rejected candidate pairs.

    Shows how close the match rule's decisions are to its thresholds.
    """
    return estimate_pair_quantiles(
        generate_candidate_pairs(Inputs(spark, folder).prepared)
    )
