"""Queries that train models on review labels or on unlabelled candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.learning.agreement import fit_agreement_weights
from placelink.learning.failure_patterns import cluster_failures
from placelink.learning.match_model import MIN_PROBABILITY, MatchModel
from placelink.learning.thresholds import tune_thresholds, calibrate_scores
from placelink.operators.matching import generate_candidate_pairs
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.runtime import materialize
from placelink.sources.table import Table
from placelink.sources.warehouse import Run


def learn_match_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of each held-out pair with a model trained on the other reviewed pairs.

    The model uses only name and location features, and is saved for later runs.
    """
    inputs = Inputs(spark, folder)
    reviewed_pairs = materialize(inputs.reviewed())
    scored_pairs = MatchModel.load(_train_match_model(inputs, reviewed_pairs)).score(
        reviewed_pairs.filter("held_out")
    )
    predicted = (F.col("probability") >= MIN_PROBABILITY).alias("predicted")
    return scored_pairs.select("gi_id", "th_id", "is_same", "probability", predicted)


def learned_store_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match both full store lists using the saved model trained on review labels instead of the fixed tiers.

    Each GI store is matched to its most probable TH store within 500 metres, if a match is more likely than not.
    """
    inputs = Inputs(spark, folder)
    return MatchModel.load(_train_match_model(inputs, inputs.reviewed())).match(
        inputs.prepared
    )


def learn_match_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the similarity and distance thresholds that best fit the data stewards' review labels.

    Keeps the matching rule interpretable. The held-out F1 score shows whether the thresholds generalise.
    """
    return tune_thresholds(Inputs(spark, folder).reviewed())


def calibrate_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Map each match score to a calibrated match probability.

    Raw scores only rank pairs. The fitted probability is monotonically non-decreasing in the score.
    """
    return calibrate_scores(Inputs(spark, folder).reviewed())


def learn_agreement_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match weights for name and distance agreement from unlabelled pairs.

    Useful for a new region or source that has no reviewed pairs yet.
    """
    return fit_agreement_weights(
        generate_candidate_pairs(Inputs(spark, folder).prepared)
    )


def failure_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unmatched stores by how they differ from their most likely candidate.

    Each pattern, such as reordered words or rounded coordinates, suggests a fix and shows its potential impact.
    """
    return cluster_failures(Inputs(spark, folder).diagnostics())


def _train_match_model(inputs: Inputs, reviewed_pairs: DataFrame) -> Table:
    table = inputs.empty_warehouse().table("models", "match_model")
    MatchModel.fit(reviewed_pairs.filter("NOT held_out")).save(
        table, Run("train", EXPORTED_AT).name
    )
    return table
