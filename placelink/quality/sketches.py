"""Approximate profiling with mergeable sketches, whose shuffle size is independent of table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.functions.names import words
from placelink.functions.times import utc_day, week_start
from placelink.operators.aggregates import aggregate_rows, quoted
from placelink.operators.prepare import clean_names, with_pairing_columns

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Tracking this many words bounds each count's error to 0.03% of total occurrences.
_MAX_TRACKED_WORDS = 10_000


def estimate_distinct_counts(
    stores: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of ids, names and geohash cells per source."""
    measures = ("id", "name_cleaned", "geohash_1200m")
    # Hash the values first because the sketch would ignore empty names.
    sketches = [
        F.hll_sketch_agg(F.when(F.isnotnull(m), F.xxhash64(m)), _HLL_BITS).alias(m)
        for m in measures
    ]
    weekly_sketches = (
        with_pairing_columns(stores.filter(F.isnotnull("updated_at")), config)
        .groupBy("source", week_start(utc_day("updated_at")).alias("week_start"))
        .agg(*sketches)
        .unpivot(["source", "week_start"], measures, "measure", "sketch")
    )
    cumulative_window = Window.partitionBy("source", "measure").orderBy("week_start")
    estimates = {
        "week_estimate": F.hll_sketch_estimate("sketch"),
        "running_estimate": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(cumulative_window)
        ),
    }
    return weekly_sketches.withColumns(estimates).drop("sketch")


def estimate_pair_quantiles(
    pairs: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate distance and name similarity quantiles separately for accepted and rejected scored pairs."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantile_exprs = (
        {
            "measure": quoted(measure),
            "percent": str(percentile),
            "value": f"percentile_approx(double({measure}), array({fractions}), {_QUANTILE_ACCURACY})[{index}]",
            "value_count": f"count({measure})",
        }
        for measure in ("distance_meters", "name_similarity")
        for index, percentile in enumerate(percentiles)
    )
    classified_pairs = pairs.withColumn(
        "accepted", F.coalesce(F.col("match_score") > config.threshold, F.lit(False))
    )
    return aggregate_rows(classified_pairs, quantile_exprs, ["accepted"]).filter(
        "value_count > 0"
    )


def estimate_frequent_words(
    stores: DataFrame, config: MatchConfig = DEFAULT_CONFIG, min_share: float = 0.005
) -> DataFrame:
    """Find stop word candidates: words with an estimated frequency of at least ``min_share`` in a source's cleaned names.

    The cutoff is 10% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    cutoff = 0.9 * min_share
    max_frequent_words = math.ceil(1 / cutoff)
    occurrences = clean_names(stores, stop_words=config.stop_words).withColumn(
        "word", F.explode(words("name_cleaned"))
    )
    top_words = occurrences.groupBy("source").agg(
        F.expr(
            f"approx_top_k(word, {2 * max_frequent_words}, {max(_MAX_TRACKED_WORDS, 40 * max_frequent_words)}) AS top"
        ),
        F.count("*").alias("total_words"),
    )
    word_counts = top_words.selectExpr(
        "source", "inline(top) AS (word, estimated_count)", "total_words"
    )
    return word_counts.filter(F.col("estimated_count") >= F.col("total_words") * cutoff)
