"""Threshold tuning and score calibration for rule-based matching, using data steward labels.

Both first aggregate the labeled pairs into a histogram whose size is independent of the input size.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.runtime import create_local_dataframe, materialize


def tune_thresholds(
    labeled_pairs: DataFrame,
    similarity_grid: range = range(50, 100),
    meters_grid: range = range(25, 1001, 25),
) -> DataFrame:
    """Grid-search the similarity and distance thresholds and return the row with the highest training F1.

    Ties go to the strictest thresholds. Held-out pairs are evaluated but never affect the selection.
    """
    # Bin each pair by the strictest thresholds that accept it.
    histogram = labeled_pairs.groupBy(
        "held_out",
        "is_same",
        F.expr(
            f"greatest(name_similarity, {similarity_grid.start}) AS name_similarity"
        ),
        F.expr(
            f"least(floor((distance_meters - {meters_grid.start}) / {meters_grid.step}) + 1, {len(meters_grid)}) AS first_step"
        ),
    ).agg(F.count("*").alias("pairs"))
    # Add a zero-count bin so that every threshold combination is evaluated even if the input is empty.
    histogram = histogram.union(
        create_local_dataframe(
            labeled_pairs.sparkSession, [(False, False, 0, 0, 0)], histogram.schema
        )
    )

    by_similarity = (
        histogram.withColumn(
            "min_similarity", F.explode(_range_to_array(similarity_grid))
        )
        .groupBy("min_similarity", "held_out", "is_same", "first_step")
        .agg(
            F.expr("sum(if(name_similarity > min_similarity, pairs, 0)) AS similar"),
            F.sum("pairs").alias("pairs"),
        )
    )
    by_rule = by_similarity.select(
        "*", F.posexplode(_range_to_array(meters_grid)).alias("step", "max_meters")
    ).withColumn("accepted", F.expr("if(step >= first_step, similar, 0)"))
    scores = by_rule.groupBy("min_similarity", "max_meters").agg(
        _f1_score("NOT held_out").alias("training_f1"),
        _f1_score("held_out").alias("held_out_f1"),
    )
    return scores.orderBy(
        F.desc("training_f1"), F.desc("min_similarity"), "max_meters"
    ).limit(1)


def calibrate_scores(labeled_pairs: DataFrame) -> DataFrame:
    """Map each match score to a match probability using isotonic (non-decreasing) regression."""
    by_score = materialize(
        labeled_pairs.filter("NOT held_out AND match_score IS NOT NULL")
        .groupBy("match_score")
        .agg(F.count("*").alias("pairs"), F.count_if("is_same").alias("same_pairs"))
        .withColumn("share", F.col("same_pairs") / F.col("pairs"))
    )
    if by_score.isEmpty():
        return by_score.withColumnRenamed("share", "probability")
    regression = IsotonicRegression(
        featuresCol="match_score",
        labelCol="share",
        weightCol="pairs",
        predictionCol="probability",
    )
    return regression.fit(by_score).transform(by_score).drop("share")


def _range_to_array(values: range) -> Column:
    return F.sequence(F.lit(values[0]), F.lit(values[-1]), F.lit(values.step))


def _f1_score(split_filter: str) -> Column:
    """Compute F1 over the rows matching ``split_filter``, or 0 if there are no predicted or actual positives."""
    true_positives = f"sum(if({split_filter} AND is_same, accepted, 0))"
    predicted_plus_actual = (
        f"sum(if({split_filter}, accepted + if(is_same, pairs, 0), 0))"
    )
    return F.expr(
        f"coalesce(try_divide(2 * {true_positives}, {predicted_plus_actual}), 0)"
    )
