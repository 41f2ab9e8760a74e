"""Match coverage reports for the two sources: overall, by area and by retail chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import MATCHED, RECORD_STATUSES, TH_ONLY
from placelink.operators.diagnostics import get_nearest_candidates
from placelink.runtime import create_local_dataframe

# A nearest candidate scoring below this threshold is not a plausible match.
POOR_SCORE = 50

_COUNT_COLUMNS = [f"{status.lower()}_rows" for status in RECORD_STATUSES]
_MATCH_RATE_SQL = (
    f"try_divide(matched_rows, {' + '.join(_COUNT_COLUMNS)}) AS match_rate"
)


def match_summary(dimension: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Return a one-row build summary: row counts, match rate, mean score and candidate coverage."""
    nearest_df = get_nearest_candidates(diagnostics).select(
        "candidate_rank", "potential_match_score"
    )
    combined_df = dimension.select("record_status", "match_score").unionByName(
        nearest_df, allowMissingColumns=True
    )
    totals_df = combined_df.agg(
        F.count("record_status").alias("dimension_rows"),
        *_status_counts(),
        F.expr(
            f"avg(match_score) FILTER (WHERE record_status = '{MATCHED}') AS avg_match_score"
        ),
        F.count("candidate_rank").alias("diagnosed_stores"),
        F.count_if(F.col("potential_match_score") < POOR_SCORE).alias("poor_stores"),
    )
    poor_share_sql = "try_divide(poor_stores, diagnosed_stores) AS poor_candidate_share"
    return totals_df.selectExpr(
        "dimension_rows",
        *_COUNT_COLUMNS,
        _MATCH_RATE_SQL,
        "avg_match_score",
        "diagnosed_stores",
        poor_share_sql,
    )


def match_rate_by_area(
    dimension: DataFrame, levels: Sequence[int] = (2, 4, 6)
) -> DataFrame:
    """Return the match rate and mean score per geohash prefix for each length in ``levels``, and overall as level 0."""
    score_sum = F.expr(
        f"sum(if(record_status = '{MATCHED}', match_score, 0)) AS score_sum"
    )
    metrics = [*_COUNT_COLUMNS, "score_sum"]
    cells_df = (
        dimension.groupBy("geohash_1200m")
        .agg(*_status_counts(), score_sum)
        .withColumn("area_level", F.explode(F.lit([0, *levels])))
        .selectExpr("area_level", "left(geohash_1200m, area_level) AS area", *metrics)
    )
    # Add a row of zeros so that level 0 is reported even for an empty dimension.
    zero_df = create_local_dataframe(
        dimension.sparkSession, [(0, "", *[0] * len(metrics))], cells_df.schema
    )
    areas_df = (
        cells_df.union(zero_df)
        .groupBy("area_level", "area")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return areas_df.selectExpr(
        "area_level",
        "area",
        *_COUNT_COLUMNS,
        _MATCH_RATE_SQL,
        "try_divide(score_sum, matched_rows) AS avg_match_score",
    )


def chain_coverage(dimension: DataFrame, min_cells: int = 5) -> DataFrame:
    """Return the match rate per chain, defined as a cleaned store name found in at least ``min_cells`` cells."""
    chain_name = F.expr(
        f"if(record_status = '{TH_ONLY}', th_name_cleaned, gi_name_cleaned)"
    )
    return (
        dimension.withColumn("chain_name", chain_name)
        .filter("chain_name != ''")
        .groupBy("chain_name")
        .agg(F.count_distinct("geohash_1200m").alias("cells"), *_status_counts())
        .filter(F.col("cells") >= min_cells)
        .selectExpr("*", _MATCH_RATE_SQL)
    )


def _status_counts() -> list[Column]:
    status = F.col("record_status")
    return [
        F.count_if(status == value).alias(name)
        for value, name in zip(RECORD_STATUSES, _COUNT_COLUMNS)
    ]
