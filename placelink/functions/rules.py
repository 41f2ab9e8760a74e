"""Ordered rules for scoring a pair of stores and explaining the result.

In each rule set the first true condition applies. Comparisons with null are not true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.config import GI_ONLY, MATCHED, TH_ONLY, MatchConfig

NO_CANDIDATES = "NO_CANDIDATES_IN_RADIUS"
CLOSE_BUT_DIFFERENT_NAME = "CLOSE_BUT_DIFFERENT_NAME"

# Maps each quality label to a SQL condition on a dimension row.
QUALITY_FLAGS = {
    "PERFECT_MATCH": f"record_status = '{MATCHED}' AND match_score = 100",
    "HIGH_CONFIDENCE": f"record_status = '{MATCHED}' AND match_score >= 95",
    "MEDIUM_CONFIDENCE": f"record_status = '{MATCHED}' AND match_score >= 80",
    "MISSING_IN_TH": f"record_status = '{GI_ONLY}'",
    "MISSING_IN_GI": f"record_status = '{TH_ONLY}'",
}

# Reasons a candidate did not match, as SQL conditions on a scored pair.
FAILURE_REASONS = {
    "SCORE_JUST_BELOW_THRESHOLD": "match_score >= 80 AND match_score < 81",
    "GOOD_NAME_BUT_TOO_FAR": "name_similarity >= 80 AND distance_meters >= 150",
    CLOSE_BUT_DIFFERENT_NAME: "name_similarity < 80 AND distance_meters < 150",
    NO_CANDIDATES: "distance_meters >= 5000",
    "NAME_VERY_DIFFERENT": "name_similarity < 60",
    "BOTH_NAME_AND_DISTANCE_INSUFFICIENT": "true",
}

# Suggested actions for a data steward, as SQL conditions on a scored pair.
SUGGESTIONS = {
    "MANUAL_REVIEW_RECOMMENDED": "match_score >= 75",
    "CHECK_NAME_VARIATIONS": "name_similarity >= 70 AND distance_meters < 200",
    "VERIFY_COORDINATES": "distance_meters > 500",
    "LIKELY_DIFFERENT_STORE": "name_similarity < 50",
    "NEEDS_DATA_QUALITY_IMPROVEMENT": "true",
}


def first_matching_label(rules: dict[str, str]) -> Column:
    """Return the first label whose SQL condition is true, or null if none applies."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    return F.expr(f"CASE {branches} END")


def match_score(config: MatchConfig) -> Column:
    """Score a pair by its first matching tier, falling back to a percentage of its name similarity."""
    scores = []
    for tier in config.tiers:
        min_similarity = tier.min_similarity
        name_condition = (
            "left_name_cleaned = right_name_cleaned"
            if min_similarity is None
            else f"name_similarity > {min_similarity}"
        )
        scores.append(
            F.when(
                F.expr(name_condition) & (F.col("distance_meters") < tier.max_meters),
                float(tier.score),
            )
        )
    return F.coalesce(
        *scores, F.expr(f"name_similarity * {config.fallback_percent} / 100")
    )
