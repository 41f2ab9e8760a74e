"""Unsupervised estimation of match weights for name and location agreement.

Implements the Fellegi-Sunter model (1969), fitted by expectation-maximisation (Winkler 1988).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.runtime import create_local_dataframe

# Agreement level per feature, from 1 (strongest agreement) to 4 (no agreement).
AGREEMENT_LEVELS = {
    "name": """CASE WHEN left_name_hash = right_name_hash THEN 1 WHEN name_similarity > 90 THEN 2
                    WHEN name_similarity > 80 THEN 3 ELSE 4 END""",
    "distance": """CASE WHEN distance_meters < 50 THEN 1 WHEN distance_meters < 100 THEN 2
                        WHEN distance_meters < 150 THEN 3 ELSE 4 END""",
}

# Initial EM estimates: the share of matches and the probability of each level given a match.
_INITIAL_MATCH_SHARE = 0.1
_INITIAL_LEVEL_PROBABILITIES = (0.7, 0.15, 0.1, 0.05)

_RESULT_SCHEMA = "feature string, level int, m_probability double, u_probability double, match_share double"


def fit_agreement_weights(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each level's probability among matches (m) and non-matches (u), and the share of matches.

    The counts of the 16 level combinations are sufficient statistics, so fitting needs only one
    aggregation over the pairs.
    """
    counts = np.zeros((len(_INITIAL_LEVEL_PROBABILITIES),) * 2)
    patterns = (
        pairs.filter(F.isnotnull("name_similarity"))
        .groupBy(*map(F.expr, AGREEMENT_LEVELS.values()))
        .count()
    )
    for name_level, distance_level, count in patterns.collect():
        counts[name_level - 1, distance_level - 1] = count
    if not counts.any():
        return create_local_dataframe(pairs.sparkSession, [], _RESULT_SCHEMA)

    match_share, m, u = (
        _INITIAL_MATCH_SHARE,
        np.array([_INITIAL_LEVEL_PROBABILITIES] * 2),
        np.array([_INITIAL_LEVEL_PROBABILITIES[::-1]] * 2),
    )
    for _ in range(iterations):
        joint_match = match_share * np.outer(*m)
        joint_non_match = (1 - match_share) * np.outer(*u)
        scale = np.divide(
            counts,
            joint_match + joint_non_match,
            out=np.zeros_like(counts),
            where=counts > 0,
        )
        matches = joint_match * scale
        non_matches = joint_non_match * scale
        match_share, m, u = (
            matches.sum() / counts.sum(),
            _level_probabilities(matches),
            _level_probabilities(non_matches),
        )

    rows = [
        (feature, level + 1, m[index, level], u[index, level], match_share)
        for index, feature in enumerate(AGREEMENT_LEVELS)
        for level in range(len(_INITIAL_LEVEL_PROBABILITIES))
    ]
    return create_local_dataframe(pairs.sparkSession, rows, _RESULT_SCHEMA)


def _level_probabilities(expected_counts: np.ndarray) -> np.ndarray:
    return (
        np.array([expected_counts.sum(axis=1), expected_counts.sum(axis=0)])
        / expected_counts.sum()
    )
