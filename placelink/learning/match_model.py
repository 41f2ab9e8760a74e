"""Logistic regression, trained on data steward labels, that predicts whether two listings are the same store."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.keys import node_key
from placelink.functions.names import normalize_name, trigrams
from placelink.operators.matching import rename_sides_to_sources
from placelink.operators.pairing import radius_join
from placelink.operators.prepare import Prepared
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import create_local_dataframe, materialize
from placelink.sources.table import Table

MIN_PROBABILITY = 0.5

_INTERCEPT = "intercept"

# Feature expressions, all derived from names and coordinates. Each may reference earlier features.
# Distance is capped because a location error of 200 km is no more informative than one of 20 km.
FEATURES = {
    "name_overlap": "coalesce(try_divide(shared, size(left_trigrams) + size(right_trigrams) - shared), 0)",
    "name_containment": "coalesce(try_divide(shared, least(size(left_trigrams), size(right_trigrams))), 0)",
    "name_missing": "least(size(left_trigrams), size(right_trigrams)) = 0",
    "numbers_differ": "left_digits != '' AND right_digits != '' AND left_digits != right_digits",
    "same_spot": "distance_meters < 1",
    "log_meters": "ln(1 + least(distance_meters, 20000) / 50)",
    "overlap_by_distance": "name_overlap * log_meters",
}


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression intercept and weights for ``FEATURES``, in log-odds."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, labeled_pairs: DataFrame) -> MatchModel:
        """Fit on labeled pairs. If either class is absent, always predict the positive rate (0.5 for empty input)."""
        features = _with_features(
            _with_name_features(_with_name_features(labeled_pairs, "left_"), "right_")
        )
        examples = materialize(
            features.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                F.expr("double(is_same) AS label"),
            )
        )
        positive_rate = examples.agg(F.avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return cls({None: 0.0, 0: -math.inf, 1: math.inf}[positive_rate], {})
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
        return cls(model.intercept, dict(zip(FEATURES, map(float, model.coefficients))))

    @classmethod
    def load(cls, table: Table) -> MatchModel:
        """Load the latest saved model."""
        weights = dict(table.read().collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, table: Table, run_id: str) -> None:
        """Save the model as a new table version with one row per weight."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        table.replace(
            create_local_dataframe(table.spark, rows, "feature string, weight double"),
            run_id,
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a match ``probability`` column. ``pairs`` must contain both names and the distance."""
        return self._score_parts(
            _with_name_features(_with_name_features(pairs, "left_"), "right_")
        ).select(*pairs.columns, "probability")

    def match(self, prepared: Prepared, max_meters: float = 500) -> DataFrame:
        """Return each GI store's best TH match within ``max_meters``, if it scores at least ``MIN_PROBABILITY``."""
        columns = [
            node_key().alias("node_key"),
            "original_id",
            "latitude",
            "longitude",
            "trigrams",
            "digits",
        ]
        gi, th = (_with_name_features(stores).select(*columns) for stores in prepared)
        scored = self._score_parts(radius_join(gi, th, max_meters))
        candidates = rename_sides_to_sources(scored).filter(
            F.col("probability") >= MIN_PROBABILITY
        )
        candidates = candidates.select(
            "gi_node_key",
            "gi_original_id",
            "th_node_key",
            "th_original_id",
            "distance_meters",
            "probability",
        )
        return first_row_per_group(
            candidates,
            ["gi_node_key"],
            [F.desc("probability"), "distance_meters", "th_node_key"],
        )

    def _score_parts(self, pairs: DataFrame) -> DataFrame:
        log_odds = sum(
            (F.col(name) * self.weights[name] for name in sorted(self.weights)),
            F.lit(self.intercept),
        )
        return _with_features(pairs).withColumn(
            "probability", 1 / (1 + F.exp(-log_odds))
        )


def _with_name_features(df: DataFrame, prefix: str = "") -> DataFrame:
    """Precompute each name's hashed trigrams and digits, which cost more to extract than to compare."""
    normalized_name = F.coalesce(normalize_name(f"{prefix}name"), F.lit(""))
    name_features = {
        f"{prefix}trigrams": F.transform(
            trigrams(normalized_name), lambda trigram: F.hash(trigram)
        ),
        f"{prefix}digits": F.regexp_replace(
            F.coalesce(f"{prefix}name", F.lit("")), r"\D+", ""
        ),
    }
    return df.withColumns(name_features)


def _with_features(pairs: DataFrame) -> DataFrame:
    # The stack() generator stops filter pushdown from inlining the intersection into every feature that uses it.
    with_intersection = pairs.selectExpr(
        "*", "stack(1, size(array_intersect(left_trigrams, right_trigrams))) AS shared"
    )
    return with_intersection.selectExpr(
        "*", *(f"double({expr}) AS {name}" for name, expr in FEATURES.items())
    )
