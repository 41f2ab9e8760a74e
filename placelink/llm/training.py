"""Shared utilities for model-based operators: bounded training data sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.documents import sanitize_text
from placelink.operators.ranking import first_row_per_group


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text: str
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as ``draw``, ``text`` and ``label``.

    ``labels`` has the id column and a ``label``. Values other than 0 and 1 are ignored, and 1 takes precedence
    if an id has both. Sampling is done on the labels, so the documents are only scanned.
    """
    hashed_df = labels.select(
        F.xxhash64(id_column).alias("draw"),
        F.col(id_column).alias("id"),
        F.col("label").cast("int").alias("label"),
    )
    sample_df = (
        hashed_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    texts_df = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    examples_df = texts_df.join(F.broadcast(sample_df), "id").select(
        "draw", sanitize_text("text").alias("text"), "label"
    )
    return first_row_per_group(examples_df, ["draw"], [F.desc("label"), "text"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw scores to the probability of label 1 (Platt 1999)."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
        num_steps: int = 50,
    ) -> Calibration:
        """Fit with damped Newton steps. The L2 penalty keeps weights finite on separable data; an empty fit predicts 0.5."""
        features = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(features.shape[1])
        for _ in range(num_steps):
            predicted = sigmoid(features @ weights)
            gradient = features.T @ (predicted - labels) + l2_penalty * weights
            hessian = (
                features.T * predicted * (1 - predicted)
            ) @ features + l2_penalty * np.eye(len(weights))
            weights -= 0.5 * np.linalg.solve(hessian, gradient)
        return cls(weights[:-1], float(weights[-1]))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return sigmoid((scores * self.weights).sum(axis=1) + self.intercept)
