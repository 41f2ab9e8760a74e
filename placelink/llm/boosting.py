"""Gradient-boosted trees (Friedman 2001), fitted on a small sample and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from placelink.llm.training import sigmoid

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0

# Approximate minimum loss reduction required to split a node.
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """Decision node that routes a row to ``low`` if its feature value is at most ``limit``, otherwise to ``high``."""

    feature: int
    limit: int
    low: Tree
    high: Tree


# A leaf is a float holding its contribution to the log-odds.
Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Features must be small non-negative integers."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted log-odds for each row."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def margin_sql(trees: Sequence[Tree], features_sql: str) -> str:
    """Build the SQL equivalent of ``predict_margins``, given a SQL expression for the feature array."""
    return " + ".join(_tree_sql(tree, features_sql) for tree in trees)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = _MIN_GAIN + residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_residual = np.bincount(values, residuals).cumsum()
        low_hessian = np.bincount(values, hessians).cumsum()
        gains = low_residual**2 / (low_hessian + _L2_REGULARIZATION)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + _L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_sql(tree: Tree, features_sql: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    low = _tree_sql(tree.low, features_sql)
    high = _tree_sql(tree.high, features_sql)
    return f"if({features_sql}[{tree.feature}] <= {tree.limit}, {low}, {high})"
