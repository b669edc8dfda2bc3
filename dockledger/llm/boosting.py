"""Gradient-boosted trees for a small table of integer features, compiled to Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node that routes rows with ``feature <= limit`` to ``low``. Leaves are plain floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        num_rounds: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.35,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. ``weights`` holds each row's example count."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_rounds):
            probs = sigmoid(margins)
            residuals = weights * (labels - probs)
            hessians = weights * probs * (1 - probs)
            trees.append(
                _grow_tree(features, residuals, hessians, max_depth, learning_rate)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return a SQL expression that computes the log-odds from the feature expressions."""
        return " + ".join(_tree_sql(tree, feature_exprs) for tree in self.trees)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to calibrated log-odds (Platt, 1999)."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, (weights * (targets - probs)) @ design)
    return coefs


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    """Grow a tree using the highest-gain histogram splits, with an L2 leaf penalty of 1."""
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    best_gain = total_residual**2 / (total_hessian + 1) + 1
    best_split = None
    for feature, values in enumerate(features.T if depth else ()):
        low_residual = np.cumsum(np.bincount(values, residuals))
        low_hessian = np.cumsum(np.bincount(values, hessians))
        gains = low_residual**2 / (low_hessian + 1)
        gains += (total_residual - low_residual) ** 2 / (
            total_hessian - low_hessian + 1
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return round(float(learning_rate * total_residual / (total_hessian + 1)), 5)
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1, learning_rate)
        for m in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_sql(tree: Split | float, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree:.5f}D"
    low_sql = _tree_sql(tree.low, feature_exprs)
    high_sql = _tree_sql(tree.high, feature_exprs)
    return f"if({feature_exprs[tree.feature]} <= {tree.limit}, {low_sql}, {high_sql})"
