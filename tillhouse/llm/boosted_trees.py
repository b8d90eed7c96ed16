"""Gradient-boosted decision trees for binary classification, scored as one SQL expression.

The trees minimise logistic loss by Newton steps over binned features (Chen and Guestrin, 2016).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_BINS = 64

# Shrinks leaf values towards 0, especially in leaves with little training support.
_L2_REGULARIZATION = 1.0

# A leaf value or a (feature, threshold, left, right) split, where values <= threshold go left.
Tree = float | tuple[str, float, "Tree", "Tree"]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log-odds of class 1."""

    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Return the probability of class 1. Input columns must match the feature names."""
        tree_exprs = ", ".join(map(_tree_to_sql, self.trees))
        return expr(
            f"1 / (1 + exp(-aggregate(array({tree_exprs}), 0D, (sum, leaf) -> sum + leaf)))"
        )


def fit_trees(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble to a feature matrix and 0/1 labels. With no rows, the model predicts 0.5."""
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if not len(labels):
        return BoostedTrees([prior])
    thresholds = [_candidate_thresholds(values) for values in features.T]
    bins = np.array(list(map(np.searchsorted, thresholds, features.T)))
    log_odds = np.full(len(labels), prior)
    trees = [prior]

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Tree:
        probs = 1 / (1 + np.exp(-log_odds[rows]))
        grad = probs - labels[rows]
        hess = probs * (1 - probs)
        split = _find_best_split(bins[:, rows], grad, hess) if remaining_depth else None
        if split is None:
            leaf_value = float(
                -learning_rate * grad.sum() / (hess.sum() + _L2_REGULARIZATION)
            )
            log_odds[rows] += leaf_value
            return leaf_value
        feature, split_bin = split
        left_mask = bins[feature, rows] <= split_bin
        left = grow_tree(rows[left_mask], remaining_depth - 1)
        right = grow_tree(rows[~left_mask], remaining_depth - 1)
        return (
            feature_names[feature],
            float(thresholds[feature][split_bin]),
            left,
            right,
        )

    trees.extend(grow_tree(np.arange(len(labels)), max_depth) for _ in range(n_trees))
    return BoostedTrees(trees)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or between quantiles if there are too many."""
    unique_values = np.unique(values)
    if len(unique_values) > _MAX_BINS:
        unique_values = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="nearest")
        )
    return (unique_values[:-1] + unique_values[1:]) / 2


def _find_best_split(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple | None:
    """Return the best split's feature index and last left bin, or None if none reduces the loss."""
    left_grad, left_hess = (
        np.cumsum(
            [np.bincount(feature_bins, weights, _MAX_BINS) for feature_bins in bins],
            axis=1,
        )
        for weights in (grad, hess)
    )
    right_grad, right_hess = (left[:, -1:] - left for left in (left_grad, left_hess))
    scores = left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_grad**2 / (
        right_hess + _L2_REGULARIZATION
    )
    gains = scores - scores[:, -1:]
    return np.unravel_index(gains.argmax(), gains.shape) if gains.max() > 1e-6 else None


def _tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, tuple):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    return f"if(`{feature}` <= {threshold!r}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
