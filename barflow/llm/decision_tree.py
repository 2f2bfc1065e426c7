"""A small classification tree (CART with Gini impurity) that tasks can apply to a matrix of features."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf with its `verdict`, or a test whether a `feature` is at most `threshold`, with two subtrees."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The verdict for each row."""
        verdicts = np.full(len(features), self.verdict)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.threshold
            verdicts[is_low] = self.low.predict(features[is_low])
            verdicts[~is_low] = self.high.predict(features[~is_low])
        return verdicts


def grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Split greedily, then undo splits that mend fewer than `min_leaf` errors a leaf. Ties and no rows give true."""
    return _grow(features, labels, max_depth, min_leaf)[0]


def _grow(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> tuple[Tree, int]:
    """A tree and its cost: its errors, plus a charge for each leaf."""
    verdict = bool(2 * labels.sum() >= len(labels))
    leaf = Tree(verdict), np.count_nonzero(labels != verdict) + min_leaf
    if not depth or leaf[1] <= 2 * min_leaf:
        return leaf
    impurity, feature, threshold = min(
        _best_split(values, labels, min_leaf, i) for i, values in enumerate(features.T)
    )
    if impurity == np.inf:
        return leaf
    is_low = features[:, feature] <= threshold
    low, low_cost = _grow(features[is_low], labels[is_low], depth - 1, min_leaf)
    high, high_cost = _grow(features[~is_low], labels[~is_low], depth - 1, min_leaf)
    return min(
        leaf,
        (Tree(verdict, feature, threshold, low, high), low_cost + high_cost),
        key=lambda grown: grown[1],
    )


def _best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int, feature: int
) -> tuple[float, int, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    true_below = np.cumsum(labels[order])[:-1]
    below = np.arange(1, len(values))
    above = len(values) - below
    true_above = labels.sum() - true_below
    impurity = true_below * (1 - true_below / below) + true_above * (
        1 - true_above / above
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(below, above) < min_leaf)] = (
        np.inf
    )
    cut = impurity.argmin()
    return float(impurity[cut]), feature, float(values[cut] + values[cut + 1]) / 2
