"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms using Newton steps on the logistic loss. A split on a constrained
feature must order its child weights in the required direction. Their midpoint then bounds all
descendant leaves, so the constraint holds for the whole tree. The split gain follows Chen and
Guestrin, "XGBoost", 2016.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row at node ``i`` moves to ``left[i]``, or to ``left[i] + 1`` if its ``feature[i]``
    exceeds ``threshold[i]``. A leaf points to itself and has an infinite threshold.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorised over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit an ensemble with one constraint per feature: 1 non-decreasing, -1 non-increasing, 0 none.

    With no training rows, the model always predicts a probability of 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), settings)
    margins = np.full(len(labels), prior)
    roots = []
    for _ in range(settings.trees):
        probs = _sigmoid(margins)
        roots.append(builder.add_tree(probs - labels, probs * (1 - probs), margins))
    return Forest(
        prior, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Appends trees to a list of ``(feature, threshold, left, value)`` nodes."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingConfig
    ):
        self.settings = settings
        self.directions = directions
        self.features = features
        self.binned = np.column_stack(
            [_quantile_bin(column, settings.bins) for column in features.T]
        )
        self.nodes: list = []

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, margins: np.ndarray
    ) -> int:
        """Grow one tree, add its leaf values to ``margins`` in place and return its root index."""
        root = len(self.nodes)
        self.nodes.append(None)
        stack = [(root, np.arange(len(gradients)), 0, -np.inf, np.inf)]
        while stack:
            node, rows, depth, low, high = stack.pop()
            split = None
            if depth < self.settings.depth:
                split = self._best_split(
                    rows, gradients[rows], hessians[rows], low, high
                )
            if split is None:
                weight, _ = self._leaf(
                    gradients[rows].sum(), hessians[rows].sum(), low, high
                )
                self.nodes[node] = (
                    0,
                    np.inf,
                    node,
                    self.settings.learning_rate * weight,
                )
                margins[rows] += self.settings.learning_rate * weight
                continue
            feature, split_bin, midpoint = split
            left_mask = self.binned[rows, feature] <= split_bin
            values = self.features[rows, feature]
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            left_bounds, right_bounds = {
                0: ((low, high), (low, high)),
                1: ((low, midpoint), (midpoint, high)),
                -1: ((midpoint, high), (low, midpoint)),
            }[self.directions[feature]]
            left = len(self.nodes)
            self.nodes[node] = (feature, threshold, left, 0.0)
            self.nodes += [None, None]
            stack.append((left, rows[left_mask], depth + 1, *left_bounds))
            stack.append((left + 1, rows[~left_mask], depth + 1, *right_bounds))
        return root

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child weights), or None."""
        columns = self.binned[rows].T

        def cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
            histograms = [
                np.bincount(column, weights, self.settings.bins) for column in columns
            ]
            return np.cumsum(histograms, axis=1)

        left_count, left_grad, left_hess = map(
            cumulative_histograms, (None, gradients, hessians)
        )
        left_weight, left_gain = self._leaf(left_grad, left_hess, low, high)
        right_weight, right_gain = self._leaf(
            gradients.sum() - left_grad, hessians.sum() - left_hess, low, high
        )
        _, parent_gain = self._leaf(gradients.sum(), hessians.sum(), low, high)
        is_valid = (
            np.minimum(left_count, len(rows) - left_count)
            >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right_weight - left_weight) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_weight[best] + right_weight[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _leaf(self, gradient, hessian, low: float, high: float):
        """Return the leaf weight (the Newton step clipped to its bounds) and its loss reduction."""
        hessian = hessian + self.settings.ridge
        weight = np.clip(-gradient / hessian, low, high)
        return weight, -weight * (gradient + hessian * weight / 2)


def _quantile_bin(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign values to quantile bins, keeping equal values in the same bin."""
    return np.searchsorted(np.sort(values), values) * num_bins // max(len(values), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
