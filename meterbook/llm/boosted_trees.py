"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterbook.llm.logistic import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite
    threshold, so traversal is branchless and always takes the same number of steps.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each sample, vectorized over trees and samples."""
        num_trees, num_nodes = self.values.shape
        roots = np.arange(num_trees) * num_nodes
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                samples, self.features.take(roots + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds.take(roots + nodes))
            )
        return sigmoid(self.bias + self.values.take(roots + nodes).sum(axis=1))


def _fit_leaf(
    gradient: np.ndarray, hessian: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and its gain, given gradient and Hessian sums."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
    return value, -(gradient * value + (hessian + _L2_PENALTY) * value**2 / 2)


def _find_best_split(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    bounds: np.ndarray,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of the child values), or None."""
    num_features = bins.shape[1]
    flat_bins = (bins + np.arange(num_features) * _BINS).ravel()
    histogram_weights = (
        np.repeat(gradients, num_features),
        np.repeat(hessians, num_features),
        None,
    )
    left = np.array(
        [
            np.bincount(flat_bins, weights, num_features * _BINS)
            .reshape(num_features, _BINS)
            .cumsum(1)
            for weights in histogram_weights
        ]
    )
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = _fit_leaf(
        *left[:2], bounds
    ), _fit_leaf(*right[:2], bounds)
    is_monotonic = constraints[:, None] * (right_value - left_value) >= 0
    is_valid = is_monotonic & (np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS)
    gains = np.where(
        is_valid,
        left_gain + right_gain - _fit_leaf(gradients.sum(), hessians.sum(), bounds)[1],
        0.0,
    )
    if gains.max() < _MIN_GAIN:
        return None
    best = np.unravel_index(gains.argmax(), gains.shape)
    return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2


def _grow_tree(
    samples: np.ndarray,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split features, thresholds, leaf values and each sample's leaf index."""
    num_nodes = 2 ** (depth + 1) - 1
    features = np.zeros(num_nodes, np.int64)
    thresholds = np.full(num_nodes, np.inf)
    values = np.zeros(num_nodes)
    bounds = np.tile([-np.inf, np.inf], (num_nodes, 1))
    nodes = np.zeros(len(samples), np.int64)
    for node in range(num_nodes):
        indices = np.flatnonzero(nodes == node)
        if node >= num_nodes // 2:
            values[node] = _fit_leaf(
                gradients[indices].sum(), hessians[indices].sum(), bounds[node]
            )[0]
            continue
        left, right = 2 * node + 1, 2 * node + 2
        bounds[[left, right]], nodes[indices] = bounds[node], left
        if split := _find_best_split(
            bins[indices],
            gradients[indices],
            hessians[indices],
            constraints,
            bounds[node],
        ):
            feature, last_bin, midpoint = split
            feature_values = samples[indices, feature]
            goes_right = bins[indices, feature] > last_bin
            features[node], thresholds[node] = (
                feature,
                (feature_values[~goes_right].max() + feature_values[goes_right].min())
                / 2,
            )
            nodes[indices[goes_right]] = right
            if constraints[feature]:
                # Ordering the children does not guarantee monotonicity: bound all descendants by the midpoint.
                lower, higher = (
                    (left, right) if constraints[feature] > 0 else (right, left)
                )
                bounds[lower, 1] = bounds[higher, 0] = midpoint
    return features, thresholds, values, nodes


def _bin_feature(values: np.ndarray) -> np.ndarray:
    """Bin a feature using quantile edges for dense regions and equal-width edges for gaps and tails."""
    if not len(values):
        return np.zeros(0, np.int64)
    fractions = np.arange(1, _BINS // 2) / (_BINS // 2)
    return np.searchsorted(
        np.union1d(
            np.quantile(values, fractions), values.min() + np.ptp(values) * fractions
        ),
        values,
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees to 0/1 ``labels`` using log loss. With no samples, every probability is 0.5.

    ``constraints`` holds one monotonic constraint per feature: 1 makes the probability non-decreasing
    in that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    bins = np.column_stack([_bin_feature(column) for column in samples.T])
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(samples), bias)
    trees = []
    for _ in range(num_trees):
        probabilities = sigmoid(log_odds)
        features, thresholds, values, leaves = _grow_tree(
            samples,
            bins,
            probabilities - labels,
            probabilities * (1 - probabilities),
            constraints,
            depth,
        )
        log_odds += learning_rate * values[leaves]
        trees.append((features, thresholds, learning_rate * values))
    return Forest(*map(np.array, zip(*trees)), bias)
