"""Histogram-based gradient boosting for binary classification, with trees stored as arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Ensemble size and regularisation hyperparameters. ``bins`` must be at most 256."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    l2: float = 1.0
    min_leaf_hessian: float = 0.25


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite at an unsplit node.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            flat_idx = tree_idx * num_internal_nodes + nodes
            values = np.take_along_axis(samples, self.features.take(flat_idx), axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(flat_idx))
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by Newton steps on the logistic loss. With no samples, it predicts 0.5."""
    edges = np.stack([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, samples.T)]).astype(
        np.uint8
    )
    num_internal_nodes = 2**config.depth - 1
    ensemble = TreeEnsemble(
        base=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((config.trees, num_internal_nodes)),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    margins = np.full(len(labels), ensemble.base)
    sample_idx = np.arange(len(labels))
    for tree_idx in range(config.trees):
        predicted = sigmoid(margins)
        grad_hess = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, grad_hess, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            ensemble.features[tree_idx, level] = features
            ensemble.thresholds[tree_idx, level] = edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_idx] > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, values, num_internal_nodes + 1) for values in grad_hess
        )
        ensemble.leaves[tree_idx] = (
            -config.learning_rate * gradient / (hessian + config.l2)
        )
        margins += ensemble.leaves[tree_idx, nodes]
    return ensemble


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between values at each quantile, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(column) / num_bins
    )
    cut_idx = np.unique(quantile_idx[quantile_idx < len(values) - 1])
    edges = (values[cut_idx] + values[cut_idx + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histograms = np.empty((2, num_nodes, len(binned), config.bins))
    for feature, column in enumerate(binned):
        flat_idx = nodes * config.bins + column
        for stat_idx, values in enumerate(grad_hess):
            sums = np.bincount(flat_idx, values, num_nodes * config.bins)
            histograms[stat_idx, :, feature] = sums.reshape(num_nodes, -1)

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[1], right[1]) >= config.min_leaf_hessian
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, config.bins - 1)
