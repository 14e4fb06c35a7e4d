"""Histogram-based gradient boosting for binary classification, with trees stored as arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row.

    The children of node i are 2i + 1 and 2i + 2. A sample goes right if its feature value exceeds
    the threshold. Nodes that do not split have an infinite threshold, so every sample takes the
    same number of steps in every tree.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Each level is vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.trees):
        feature_subset = rng.permutation(len(edges))[
            : max(1, round(params.feature_share * len(edges)))
        ]
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        features, bins, leaf = _grow_tree(
            binned[feature_subset], residuals, hessians, params
        )
        residual_sums, hessian_sums = (
            np.bincount(leaf, stat, 2**params.depth) for stat in (residuals, hessians)
        )
        leaf_values = params.learning_rate * residual_sums / (hessian_sums + params.l2)
        margins += leaf_values[leaf]
        trees.append(
            (
                feature_subset[features],
                edges[feature_subset[features], bins],
                leaf_values,
            )
        )
    return Forest(bias, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last is infinite."""
    if not len(values):
        return np.full(bins, np.inf)
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, bins + 1) / bins, method="lower")
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each node's split feature and last left bin, and each sample's leaf."""
    sample_idx = np.arange(len(residuals))
    node = np.zeros_like(sample_idx)
    features = []
    bins = []
    for level in range(params.depth):
        hist_indices, shape = binned + node * params.bins, (2**level, params.bins)
        left_residual, left_hessian = (
            _histograms(hist_indices, stat, shape).cumsum(2)
            for stat in (residuals, hessians)
        )
        gains = _split_gains(left_residual, left_hessian, params).reshape(2**level, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
        split_bin[gains.max(axis=1) <= 0] = params.bins - 1
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
        features.append(feature)
        bins.append(split_bin)
    return np.concatenate(features), np.concatenate(bins), node


def _histograms(
    hist_indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the values by node, feature and bin."""
    size = shape[0] * shape[1]
    return np.stack(
        [np.bincount(idx, values, size).reshape(shape) for idx in hist_indices], axis=1
    )


def _split_gains(
    left_residual: np.ndarray, left_hessian: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Compute the gain of splitting after each bin from cumulative residual and Hessian sums."""
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = (
        left_residual**2 / (left_hessian + params.l2)
        + (total_residual - left_residual) ** 2
        / (total_hessian - left_hessian + params.l2)
        - total_residual**2 / (total_hessian + params.l2)
    )
    return np.where(
        np.minimum(left_hessian, total_hessian - left_hessian)
        >= params.min_leaf_weight,
        gains,
        0.0,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
