"""Histogram-based gradient-boosted decision trees for binary classification on a bounded training matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_BINS = 32
_L2_REGULARIZATION = 2.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per row. The root is node 1; node ``i`` has children ``2i, 2i + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row by summing its leaf values over all trees."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        for feature, threshold, leaf_value in zip(*self):
            node = np.ones(len(features), np.intp)
            for _ in range(len(leaf_value).bit_length() - 1):
                node = 2 * node + (
                    values.take(row_offsets + feature.take(node)) > threshold.take(node)
                )
            total += leaf_value.take(node - len(leaf_value))
        return total


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 12_000,
    seed: int = 0,
) -> BoostedTrees:
    """Minimize logistic loss by Newton boosting. Each tree is fit on a reweighted sample that favors large gradients."""
    bin_edges = np.quantile(
        features, np.arange(1, _N_BINS) / _N_BINS, axis=0, method="lower"
    ).T
    bin_edges = np.hstack(
        [bin_edges, np.full((len(bin_edges), 1), np.inf, bin_edges.dtype)]
    )
    bins = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)],
        axis=1,
    ).astype(np.uint8)

    rng = np.random.default_rng(seed)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probs = np.exp(-np.logaddexp(0, -margins))
        gradients = probs - labels
        hessians = probs * (1 - probs)
        importance = np.sqrt(np.abs(gradients)) + 1e-12
        sample_probs = np.minimum(rows_per_tree * importance / importance.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature, split_bin, leaf_values = _grow_tree(
            bins[rows],
            np.stack([gradients[rows], hessians[rows]]) / sample_probs[rows],
            depth,
        )
        trees.append(
            BoostedTrees(
                feature[None],
                bin_edges[feature, split_bin][None],
                learning_rate * leaf_values[None],
            )
        )
        margins += trees[-1].log_odds(features)
    return BoostedTrees(*map(np.concatenate, zip(*trees)))


def _grow_tree(
    bins: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise. Return each node's split feature and last left bin, and each leaf's Newton step."""
    n_features = bins.shape[1]
    feature_bins = bins + np.arange(n_features) * _N_BINS
    bin_weights = np.repeat(derivatives, n_features, axis=1)
    best_splits, node = [np.zeros(1, np.intp)], np.zeros(len(bins), np.intp)
    for level in range(depth):
        shape = (2**level, n_features, _N_BINS)
        hist_indices = (feature_bins + node[:, None] * n_features * _N_BINS).ravel()
        left_sums = np.stack(
            [
                np.bincount(hist_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in bin_weights
            ]
        )
        gain = sum(
            grad**2 / (hess + _L2_REGULARIZATION)
            for grad, hess in (left_sums, left_sums[..., -1:] - left_sums)
        )
        best_splits.append(gain.reshape(2**level, -1).argmax(axis=1))
        feature, split_bin = np.divmod(best_splits[-1][node], _N_BINS)
        node = 2 * node + (bins[np.arange(len(bins)), feature] > split_bin)
    grad, hess = (np.bincount(node, weights, 2**depth) for weights in derivatives)
    return *np.divmod(np.concatenate(best_splits), _N_BINS), -grad / (
        hess + _L2_REGULARIZATION
    )
