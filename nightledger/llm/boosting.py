"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
# Clip the prior this far from 0 and 1 to keep the log-odds finite for single-class data.
_PRIOR_MARGIN = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of the arrays. Node ``i`` has children ``2i + 1, 2i + 2``.

    A sample goes right when its feature exceeds the node's threshold. A node that does not split
    has an infinite threshold, so all paths have the same depth and traversal can be vectorised.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Minimise log loss using Newton steps. With no training data, the model predicts class 1.

        Each tree subsamples a random half of the features, so the model does not rely solely on
        the first feature that happens to separate the training data.
        """
        positive_rate = np.clip(
            labels.mean() if len(labels) else 1, _PRIOR_MARGIN, 1 - _PRIOR_MARGIN
        )
        num_splits = 2**depth - 1
        model = cls(
            float(np.log(positive_rate / (1 - positive_rate))),
            np.zeros((trees, num_splits), np.int64),
            np.full((trees, num_splits), np.inf),
            np.zeros((trees, num_splits + 1)),
        )
        if len(set(labels)) < 2:
            return model
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        logits = np.full(len(labels), model.prior)
        sample_ids = np.arange(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(trees):
            feature_subset = rng.permutation(len(bin_edges))[len(bin_edges) // 2 :]
            probabilities = sigmoid(logits)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node_ids = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(depth):
                subset_index, split_bin = _find_best_splits(
                    binned[feature_subset], node_ids, width, gradients, hessians
                )
                feature = feature_subset[subset_index]
                model.features[tree, width - 1 : 2 * width - 1] = feature
                model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                    feature, split_bin
                ]
                node_ids = 2 * node_ids + (
                    binned[feature[node_ids], sample_ids] > split_bin[node_ids]
                )
            grad_sum, hess_sum = (
                np.bincount(node_ids, x, num_splits + 1) for x in (gradients, hessians)
            )
            model.leaves[tree] = learning_rate * grad_sum / (hess_sum + _LEAF_PENALTY)
            logits += model.leaves[tree, node_ids]
        return model

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's class 1 probability, traversing all trees together level by level."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.prior + self.leaves[tree_ids, node_ids - num_splits].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints between adjacent distinct values.

    Most edges are quantile-based. The rest fall in the widest gaps, which are the best split
    points for well-separated classes.
    """
    sorted_values = np.sort(values)
    distinct = np.append(np.unique(sorted_values), np.inf)
    widest_gaps = np.argsort(np.diff(distinct))[-_BINS // 8 :]
    quantiles = sorted_values[
        np.linspace(0, len(sorted_values) - 1, _BINS - len(widest_gaps)).astype(int)
    ]
    lower_indices = np.sort(
        np.concatenate([widest_gaps, np.searchsorted(distinct, quantiles)])
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and split bin for each node in a tree level.

    Bins up to and including the split bin go left. The last bin means no split.
    """
    histogram_indices = binned + node_ids * _BINS

    def build_cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, width * _BINS)
                for indices in histogram_indices
            ]
        )
        return histograms.reshape(-1, width, _BINS).transpose(1, 0, 2).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _LEAF_PENALTY)

    left_grad = build_cumulative_histogram(gradients)
    left_hess = build_cumulative_histogram(hessians)
    left_count = build_cumulative_histogram(None)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gain -= score_leaf(total_grad, total_hess)
    gain[np.minimum(left_count, left_count[..., -1:] - left_count) < _MIN_LEAF_ROWS] = 0
    gain = gain.reshape(width, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, _BINS - 1)
