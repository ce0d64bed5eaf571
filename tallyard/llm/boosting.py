"""Gradient-boosted decision trees for binary classification, small enough to run in every task.

The trees are oblivious: all nodes at a level share the same split, so a tree is a short list of
splits and a table of leaf values, and scoring takes a few array operations.
"""

from typing import NamedTuple

import numpy as np

from tallyard.llm.logistic import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """An oblivious tree whose level ``i`` splits feature ``features[i]`` at ``thresholds[i]``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        above_threshold = samples[:, self.features] > self.thresholds
        return self.leaves[above_threshold @ (1 << np.arange(len(self.features)))]


def predict(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    """Return the log odds for each row of a feature matrix."""
    return sum((tree(samples) for tree in trees), np.zeros(len(samples)))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit ``n_trees`` trees, each by a Newton step on the log loss of the current ensemble."""
    if not len(samples):
        return []
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    binned_features = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)
    ]
    trees, logits = [], np.zeros(len(samples))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        derivatives = labels - probs, probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(samples), np.int64), []
        for level in range(depth):
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_ids * _NUM_BINS + bin_ids, 1 << level, derivatives
                    )
                    for bin_ids in binned_features
                ]
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            splits.append((feature, bin_edges[feature][split_bin]))
            leaf_ids += (binned_features[feature] > split_bin) << level
        gradient, hessian = (
            np.bincount(leaf_ids, derivative, 1 << depth) for derivative in derivatives
        )
        leaf_values = learning_rate * gradient / (hessian + _LEAF_L2_PENALTY)
        trees.append(Tree(*map(np.array, zip(*splits)), leaf_values))
        logits += leaf_values[leaf_ids]
    return trees


def _compute_bin_edges(column):
    return np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS), method="lower")


def _compute_split_gains(histogram_indices, n_leaves, derivatives):
    """Return the gain from splitting one feature after each bin, summed over all leaves."""
    gradient, hessian = (
        np.bincount(histogram_indices, derivative, n_leaves * _NUM_BINS)
        .reshape(n_leaves, _NUM_BINS)
        .cumsum(axis=1)
        for derivative in derivatives
    )
    left_gain = gradient**2 / (hessian + _LEAF_L2_PENALTY)
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + _LEAF_L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)
