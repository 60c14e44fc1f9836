"""Gradient-boosted decision trees for binary classification, small enough to serialise with every task.

Trees are grown level by level on gradient histograms, with Newton steps in the leaves (Chen and Guestrin,
"XGBoost"). Training on a bounded sample takes about a second, whereas Spark ML runs a job for every level.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node n has the children 2n + 1 for values below its threshold and 2n + 2 for values at or above it.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each row of features."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), int)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values >= self.thresholds[tree_ids, nodes])
        return _sigmoid(self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble to boolean labels by minimising the logistic loss. Requires at least one sample."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _NUM_BINS)[1:], axis=0, method="higher"
    ).T
    bins = np.column_stack(
        [
            np.searchsorted(edges, column, "right")
            for edges, column in zip(bin_edges, samples.T)
        ]
    )
    log_odds, trees = np.zeros(len(samples)), []
    for _ in range(num_trees):
        predictions = _sigmoid(log_odds)
        gradients = labels - predictions
        hessians = predictions * (1 - predictions)
        nodes = np.zeros(len(samples), int)
        features = []
        thresholds = []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        leaves = (
            learning_rate
            * np.bincount(nodes, gradients, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY)
        )
        log_odds += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    shape = (num_nodes, bins.shape[1], _NUM_BINS)
    histogram_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()
    left_gradients, left_hessians = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_gradients, right_hessians = (
        sums[..., -1:] - sums for sums in (left_gradients, left_hessians)
    )
    gains = left_gradients**2 / (
        left_hessians + _L2_PENALTY
    ) + right_gradients**2 / (right_hessians + _L2_PENALTY)
    return np.divmod(
        gains[..., :-1].reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS - 1
    )
