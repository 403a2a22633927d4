"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 256
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node `i` has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have
    an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, traversing all trees for all samples level by level."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 120,
    depth: int = 4,
    learning_rate: float = 0.15,
    feature_share: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, randomly subsampling features per tree.

    With no training samples, every prediction is 0.5.
    """
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    n_internal = 2**depth - 1
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_internal), np.intp),
        thresholds=np.zeros((n_trees, n_internal)),
        leaves=np.zeros((n_trees, n_internal + 1)),
    )
    margins = np.full(len(samples), model.base)
    sample_ids = np.arange(len(samples))
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        grad_hess = labels - probabilities, probabilities * (1 - probabilities)
        feature_subset = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                bins[feature_subset], nodes, n_nodes, grad_hess
            )
            features = feature_subset[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree, level] = features
            model.thresholds[tree, level] = edges[features, split_bins]
            nodes = 2 * nodes + (bins[features[nodes], sample_ids] > split_bins[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, n_internal + 1) for weights in grad_hess
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between observed values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split (feature index, last left bin) for each node in a level."""
    histogram_indices = nodes * _BINS + bins
    gradient, hessian = (
        np.array(
            [
                np.bincount(indices, weights, n_nodes * _BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(len(bins), n_nodes, _BINS)
        .swapaxes(0, 1)
        .cumsum(axis=2)
        for weights in grad_hess
    )
    left = gradient**2 / (hessian + _L2_PENALTY)
    right = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2_PENALTY
    )
    gains = (left + right - left[..., -1:]).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, _BINS - 1)
