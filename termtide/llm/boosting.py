"""Gradient-boosted trees for binary classification, small enough to serialize with each task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 1.0
_MIN_LEAF_ROWS = 10


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order, one array row per tree.

    At node n, a sample goes to the right child, 2n + 2, if the split feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        log_odds = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.int64)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (samples[row_indices, features[node]] > thresholds[node])
                )
            log_odds += leaves[node - len(features)]
        return log_odds


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    bin_edges = np.quantile(
        samples, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
    ).T
    bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    margins = np.zeros(len(samples))
    row_indices = np.arange(len(samples))
    fitted_trees = []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        gradient, hessian = labels - probabilities, probabilities * (1 - probabilities)
        node, features, thresholds = np.zeros(len(samples), np.int64), [], []
        for level in range(depth):
            feature, split_bin, has_gain = _find_best_splits(
                bins, node, 2**level, gradient, hessian
            )
            features.extend(feature)
            thresholds.extend(np.where(has_gain, bin_edges[feature, split_bin], np.inf))
            node = 2 * node + (
                has_gain[node] & (bins[feature[node], row_indices] > split_bin[node])
            )
        grad_sum, hess_sum = (
            np.bincount(node, values, 2**depth) for values in (gradient, hessian)
        )
        leaves = learning_rate * grad_sum / (hess_sum + _L2)
        margins += leaves[node]
        fitted_trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
        coefficients += step
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
    raise RuntimeError("the calibration did not converge")


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split's feature, bin and positive-gain flag for each node in a tree level."""
    histogram_indices = node * _BINS + bins

    def build_cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        histogram = np.stack(
            [
                np.bincount(column, weights, num_nodes * _BINS)
                for column in histogram_indices
            ]
        )
        return (
            histogram.reshape(len(bins), num_nodes, _BINS).cumsum(axis=2).swapaxes(0, 1)
        )

    left_grad = build_cumulative_histogram(gradient)
    left_hess = build_cumulative_histogram(hessian)
    left_count = build_cumulative_histogram(None)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = (
        left_grad**2 / (left_hess + _L2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + _L2)
        - total_grad**2 / (total_hess + _L2)
    )
    gain[np.minimum(left_count, left_count[..., -1:] - left_count) < _MIN_LEAF_ROWS] = 0
    candidate_gains = gain[..., :-1].reshape(num_nodes, -1)
    feature, split_bin = np.divmod(candidate_gains.argmax(axis=1), _BINS - 1)
    return feature, split_bin, candidate_gains.max(axis=1) > 0
