"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so node `n` has children `2n + 1` and `2n + 2` and no pointers are stored. Prediction is
vectorized across all rows and trees, with one NumPy step per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    n_trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    min_leaf_rows: int = 2
    l2: float = 1.0
    feature_share: float = 0.3
    """Fraction of features sampled for each tree, so that no single feature dominates the prediction."""
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree. A sample goes right if its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `feature_matrix`."""
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(feature_matrix), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                feature_matrix, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids
                + 1
                + (feature_values > self.thresholds[tree_ids, node_ids])
            )
        return sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_internal_nodes].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees by minimizing logistic loss. With no training rows, the model always predicts 0.5."""
    n_rows, n_features = feature_matrix.shape
    bin_edges = np.array(
        [_bin_edges(column, params.n_bins) for column in feature_matrix.T]
    )
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T)
        ]
    )
    base_log_odds = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    log_odds = np.full(n_rows, base_log_odds)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.n_trees):
        probabilities = sigmoid(log_odds)
        sampled_features = rng.permutation(n_features)[
            : max(1, round(params.feature_share * n_features))
        ]
        split_features, split_bins, leaf_values, leaf_ids = _grow_tree(
            bins[sampled_features],
            probabilities - labels,
            probabilities * (1 - probabilities),
            params,
        )
        log_odds += leaf_values[leaf_ids]
        trees.append(
            (
                sampled_features[split_features],
                bin_edges[sampled_features[split_features], split_bins],
                leaf_values,
            )
        )
    return Forest(*map(np.array, zip(*trees)), base_log_odds)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, half at quantiles and half at the widest gaps."""
    distinct_values = np.unique(column)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) >= n_bins:
        quantiles = np.quantile(
            column, np.linspace(0, 1, n_bins // 2, endpoint=False), method="lower"
        )
        quantile_indices = np.minimum(
            np.searchsorted(distinct_values, quantiles), len(midpoints) - 1
        )
        midpoints = midpoints[
            np.union1d(
                quantile_indices,
                np.argsort(-np.diff(distinct_values))[: n_bins // 2 - 1],
            )
        ]
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple:
    """Grow one tree level-wise; return split features, split bins (last on the left), leaf values and row leaf ids."""
    (n_features, n_rows), n_bins = bins.shape, params.n_bins
    node_ids, split_features, split_bins = np.zeros(n_rows, np.intp), [], []
    for level in range(params.depth):
        shape = (2**level, n_features, n_bins)
        flat_indices = (
            (node_ids * n_features + np.arange(n_features)[:, None]) * n_bins + bins
        ).ravel()
        row_stats = (gradients, hessians, np.ones(n_rows))
        histograms = [
            np.bincount(flat_indices, np.tile(stat, n_features), np.prod(shape))
            for stat in row_stats
        ]
        left_sums = np.reshape(histograms, (len(row_stats), *shape)).cumsum(axis=-1)
        parent_sums = left_sums[..., -1:]
        gains = (
            _leaf_gain(left_sums, params)
            + _leaf_gain(parent_sums - left_sums, params)
            - _leaf_gain(parent_sums, params)
        )
        gains[
            np.minimum(left_sums[2], parent_sums[2] - left_sums[2])
            < params.min_leaf_rows
        ] = 0

        gains = gains.reshape(shape[0], -1)
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), n_bins)
        # If no split has positive gain, send all of the node's rows to the left child.
        best_bin[gains.max(axis=1) <= 0] = n_bins - 1
        node_ids = 2 * node_ids + (
            bins[best_feature[node_ids], np.arange(n_rows)] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    gradient_sums, hessian_sums = (
        np.bincount(node_ids, stat, 2**params.depth) for stat in (gradients, hessians)
    )
    leaf_values = -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        leaf_values,
        node_ids,
    )


def _leaf_gain(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Compute a leaf's loss reduction from its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + params.l2)
