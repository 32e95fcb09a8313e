"""Gradient-boosted trees for small per-link datasets, trained inside a Spark task.

An MLlib fit runs a hundred jobs regardless of row count, which does not scale to thousands of
links. This uses the same algorithm (Friedman, "Greedy function approximation", 2001): the first
tree is fitted to the labels, and each later tree to the negative gradient of the squared loss.
"""

import numpy as np

# Gains below this fraction of the labels' sum of squares are treated as floating-point noise.
_NOISE = 1e-20

# Split feature and threshold for each node at one tree level.
_Splits = tuple[np.ndarray, np.ndarray]


class LocalGBTRegressor:
    """GBT regressor fitted on construction. ``gains`` is the squared error reduction per feature."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        bins: int,
        step: float,
    ):
        self._cells, self._features, self._thresholds = _bin_features(rows, bins)
        self._next_features = np.unique(self._features, return_index=True)[1][1:]
        self._least_gain = _NOISE * float(labels @ labels)
        self._trees: list[tuple[list[_Splits], np.ndarray]] = []
        self.gains = np.zeros(rows.shape[1])

        residuals = labels - self._add_tree(rows, labels, depth, weight=1.0)
        while len(self._trees) < trees and residuals @ residuals > self._least_gain:
            residuals -= self._add_tree(rows, 2 * residuals, depth, weight=step)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row by summing its leaf values across all trees."""
        predictions = np.zeros(len(rows))
        for levels, leaf_values in self._trees:
            node = np.zeros(len(rows), dtype=np.intp)
            for splits in levels:
                node = _route_to_child_nodes(rows, node, splits)
            predictions += leaf_values[node]
        return predictions

    def _add_tree(
        self, rows: np.ndarray, target: np.ndarray, depth: int, weight: float
    ) -> np.ndarray:
        """Grow a tree level by level and return its predictions for ``rows``."""
        node = np.zeros(len(rows), dtype=np.intp)
        levels = []
        for level in range(depth):
            levels.append(self._best_splits(node, target, 2**level))
            node = _route_to_child_nodes(rows, node, levels[-1])
        leaf_values = weight * _compute_node_means(node, target, 2**depth)
        self._trees.append((levels, leaf_values))
        return leaf_values[node]

    def _best_splits(
        self, node: np.ndarray, target: np.ndarray, num_nodes: int
    ) -> _Splits:
        """Find the best split per node. Nodes with insufficient gain route all rows to the left.

        A node's mean-centered targets sum to zero over each feature's bins, so one cumulative sum
        over all bins gives the left-child sum of every candidate split. Histograms are only built
        for nodes with multiple rows, since many nodes in a small tree have at most one.
        """
        node_sizes = np.bincount(node, None, num_nodes)
        total_bins = len(self._features)
        centered = (
            target
            - (np.bincount(node, target, num_nodes) / np.maximum(node_sizes, 1))[node]
        )
        best_bin = np.zeros(num_nodes, np.intp)
        best_gain = np.zeros(num_nodes)
        if (is_splittable := node_sizes > 1).any():
            row_indices = is_splittable[node].nonzero()[0]
            node_sizes = node_sizes[is_splittable, None]
            bin_ids = self._cells.take(row_indices, 0)
            bin_ids += ((is_splittable.cumsum() - 1) * total_bins)[
                node[row_indices], None
            ]
            centered = centered[row_indices].repeat(bin_ids.shape[1])
            bin_ids = bin_ids.ravel()
            gain = np.bincount(bin_ids, centered, len(node_sizes) * total_bins).reshape(
                -1, total_bins
            )
            left_counts = np.bincount(
                bin_ids, None, len(node_sizes) * total_bins
            ).reshape(-1, total_bins)
            left_counts[:, self._next_features] -= node_sizes
            # Update in place to keep the histograms in the CPU cache.
            np.square(gain.cumsum(1, out=gain), out=gain)
            left_counts.cumsum(1, out=left_counts)
            left_counts *= node_sizes - left_counts
            gain /= np.maximum(left_counts, 1, out=left_counts)
            best_bin[is_splittable] = split_bins = gain.argmax(1)
            best_gain[is_splittable] = (
                gain[np.arange(len(node_sizes)), split_bins] * node_sizes[:, 0]
            )

        feature = self._features[best_bin]
        should_split = best_gain > self._least_gain
        self.gains += np.bincount(feature, best_gain * should_split, len(self.gains))
        return feature, np.where(should_split, self._thresholds[best_bin], np.inf)


def _bin_features(
    rows: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bin id of every value, and the feature index and upper edge of every bin.

    Bins are numbered consecutively across all features. Features with identical bin assignments
    produce the same splits, so only the first of them is kept.
    """
    bin_ids, features, edges = {}, [], []
    for feature, values in enumerate(rows.T):
        feature_edges = _compute_bin_edges(values, bins)
        binned = feature_edges.searchsorted(values)
        if binned.tobytes() not in bin_ids:
            bin_ids[binned.tobytes()] = len(edges) + binned
            features += [feature] * (len(feature_edges) + 1)
            edges += [*feature_edges, np.inf]
    return np.stack(list(bin_ids.values()), axis=1), np.array(features), np.array(edges)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for at most ``bins`` quantile bins, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    quantile_indices = counts.cumsum().searchsorted(
        np.arange(1, bins) * len(values) / bins
    )
    return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]


def _route_to_child_nodes(
    rows: np.ndarray, node: np.ndarray, splits: _Splits
) -> np.ndarray:
    feature, threshold = splits
    return 2 * node + (rows[np.arange(len(rows)), feature[node]] > threshold[node])


def _compute_node_means(
    node: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    return np.bincount(node, target, num_nodes) / np.maximum(
        np.bincount(node, None, num_nodes), 1
    )
