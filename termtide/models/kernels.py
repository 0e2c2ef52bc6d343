"""NumPy routines that run inside tasks, on batches whose size Spark has already bounded."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LEAF_SIZE = 128


def find_optimal_breakpoints(
    values: np.ndarray, lengths: np.ndarray, penalty: float
) -> list[list[int]]:
    """Return the minimum-cost breakpoints, including 0 and n, for each concatenated series.

    A segment costs ``penalty`` plus its squared deviations from its own mean. This is optimal
    partitioning (Jackson et al., 2005), vectorized across all series of the same length.
    """
    offsets = np.cumsum(lengths) - lengths
    breakpoints: list[list[int]] = [[] for _ in lengths]
    for length, series_indices in _group_indices(lengths):
        series = values[offsets[series_indices, None] + np.arange(length)]
        centred = series - series.mean(axis=1, keepdims=True)
        prefix_sums = np.pad(centred.cumsum(axis=1), ((0, 0), (1, 0)))
        # The sum of squares is the same for every segmentation, so it is left out of the cost.
        cost = np.zeros_like(prefix_sums)
        backpointers = np.zeros(prefix_sums.shape, dtype=int)
        for end in range(1, length + 1):
            explained = (
                prefix_sums[:, end, None] - prefix_sums[:, :end]
            ) ** 2 / np.arange(end, 0, -1)
            candidates = cost[:, :end] - explained + penalty
            cost[:, end], backpointers[:, end] = candidates.min(
                axis=1
            ), candidates.argmin(axis=1)
        for series_index, pointers in zip(series_indices, backpointers):
            path = [int(length)]
            while path[-1]:
                path.append(int(pointers[path[-1]]))
            breakpoints[series_index] = path[::-1]
    return breakpoints


def fit_bradley_terry(wins: np.ndarray, max_steps: int = 200) -> np.ndarray:
    """Fit maximum-likelihood strengths, summing to 1, to a batch of row-beats-column win matrices.

    Newton's method on the log strengths needs a few dozen steps even for highly imbalanced wins,
    where the usual fixed-point iteration slows down in proportion to the number of comparisons.
    """
    losses = wins.transpose(0, 2, 1)
    log_strength = np.zeros(wins.shape[:2])
    for _ in range(max_steps):
        win_prob = 1 / (1 + np.exp(log_strength[:, None, :] - log_strength[:, :, None]))
        loss_prob = win_prob.transpose(0, 2, 1)
        gradient = (wins * loss_prob - losses * win_prob).sum(axis=2)
        weight = (wins + losses) * win_prob * loss_prob
        hessian = np.eye(wins.shape[1]) * weight.sum(axis=2, keepdims=True) - weight
        # Only ratios matter, so the first strength is held fixed.
        step = np.linalg.solve(hessian[:, 1:, 1:], gradient[:, 1:, None])[..., 0]
        step_size = np.abs(step).max(axis=1, keepdims=True, initial=0)
        log_strength[:, 1:] += step / np.maximum(step_size, 1)
        if step_size.max(initial=0) < 1e-11:
            strength = np.exp(log_strength - log_strength.max(axis=1, keepdims=True))
            return strength / strength.sum(axis=1, keepdims=True)
    raise RuntimeError(f"the strengths did not converge in {max_steps} steps")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


class SpacePartitionTree(NamedTuple):
    """An array-backed k-d tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def cut(cls, sample: np.ndarray, depth: int) -> SpacePartitionTree:
        """Build a tree that divides a sample evenly into 2^``depth`` cells by median splits."""
        axis = np.zeros(2**depth, dtype=int)
        threshold = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axis[node] = points.var(axis=0).argmax()
                threshold[node] = np.median(points[:, axis[node]])
            is_above = points[:, axis[node]] > threshold[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(axis, threshold)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        return self.reach(points, np.zeros(len(points)))[1]

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells within each point's radius.

        Returns parallel arrays of point indices and cells, with the points' own cells first.
        """
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        cell_offsets = np.zeros_like(points)
        for _ in range(len(self.axis).bit_length() - 1):
            split_offset = points[index, self.axis[node]] - self.threshold[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(node)), self.axis[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[index]
            near_child = 2 * node + (split_offset > 0)
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return index, node - len(self.axis)


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indices of each query's ``k`` nearest points, padded with inf and -1."""
    tree = SpacePartitionTree.cut(points, (len(points) // _LEAF_SIZE).bit_length())
    leaves = dict(_group_indices(tree.locate(points)))
    distances = np.full((len(queries), k), np.inf)
    indices = np.full((len(queries), k), -1)

    def search_cells(query_indices: np.ndarray, query_cells: np.ndarray) -> None:
        for cell, positions in _group_indices(query_cells):
            if cell in leaves:
                rows = query_indices[positions]
                leaf = leaves[cell]
                leaf_distances = np.linalg.norm(
                    queries[rows, None] - points[leaf], axis=2
                )
                merged_distances = np.hstack([distances[rows], leaf_distances])
                merged_indices = np.hstack(
                    [indices[rows], np.broadcast_to(leaf, leaf_distances.shape)]
                )
                top_k = merged_distances.argsort(axis=1)[:, :k]
                distances[rows] = np.take_along_axis(merged_distances, top_k, axis=1)
                indices[rows] = np.take_along_axis(merged_indices, top_k, axis=1)

    search_cells(np.arange(len(queries)), tree.locate(queries))
    query_indices, query_cells = tree.reach(queries, distances[:, -1])
    search_cells(query_indices[len(queries) :], query_cells[len(queries) :])
    return distances, indices


def _group_indices(keys: np.ndarray):
    """Pair each distinct key with the indices at which it occurs."""
    order = keys.argsort(kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(order, starts[1:]))
