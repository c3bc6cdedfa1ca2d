"""A kd-tree for low-dimensional points, with incremental nearest-neighbor search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starsift.llm.batches import concat_ranges

_INITIAL_SEARCH_LEAVES = 32


class Splits(NamedTuple):
    """Internal nodes of a complete binary tree: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``."""

    axis: np.ndarray
    cut: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(len(self.axis).bit_length() - 1):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def fit_splits(points: np.ndarray, min_leaves: float) -> Splits:
    """Recursively split points at the median of the highest-variance axis into at least ``min_leaves`` leaves."""
    n_leaves = 2 ** math.ceil(math.log2(max(min_leaves, 1)))
    splits = Splits(np.zeros(n_leaves, np.intp), np.zeros(n_leaves))
    points_by_node = {1: points}
    for node in range(1, n_leaves):
        node_points = points_by_node.pop(node)
        if len(node_points):
            splits.axis[node] = node_points.var(axis=0).argmax()
            splits.cut[node] = np.median(node_points[:, splits.axis[node]])
        is_right = node_points[:, splits.axis[node]] > splits.cut[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_right],
            node_points[is_right],
        )
    return splits


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    axis_distances = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)


class KdTree:
    """A kd-tree that stores points grouped by leaf, along with each leaf's bounding box."""

    def __init__(self, points: np.ndarray, leaf_size: int = 32) -> None:
        leaf_ids = fit_splits(points, len(points) / leaf_size).leaves(points)
        self.rows = np.argsort(leaf_ids, kind="stable")
        self.points = points[self.rows]
        _, self.starts, self.sizes = np.unique(
            leaf_ids[self.rows], return_index=True, return_counts=True
        )
        self.low, self.high = (
            ufunc.reduceat(self.points, self.starts)
            for ufunc in (np.minimum, np.maximum)
        )

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices, nearest first, each with a lower bound on later rows' squared distance.

        Leaves are visited nearest first. A point is buffered until no unvisited leaf could contain a closer one.
        """
        leaf_distances = box_distances(self.low, self.high, query)
        leaf_order = np.argsort(leaf_distances)
        pending_rows = np.empty(0, np.intp)
        distances = np.empty(0)
        n_visited = 0
        n_yielded = 0
        while n_visited < len(leaf_order):
            next_leaves = leaf_order[n_visited : 2 * n_visited + 2]
            n_visited = 2 * n_visited + 2
            positions = concat_ranges(self.starts[next_leaves], self.sizes[next_leaves])
            deltas = self.points.take(positions, axis=0) - query
            pending_rows = np.concatenate([pending_rows, self.rows[positions]])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            lower_bound = (
                leaf_distances[leaf_order[n_visited]]
                if n_visited < len(leaf_order)
                else np.inf
            )

            is_ready = distances <= lower_bound
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                batch, ready = np.split(
                    ready, [_INITIAL_SEARCH_LEAVES + n_yielded // 4]
                )
                n_yielded += len(batch)
                yield pending_rows[batch], (
                    distances[ready[0]] if len(ready) else lower_bound
                )
            pending_rows = pending_rows[~is_ready]
            distances = distances[~is_ready]
