"""A balanced kd-tree for incremental nearest-neighbour search over a bounded number of points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sitetally.llm.batches import counts_to_offsets, expand_ranges

_FIRST_STEP, _LARGEST_STEP = 64, 512


class KdTree:
    """A kd-tree that splits each node at the median of its highest-variance axis.

    The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``. The leaf bounding boxes cover the whole
    space, so a tree fitted on a sample can assign any point to a leaf.
    """

    def __init__(self, points: np.ndarray, min_leaves: int):
        self.depth = max(min_leaves - 1, 0).bit_length()
        self.leaves = 1 << self.depth
        self.axis, self.cut = np.zeros(self.leaves, np.int64), np.zeros(self.leaves)
        high = np.full((2 * self.leaves, points.shape[1]), np.inf)
        low = -high
        points_by_node = {1: points}
        for node in range(1, self.leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = node_points.var(axis=0).argmax()
                self.cut[node] = np.median(node_points[:, self.axis[node]])
            axis = self.axis[node]
            split_value = self.cut[node]
            children = slice(2 * node, 2 * node + 2)
            is_above = node_points[:, axis] > split_value
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
            low[children], high[children] = low[node], high[node]
            high[2 * node, axis] = low[2 * node + 1, axis] = split_value
        self.low, self.high = low[self.leaves :], high[self.leaves :]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node - self.leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        return squared_lengths(np.clip(point, self.low, self.high) - point)


class PointIndex:
    """A nearest-neighbour index that groups points by leaf in a kd-tree fitted on them."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self.points = points
        self.tree = KdTree(points, len(points) // leaf_size)
        leaf_ids = self.tree.locate(points)
        self.rows = np.argsort(leaf_ids, kind="stable")
        self.sizes = np.bincount(leaf_ids, minlength=self.tree.leaves)
        self.starts = counts_to_offsets(self.sizes)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield all rows as ``(lower_bound, row_indices)`` batches in order of increasing distance from ``point``.

        The bound applies to the squared distances in this and all later batches. Leaves are scanned lazily.
        """
        leaf_distances = self.tree.gaps(point)
        leaf_order = np.argsort(leaf_distances, kind="stable")
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited, batch_size = 0, _FIRST_STEP
        while n_visited < len(leaf_order):
            yield leaf_distances[leaf_order[n_visited]], rows[:0]
            next_leaves = leaf_order[n_visited : 4 * n_visited + 4]
            n_visited += len(next_leaves)
            new_rows = self.rows[
                expand_ranges(self.starts[next_leaves], self.sizes[next_leaves])
            ]
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, squared_lengths(self.points[new_rows] - point)
            )
            is_ready = distances <= (
                leaf_distances[leaf_order[n_visited]]
                if n_visited < len(leaf_order)
                else np.inf
            )
            ready_idx = np.flatnonzero(is_ready)[
                np.argsort(distances[is_ready], kind="stable")
            ]
            while len(ready_idx):
                yield distances[ready_idx[0]], rows[ready_idx[:batch_size]]
                ready_idx = ready_idx[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_STEP)
            rows = rows[~is_ready]
            distances = distances[~is_ready]


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)
