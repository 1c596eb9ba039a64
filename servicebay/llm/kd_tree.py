"""A balanced kd-tree for incremental nearest-neighbor search over low-dimensional points."""

from collections.abc import Iterator

import numpy as np

_INITIAL_BATCH_SIZE = 32
_MAX_BATCH_SIZE = 1024


class KdTree:
    """Splits at the median of the highest-variance axis until each leaf has at most ``leaf_size`` points.

    ``leaf_size`` must be at least 2. The leaf bounding boxes cover the whole space, so a tree built on a sample can
    assign any other point to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.leaves = [np.arange(len(points))]
        self.levels = []
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = np.full((1, points.shape[1]), np.inf)
        while len(self.leaves[-1]) > leaf_size:
            axes, split_values, children = zip(
                *map(self._halve, self.leaves), strict=True
            )
            left = 2 * np.arange(len(axes))
            self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(
                self.high, 2, axis=0
            )
            self.high[left, axes] = self.low[left + 1, axes] = split_values
            self.levels.append((np.array(axes), np.array(split_values)))
            self.leaves = [child for pair in children for child in pair]

    def _halve(self, indices: np.ndarray) -> tuple[int, float, list[np.ndarray]]:
        axis = int(self.points[indices].var(axis=0).argmax())
        indices, middle = (
            indices[np.argsort(self.points[indices, axis], kind="stable")],
            len(indices) // 2,
        )
        return (
            axis,
            self.points[indices[middle - 1 : middle + 1], axis].mean(),
            [indices[:middle], indices[middle:]],
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, the index of a leaf whose bounding box contains it."""
        node = np.zeros(len(points), np.int64)
        for axes, split_values in self.levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] >= split_values[node]
            )
        return node

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(
            np.maximum(self.low - point, point - self.high).clip(min=0)
        ).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all point indices and squared distances, nearest first, in growing batches. Scans leaves lazily."""
        leaf_distances = self.gaps(point)
        leaf_order = np.argsort(leaf_distances)
        pending, distances, n_scanned, batch_size = (
            np.empty(0, np.int64),
            np.empty(0),
            0,
            _INITIAL_BATCH_SIZE,
        )
        while n_scanned < len(leaf_order):
            new_indices = np.concatenate(
                [
                    self.leaves[leaf]
                    for leaf in leaf_order[n_scanned : 4 * n_scanned + 1]
                ]
            )
            n_scanned = 4 * n_scanned + 1
            pending = np.append(pending, new_indices)
            distances = np.append(
                distances, np.square(self.points[new_indices] - point).sum(axis=1)
            )
            # The distance to an unscanned leaf's bounding box is a lower bound for every point in that leaf.
            is_ready = (
                distances <= leaf_distances[leaf_order[n_scanned]]
                if n_scanned < len(leaf_order)
                else np.ones(len(pending), bool)
            )
            ready_indices = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready_indices):
                yield pending[ready_indices[:batch_size]], distances[
                    ready_indices[:batch_size]
                ]
                ready_indices = ready_indices[batch_size:]
                batch_size = min(2 * batch_size, _MAX_BATCH_SIZE)
            pending = pending[~is_ready]
            distances = distances[~is_ready]
