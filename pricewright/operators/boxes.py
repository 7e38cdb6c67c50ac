"""A k-d tree for spatial partitioning across tasks, and nearest-neighbour search within a task."""

from __future__ import annotations

import numpy as np

# Distances that are equal when rounded to this many decimals are tied. Ties are broken by lowest id.
DECIMALS = 6
TIE_MARGIN = 2 * 10**-DECIMALS

_BOX_POINTS = 64
_TARGET_BATCH_SIZE = 256

# Target-point pairs as parallel arrays: target indices, point indices and distances.
type Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class SpatialPartitioner:
    """A k-d tree covering all space. Each leaf has about ``size`` points and, if possible, at least ``min_size``."""

    def __init__(self, points: np.ndarray, size: int, min_size: int) -> None:
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(points, -unbounded, unbounded)]
        splits = []
        for node_points, low, high in nodes:
            axis, threshold = (
                _find_split(node_points, min_size)
                if len(node_points) > size
                else (-1, 0.0)
            )
            splits.append((axis, threshold, len(nodes)))
            if axis >= 0:
                is_low = node_points[:, axis] <= threshold
                axis_mask = np.arange(len(low)) == axis
                nodes.append(
                    (node_points[is_low], low, np.where(axis_mask, threshold, high))
                )
                nodes.append(
                    (node_points[~is_low], np.where(axis_mask, threshold, low), high)
                )
        self._lows, self._highs = (
            np.array([node[bound_idx] for node in nodes]) for bound_idx in (1, 2)
        )
        self._axes, self._cuts, self._low_children = map(np.array, zip(*splits))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self._axes[nodes] >= 0)):
            parents = nodes[rows]
            nodes[rows] = self._low_children[parents] + (
                points[rows, self._axes[parents]] > self._cuts[parents]
            )
        return nodes

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the (point, leaf) indices for every leaf within a point's search radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(rows):
            offsets = points[rows] - np.clip(
                points[rows], self._lows[nodes], self._highs[nodes]
            )
            in_radius = np.linalg.norm(offsets, axis=1) <= radii[rows]
            is_leaf = self._axes[nodes] < 0
            matches.append((rows[in_radius & is_leaf], nodes[in_radius & is_leaf]))
            rows = np.repeat(rows[in_radius & ~is_leaf], 2)
            nodes = (
                self._low_children[nodes[in_radius & ~is_leaf], None] + [0, 1]
            ).ravel()
        return np.concatenate(matches, axis=1)


class NearestNeighbourIndex:
    """Index for finding the ``count`` nearest points. A target's own leaf bounds the search radius for the rest."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, count: int) -> None:
        self._points = points
        self._ids = ids
        self._count = count
        self._boxes = SpatialPartitioner(points, _BOX_POINTS, count)
        self._homes = self._boxes.home(points)
        self._by_box = np.argsort(self._homes)

    def search(self, targets: np.ndarray, radii: np.ndarray) -> Pairs:
        """Return each target's nearest points within its search radius."""
        radii, matches = radii.copy(), []
        for batch in np.array_split(
            np.arange(len(targets)), len(targets) // _TARGET_BATCH_SIZE + 1
        ):
            rows, _, distances = self._nearest_in(
                targets, radii, batch, self._boxes.home(targets[batch])
            )
            is_kth_nearest = _rank_within_ties(rows) == self._count - 1
            radii[rows[is_kth_nearest]] = distances[is_kth_nearest] + TIE_MARGIN
            rows, leaves = self._boxes.within(targets[batch], radii[batch])
            matches.append(self._nearest_in(targets, radii, batch[rows], leaves))
        return tuple(map(np.concatenate, zip(*matches)))

    def _nearest_in(
        self,
        targets: np.ndarray,
        radii: np.ndarray,
        target_idx: np.ndarray,
        leaves: np.ndarray,
    ) -> Pairs:
        starts, ends = (
            np.searchsorted(self._homes, leaves, side, self._by_box)
            for side in ("left", "right")
        )
        sizes = ends - starts
        target_idx = np.repeat(target_idx, sizes)
        point_idx = self._by_box[
            np.repeat(ends - sizes.cumsum(), sizes) + np.arange(len(target_idx))
        ]
        distances = np.linalg.norm(
            targets[target_idx] - self._points[point_idx], axis=1
        )

        nearby = np.flatnonzero(distances <= radii[target_idx])
        order = nearby[
            np.lexsort(
                (
                    self._ids[point_idx[nearby]],
                    distances[nearby].round(DECIMALS),
                    target_idx[nearby],
                )
            )
        ]
        top_k = order[_rank_within_ties(target_idx[order]) < self._count]
        return target_idx[top_k], point_idx[top_k], distances[top_k]


def _rank_within_ties(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _find_split(points: np.ndarray, min_size: int) -> tuple[int, float]:
    """Return the splittable axis with the highest variance and a threshold near its median.

    A split must leave at least ``min_size`` points on each side. The axis is -1 if no such split exists.
    """
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        midpoints = values[:-1] / 2 + values[1:] / 2
        n_below = 1 + np.flatnonzero(
            (values[:-1] <= midpoints) & (midpoints < values[1:])
        )
        n_below = n_below[(n_below >= min_size) & (n_below <= len(values) - min_size)]
        if len(n_below):
            return int(axis), float(
                midpoints[n_below[np.argmin(np.abs(n_below - len(values) / 2))] - 1]
            )
    return -1, 0.0
