"""Nearest-neighbour distances from many query points to a point set, using a grid-based spatial index.

Grid lines follow coordinate ranks, so cells are small in dense areas such as berths, large in open water, and robust to
outliers. Indexed points are sorted by cell in Z-order, and each group of 4, 16, 64, ... consecutive points has a
bounding box. Queries traverse this tree in vectorised batches, pruning boxes that cannot contain a closer point.
"""

import numpy as np

_GRID_BITS = 16
_CHILD_OFFSETS = np.arange(4)[:, None]
_PAIRS_PER_BATCH = 1 << 13


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between arrays whose first axis holds x and y."""
    dx = points[0] - others[0]
    dy = points[1] - others[1]
    return np.sqrt(dx * dx + dy * dy)


def _argsort_z_order(points: np.ndarray) -> np.ndarray:
    ranks = np.stack([np.unique(axis, return_inverse=True)[1] for axis in points])
    column, row = (ranks << _GRID_BITS) // (ranks.max(axis=1, keepdims=True) + 1)
    return np.argsort(
        sum(
            (column >> bit & 1 | (row >> bit & 1) << 1) << 2 * bit
            for bit in range(_GRID_BITS)
        )
    )


class SpatialIndex:
    """A nearest-neighbour index over a non-empty 2 x n array of points."""

    def __init__(self, points: np.ndarray):
        distinct = (
            np.unique(points[0] + 1j * points[1]).view(np.float64).reshape(-1, 2).T
        )
        ordered = np.ascontiguousarray(distinct[:, _argsort_z_order(distinct)])
        # Each level, from the leaves up, stores its nodes' lower corners, upper corners and first points.
        self._levels = [(ordered, ordered, ordered)]
        while (size := self._levels[-1][0].shape[1]) > len(_CHILD_OFFSETS):
            (lows, highs, first_points), starts = self._levels[-1], np.arange(
                0, size, len(_CHILD_OFFSETS)
            )
            corners = np.minimum.reduceat(lows, starts, axis=1), np.maximum.reduceat(
                highs, starts, axis=1
            )
            self._levels.append((*corners, first_points.take(starts, axis=1)))

    def nearest(
        self, points: np.ndarray, upper_bounds: np.ndarray, enough: float = 0.0
    ) -> np.ndarray:
        """Return each query point's nearest-neighbour distance, capped at its entry in ``upper_bounds``.

        A query stops early once it finds a neighbour within distance ``enough``.
        """
        best, query_ids = upper_bounds.astype(np.float64), np.flatnonzero(
            upper_bounds > enough
        )
        stack = [(len(self._levels) - 1, query_ids, np.zeros_like(query_ids))]
        while stack:
            level, query_ids, parents = stack.pop()
            if len(query_ids) > _PAIRS_PER_BATCH:
                stack += [
                    (level, *half)
                    for half in zip(
                        np.array_split(query_ids, 2), np.array_split(parents, 2)
                    )
                ]
                continue
            nodes, coords = (
                parents * len(_CHILD_OFFSETS) + _CHILD_OFFSETS,
                points.take(query_ids, axis=1)[:, None],
            )
            lows, highs, first_points = (
                part.take(nodes, axis=1, mode="clip") for part in self._levels[level]
            )
            np.minimum.at(best, query_ids, distances(coords, first_points).min(axis=0))
            if level:
                visit = (
                    distances(coords, coords.clip(lows, highs)) < best[query_ids]
                ) & (best[query_ids] > enough)
                pairs, branches = np.nonzero(
                    (visit & (nodes < self._levels[level][0].shape[1])).T
                )
                stack.append((level - 1, query_ids[pairs], nodes[branches, pairs]))
        return best

    def farthest(self, points: np.ndarray, upper_bounds: np.ndarray) -> float:
        """Return the maximum :meth:`nearest` distance.

        Points with the largest upper bounds are queried first, which lets most other queries stop early.
        """
        candidates = np.argsort(upper_bounds)[-_PAIRS_PER_BATCH // 32 :]
        lower_bound = self.nearest(
            points[:, candidates], upper_bounds[candidates]
        ).max()
        return float(self.nearest(points, upper_bounds, enough=lower_bound).max())
