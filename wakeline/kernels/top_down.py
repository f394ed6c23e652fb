"""Top-down simplification by splitting at the farthest point (Douglas and Peucker, 1973; Meratnia and de By, 2004).

Points are the columns of a 3 x n array of x, y and time. A *span* is the part of a track between two kept points.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import product

import numpy as np

DistanceFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Relative and absolute floating-point tolerance when pruning points by their bounding box.
_TOLERANCE = 1e-9
_CELLS_PER_AXIS = 16
# Below this many points, a full scan of a span is faster than an index search.
_MIN_INDEXED_SPAN = 8192


def _euclidean_norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)


def line_distance(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the perpendicular distance to the line through a span's endpoints, or to ``start`` if they coincide."""
    with np.errstate(all="ignore"):
        dx, dy = end[0] - start[0], end[1] - start[1]
        offset_x = start[0] - points[0]
        offset_y = start[1] - points[1]
        chord = _euclidean_norm(dx, dy)
        distance = np.abs(dx * offset_y - dy * offset_x) / chord
        if not chord.all():
            distance = np.where(
                chord == 0, _euclidean_norm(offset_x, offset_y), distance
            )
    return np.fmin(distance, np.inf)


def time_distance(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the distance to the time-interpolated position on a span, or to ``start`` if its duration is zero."""
    duration = end[2] - start[2]
    fraction = (points[2] - start[2]) / np.where(duration == 0, 1.0, duration)
    with np.errstate(all="ignore"):
        offset_x, offset_y = (
            points[axis] - (start[axis] + (end[axis] - start[axis]) * fraction)
            for axis in (0, 1)
        )
        return np.fmin(_euclidean_norm(offset_x, offset_y), np.inf)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class FarthestPointSearch:
    """Finds the farthest point of many spans over the same points.

    Outliers are split off one at a time, so a track with many of them would be scanned repeatedly. To avoid this,
    points are bucketed by grid cell, and a search scans only the cells whose bounding box could hold the farthest one.
    """

    def __init__(self, points: np.ndarray, distance: DistanceFn):
        self.points, self.distance = points, distance

    @cached_property
    def _cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The grid index: sorted ``cell * n + index`` keys of the n points, and each cell's base key and 8 corners."""
        size = self.points.shape[1]
        column, row = (
            np.digitize(axis, _inner_cell_edges(axis.min(), axis.max()))
            for axis in self.points[:2]
        )
        keys = np.sort((column * _CELLS_PER_AXIS + row) * size + np.arange(size))
        base_keys, starts = np.unique(keys - keys % size, return_index=True)
        bucketed = self.points.take(keys % size, axis=1)
        bounds = zip(
            np.minimum.reduceat(bucketed, starts, axis=1),
            np.maximum.reduceat(bucketed, starts, axis=1),
        )
        return keys, base_keys, np.stack(list(product(*bounds)), axis=1)

    def find(
        self, interior: range, start: np.ndarray, end: np.ndarray, min_dist: float = 0
    ) -> tuple[int, float] | None:
        """Return the index and distance of the farthest point in ``interior``, breaking ties by lowest index.

        Returns None if no point is at least ``min_dist`` away.
        """
        (keys, base_keys, corners), size = self._cells, self.points.shape[1]
        lows, highs = (
            np.searchsorted(keys, base_keys + edge)
            for edge in (interior.start, interior.stop)
        )
        cells = np.flatnonzero(highs > lows)
        if not len(cells):
            return None
        cell_samples = self.points.take(keys[lows[cells]] % size, axis=1)
        min_dist = self.distance(cell_samples, start, end).max(initial=min_dist)
        corners = corners[:, :, cells]
        corners[2] = corners[2].clip(
            self.points[2, interior.start], self.points[2, interior.stop - 1]
        )
        cells = cells[
            self.distance(corners, start, end).max(axis=0) + _TOLERANCE
            >= min_dist * (1 - _TOLERANCE)
        ]

        indexes = keys[_concat_ranges(lows[cells], (highs - lows)[cells])] % size
        distances = self.distance(self.points.take(indexes, axis=1), start, end)
        max_dist = distances.max(initial=-1.0)
        return (
            (int(indexes[distances == max_dist].min()), float(max_dist))
            if max_dist >= min_dist
            else None
        )

    def split(self, first: int, last: int) -> tuple[int, float] | None:
        """Return the index and distance of the farthest point between indexes ``first`` and ``last``."""
        return self.find(
            range(first + 1, last), self.points[:, first], self.points[:, last]
        )

    def split_all(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and distance of each span's farthest point. Every span must have an interior point."""
        is_long = last - first > _MIN_INDEXED_SPAN
        sizes = np.where(is_long, 1, last - first - 1)
        starts = np.cumsum(sizes) - sizes
        interior = _concat_ranges(first + 1, sizes)
        endpoints = (
            np.repeat(self.points.take(end, axis=1), sizes, axis=1)
            for end in (first, last)
        )
        distances = self.distance(self.points.take(interior, axis=1), *endpoints)
        max_dists = np.maximum.reduceat(distances, starts)
        ties = np.flatnonzero(distances == np.repeat(max_dists, sizes))
        pivots = interior[ties[np.searchsorted(ties, starts)]]
        for span in np.flatnonzero(is_long):
            pivots[span], max_dists[span] = self.split(first[span], last[span])
        return pivots, max_dists


def _inner_cell_edges(low: float, high: float) -> np.ndarray:
    """Return the inner cell boundaries, interpolated in a way that avoids overflow."""
    fractions = np.arange(1, _CELLS_PER_AXIS) / _CELLS_PER_AXIS
    return np.sort(low * (1 - fractions) + high * fractions)


def split_spans(
    points: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    caps: np.ndarray,
    distance: DistanceFn,
    floor: float,
) -> np.ndarray:
    """Split many spans at once, breadth first, while their maximum distance exceeds ``floor``.

    Returns each point's level: the smallest threshold that drops it. This is the minimum split distance on the
    recursion path to the point, limited by its span's cap. Points never chosen as a split point have level 0.
    """
    levels = np.zeros(points.shape[1])
    search = FarthestPointSearch(points, distance)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        caps = caps[has_interior]
        pivots, max_dists = search.split_all(first, last)
        should_split = max_dists > floor
        pivots = pivots[should_split]
        levels[pivots] = np.minimum(max_dists, caps)[should_split]
        first = np.concatenate((first[should_split], pivots))
        last = np.concatenate((pivots, last[should_split]))
        caps = np.tile(levels[pivots], 2)
    return levels


def split_levels(
    points: np.ndarray, offsets: np.ndarray, distance: DistanceFn, floor: float
) -> np.ndarray:
    """Return the level of every point in a batch of complete tracks. Track endpoints have an infinite level."""
    first, last = offsets[:-1], offsets[1:] - 1
    levels = split_spans(
        points, first, last, np.full(len(first), np.inf), distance, floor
    )
    levels[first] = levels[last] = np.inf
    return levels


def find_candidate_splits(points: np.ndarray, quota: int) -> np.ndarray:
    """Return up to about ``quota`` likely split indexes for long spans: outliers, their neighbours, and extremes."""
    x, y = points[:2]
    if len(x) <= quota:
        return np.arange(len(x))
    dist_to_median = _euclidean_norm(x - np.median(x), y - np.median(y))
    outliers = np.argsort(-dist_to_median, kind="stable")[: 1 + quota // 6]
    projections = (sign * axis for axis in (x, y, x + y, x - y) for sign in (1, -1))
    extremes = [
        np.argpartition(projection, quota // 16)[: 1 + quota // 16]
        for projection in projections
    ]
    return np.unique(
        np.concatenate([outliers - 1, outliers, outliers + 1, *extremes]).clip(
            0, len(x) - 1
        )
    )


def predict_spans(
    points: np.ndarray, block_ids: np.ndarray, distance: DistanceFn, floor: float
) -> Iterator[tuple[int, int, float]]:
    """Predict the splits of a long span from a sample of its points. ``block_ids`` gives each point's track block.

    Yields the first index, last index and maximum distance of the whole span, then of its subspans, breadth first.
    Subspans that lie within two adjacent blocks are skipped.
    """
    search = FarthestPointSearch(points, distance)
    queue = deque([(0, len(block_ids) - 1)])
    while queue:
        first, last = queue.popleft()
        pivot, max_dist = search.split(first, last) or (None, 0.0)
        yield first, last, max_dist
        if max_dist > floor:
            queue.extend(
                (a, b)
                for a, b in ((first, pivot), (pivot, last))
                if block_ids[b] - block_ids[a] > 1
            )
