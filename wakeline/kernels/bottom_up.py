"""Heap-based Visvalingam-Whyatt elimination (Visvalingam and Whyatt, 1993) in O(n log n)."""

import math
import sys
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np

_HEAP_SIZE = 2048
_MAX_HEAPS = 64


def eliminate_points(
    points: np.ndarray, max_area: float, min_points: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the removed points in removal order, and each point's triangle area when removed.

    Repeatedly removes the interior point with the smallest triangle, breaking ties by lowest index, until that area
    exceeds ``max_area`` or only ``min_points`` remain.
    """
    removals = islice(
        _iter_removals(points, min(max_area, sys.float_info.max)),
        max(points.shape[1] - min_points, 0),
    )
    history = np.fromiter(removals, dtype=[("point", np.int64), ("area", np.float64)])
    return history["point"], history["area"]


def _iter_removals(points: np.ndarray, max_area: float) -> Iterator[tuple[int, float]]:
    last = points.shape[1] - 1
    to_middle = points[:2, 1:-1] - points[:2, :-2]
    to_end = points[:2, 2:] - points[:2, :-2]
    areas = np.concatenate(
        (
            [np.inf],
            np.abs(to_middle[0] * to_end[1] - to_end[0] * to_middle[1]) / 2,
            [np.inf],
        )
    )
    x = points[0].tolist()
    y = points[1].tolist()
    current_areas = memoryview(areas)
    prev_index = list(range(-1, last))
    next_index = list(range(1, last + 2))

    for heap, cutoff in _iter_heaps(areas, max_area):
        while heap:
            area, point = heappop(heap)
            if current_areas[point] != area:
                continue
            yield point, area
            left, right, current_areas[point] = (
                prev_index[point],
                next_index[point],
                math.inf,
            )
            next_index[left], prev_index[right] = right, left
            for a, b, c in (
                (prev_index[left], left, right),
                (left, right, next_index[right]),
            ):
                if 0 < b < last:
                    area = (
                        abs(
                            (x[b] - x[a]) * (y[c] - y[a])
                            - (x[c] - x[a]) * (y[b] - y[a])
                        )
                        / 2
                    )
                    if area <= cutoff and area != current_areas[b]:
                        heappush(heap, (area, b))
                    current_areas[b] = area


def _iter_heaps(
    areas: np.ndarray, max_area: float
) -> Iterator[tuple[list[tuple[float, int]], float]]:
    """Yield successive ``(heap, cutoff)`` pairs, each heap holding all points whose current area is at most the cutoff.

    Many small heaps give the same order as one large heap and are several times faster because they fit in CPU cache.
    """
    heap_size = max(_HEAP_SIZE, len(areas) // _MAX_HEAPS)
    while len(candidates := np.flatnonzero(areas <= max_area)):
        cutoff = (
            float(np.partition(areas[candidates], heap_size)[heap_size])
            if len(candidates) > heap_size
            else max_area
        )
        candidates = candidates[areas[candidates] <= cutoff]
        yield sorted(zip(areas[candidates].tolist(), candidates.tolist())), cutoff


def area_levels(
    points: np.ndarray, offsets: np.ndarray, max_area: float, min_points: int = 2
) -> np.ndarray:
    """Return the minimum threshold that removes each point in a batch of tracks, or infinity if it is retained."""
    levels = np.full(points.shape[1], np.inf)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start > min_points:
            removed, areas = eliminate_points(
                points[:, start:end], max_area, min_points
            )
            levels[start + removed] = np.maximum.accumulate(areas)
    return levels


def removal_sort_keys(
    removed: np.ndarray, areas: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ascending (area, index, step) sort keys for merging removals from separate parts of a track.

    A removal can shrink its neighbours' areas and trigger a cascade of smaller removals. Each removal is keyed
    by the area and index of the point that started its cascade, and by its step within that cascade.
    """
    steps = np.arange(len(removed))
    rank = np.empty_like(steps)
    rank[np.lexsort((removed, areas))] = steps
    cascade_start = np.maximum.accumulate(
        np.where(rank == np.maximum.accumulate(rank), steps, 0)
    )
    return areas[cascade_start], removed[cascade_start], steps - cascade_start


def flag_redundant_duplicates(points: np.ndarray, keep_last: int) -> np.ndarray:
    """Flag points followed by at least ``keep_last`` consecutive points with identical coordinates."""
    index = np.arange(points.shape[1])
    run_ends = np.append(
        np.flatnonzero((points[:2, 1:] != points[:2, :-1]).any(axis=0)), index[-1]
    )
    return run_ends[np.searchsorted(run_ends, index)] - index >= keep_last
