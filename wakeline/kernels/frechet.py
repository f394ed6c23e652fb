"""Exact discrete Frechet distance between two polylines, by binary search between a lower and an upper bound.

At a given distance threshold (*level*), a cell of the coupling table is *free* if its two points are within that
distance. The Frechet distance is the minimum level at which a path of free cells connects the first cell to the last.

Most cells in a moored vessel's table are free, so a feasibility test must avoid visiting every reachable cell. It
searches only for the *leftmost* path: crossing paths share a cell, so if any path exists, one lies left of all others.
The table is split into strips of rows, and the test tracks a lower bound on the path's column at each strip boundary.
Each strip moves its entry and exit columns right until it can connect them, which may invalidate adjacent strips.
Either all strips converge or a column moves past the end of the table. Only cells near the path are computed, one row
at a time as an integer bitmask. Lowering the level can only move the path right, so each test resumes from the last
path found.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wakeline.kernels.coupling import CellLimitExceeded
from wakeline.kernels.nearest import distances

STRIP_ROWS = 64

_MARGIN = 48
_CELLS_PER_BATCH = 1 << 15


def _propagate_reachability(entries: int, rows: Iterable[int]) -> list[int]:
    """Return a bitmask of reachable cells per row. One addition carries every entry along its run of free cells."""
    reached = []
    for free in rows:
        entries &= free
        reached.append(cells := ((free + entries) ^ free) & free | entries)
        if not (entries := cells | cells << 1):
            break
    return reached


def _to_bitmasks(free: np.ndarray, order: str) -> list[int]:
    """Pack each row into an integer, with its first cell as the lowest bit (``little``) or the highest (``big``)."""
    packed = np.packbits(free, axis=1, bitorder=order)
    return [
        int.from_bytes(row, order)
        for row in packed.view(f"V{packed.shape[1]}").ravel().tolist()
    ]


@dataclass
class FreeSpace:
    """The free-space table of two lines. A *path* lists its first column in each row, followed by the column count."""

    columns: np.ndarray
    rows: np.ndarray
    cells_left: float = math.inf

    def distances_along(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and row index of each cell on a path."""
        lengths = np.maximum(np.diff(path), 1)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        columns = np.arange(len(rows)) + np.repeat(
            path[:-1] + lengths - lengths.cumsum(), lengths
        )
        return (
            distances(self.columns.take(columns, axis=1), self.rows.take(rows, axis=1)),
            rows,
        )

    def leftmost_way(
        self, level: float, prev_path: np.ndarray | None = None
    ) -> np.ndarray | None:
        """Return the leftmost path at ``level``, or None. ``prev_path`` is the leftmost path at a higher level."""
        n_columns = self.columns.shape[1]
        n_rows = self.rows.shape[1]
        if prev_path is None:
            path = np.append(np.zeros(n_rows, np.int64), n_columns)
            dirty_rows = np.arange(n_rows)
        else:
            pair_distances, rows = self.distances_along(prev_path)
            path = prev_path.copy()
            dirty_rows = rows[pair_distances > level]
        dirty_strips = set((np.unique(dirty_rows // STRIP_ROWS) * STRIP_ROWS).tolist())
        step = STRIP_ROWS
        while dirty_strips:
            # Sweeps alternate direction, and each propagates changes as far as they go in that direction.
            for top in sorted(dirty_strips, reverse=step < 0):
                while top in dirty_strips:
                    end = min(top + STRIP_ROWS, n_rows)
                    subpath = self._cross(
                        self.rows[:, top:end],
                        int(path[top]),
                        int(max(path[top], path[end])),
                        level,
                    )
                    if subpath is None or (top == 0 and subpath[0] > 0):
                        return None
                    dirty_strips.remove(top)
                    if subpath[0] > path[top]:
                        dirty_strips.add(top - STRIP_ROWS)
                    if subpath[-1] > path[end]:
                        dirty_strips.add(end)
                    path[top : end + 1], top = subpath, top + step
            step = -step
        return path

    def _cross(
        self, rows: np.ndarray, min_entry: int, min_exit: int, level: float
    ) -> list[int] | None:
        """Return the leftmost path through a strip, ending with its exit column, given lower bounds on entry and exit."""
        n_columns = self.columns.shape[1]
        expected_width = rows.shape[1] * n_columns // self.rows.shape[1]
        lookbehind = 2 * expected_width + _MARGIN
        lookahead = max(0, expected_width - (min_exit - min_entry)) + _MARGIN
        while min_entry < n_columns:
            left, right = max(min_entry, min_exit - lookbehind), min(
                n_columns, min_exit + lookahead
            )
            free = self._free(self.columns[:, left:right], rows, level)
            n_bits = -(-(right - left) // 8) * 8
            reaches_exit = _propagate_reachability(
                (2 << (left + n_bits - min_exit)) - 1,
                reversed(_to_bitmasks(free, "big")),
            )
            if left > min_entry and max(reaches_exit).bit_length() == n_bits:
                lookbehind *= 4
            elif reaches_exit[-1]:
                reached = _propagate_reachability(
                    1 << (n_bits - reaches_exit[-1].bit_length()),
                    _to_bitmasks(free, "little"),
                )
                return [
                    left + column
                    for column in _backtrack_path(reached, min_exit - left)
                ]
            elif right < n_columns:
                lookahead *= 4
            else:
                break
        return None

    def _free(self, columns: np.ndarray, rows: np.ndarray, level: float) -> np.ndarray:
        self.cells_left -= columns.shape[1] * rows.shape[1]
        if self.cells_left < 0:
            raise CellLimitExceeded
        free = np.empty((rows.shape[1], columns.shape[1]), bool)
        batch_rows = 1 + _CELLS_PER_BATCH // columns.shape[1]
        for top in range(0, len(free), batch_rows):
            np.less_equal(
                distances(columns[:, None], rows[:, top : top + batch_rows, None]),
                level,
                free[top : top + batch_rows],
            )
        return free


def _backtrack_path(reached: list[int], min_exit: int) -> list[int]:
    """Backtrack the leftmost path through a strip's reachable cells from an exit at or after column ``min_exit``."""
    exits = (reached[-1] | reached[-1] << 1) >> min_exit
    path = [column := min_exit + (exits & -exits).bit_length() - 1]
    for cells in reversed(reached):
        path.append(column := (~cells & ((1 << column) - 1)).bit_length())
    return path[::-1]


def frechet_distance(
    first: np.ndarray,
    second: np.ndarray,
    pair_distances: np.ndarray,
    low: float = 0.0,
    max_cells: float = math.inf,
) -> float:
    """Return the Frechet distance of two lines, given the ``pair_distances`` of any coupling and a lower bound ``low``.

    The first test checks whether that coupling is already optimal. Each later test halves the search interval.
    """
    table = FreeSpace(
        np.ascontiguousarray(first), np.ascontiguousarray(second), max_cells
    )
    path = None
    while (high := float(pair_distances.max())) > low:
        pivot = (
            high
            if path is None
            else float(
                pair_distances[pair_distances > (low + high) / 2].min(initial=high)
            )
        )
        if (new_path := table.leftmost_way(math.nextafter(pivot, 0), path)) is None:
            low = pivot
        else:
            path = new_path
            pair_distances = table.distances_along(new_path)[0]
    return low
