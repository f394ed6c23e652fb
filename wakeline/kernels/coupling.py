"""Minimum-cost order-preserving coupling of two polylines, each a 2 x n array of x and y.

Dynamic time warping sums the distances between coupled points; the discrete Frechet distance (Eiter and Mannila,
1994) takes their maximum. Both fill a dynamic programming table with one column per point of the first line and one
row per point of the second. Only the *band* of cells whose cost is within a known limit is computed, row by row. Any
lower bound on the *remaining* cost after a cell is subtracted from that cell's limit. Once the band grows wide, it
is computed along anti-diagonals instead, which is several times faster per cell.
"""

import math
from itertools import chain, repeat

import numpy as np

from wakeline.kernels.nearest import distances
from wakeline.kernels.sharing import SharingBound

DTW, FRECHET = "dtw", "frechet"

_LOOKAHEAD = 32
# Up to this band width, a scalar loop computes a row faster than vectorized operations.
_NARROW_BAND = 24
# Switch to anti-diagonals once they would span this many cells of the band.
_WIDE_BAND = 512
_DIAGONALS_PER_TRIM = 32
# Time to compute a cell in a row, relative to a cell in an anti-diagonal.
_ROW_CELL_WEIGHT = 5
# Initial corridor radius for estimates, and the relative cost reduction required to keep doubling it.
_FIRST_RADIUS, _WORTHWHILE_GAIN = 8, 1e-3
# Relative tolerance on limits, which are summed in a different order and so may round differently.
_TOLERANCE = 1e-6


class CellLimitExceeded(Exception):
    """Raised when computing a table exceeds its cell budget."""


def _scan_sum(entry: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Solve ``row[i] = steps[i] + min(entry[i], row[i - 1])``."""
    prefix_sums = steps.cumsum()
    entry[1:] -= prefix_sums[:-1]
    return prefix_sums + np.minimum.accumulate(entry)


def _scan_max(entry: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Solve ``row[i] = max(steps[i], min(entry[i], row[i - 1]))`` with a prefix scan that doubles its stride."""
    row, stride = np.maximum(entry, steps), 1
    while (
        (candidates := np.maximum(steps[stride:], row[:-stride])) < row[stride:]
    ).any():
        np.minimum(row[stride:], candidates, out=row[stride:])
        steps[stride:] = np.maximum(steps[stride:], steps[:-stride])
        stride *= 2
    return row


class _Band:
    """The ``costs`` of the current row, from column ``low`` to the last cell that is within its limit."""

    def __init__(
        self,
        columns: np.ndarray,
        costs: np.ndarray,
        measure: str,
        total_limit: float,
        remaining: np.ndarray | float,
        sharing: SharingBound | None,
    ):
        limits = np.full(len(costs), total_limit) - remaining
        self.columns = columns
        self.is_sum = measure == DTW
        self.limit = limits[-1]
        self.total_limit = total_limit
        self.sharing = sharing
        self.row = -1
        # Keep limits finite so that unreachable (infinite-cost) cells always exceed them.
        self.limits = np.minimum(limits, np.finfo(np.float64).max)
        self.x, self.y, self.limit_at = *columns.tolist(), self.limits.tolist()
        self._trim(0, np.where(costs <= limits, costs, np.inf), self.limits)

    def cell_limits(
        self, columns: np.ndarray | slice | int, rows: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum cost these cells can have if the optimal coupling passes through them."""
        if self.sharing is None:
            return self.limits[columns]
        remaining = self.sharing.costs[columns] - self.sharing.refunds[rows]
        return np.minimum(self.limits[columns], self.total_limit - remaining)

    def window(self, start: int, end: int) -> np.ndarray:
        """Return the costs for a column range, with infinity outside the band."""
        costs = np.full(end - start, np.inf)
        first = max(start, self.low)
        last = min(end, self.low + len(self.costs))
        if first < last:
            costs[first - start : last - start] = self.costs[
                first - self.low : last - self.low
            ]
        return costs

    def advance(
        self, point: list[float], left_cost: float, start: int, stop: int
    ) -> None:
        """Compute the row for ``point`` within a column range. Column 0 can also be entered at ``left_cost``."""
        self.row += 1
        if left_cost < math.inf:
            self._advance_by_arrays(point, left_cost, 0, stop)
        elif len(self.costs) > _NARROW_BAND:
            self._advance_by_arrays(point, left_cost, max(start, self.low), stop)
        elif len(self.costs):
            self._advance_by_cells(point, start, stop)

    def _advance_by_arrays(
        self, point: list[float], left_cost: float, start: int, stop: int
    ) -> None:
        scan = _scan_sum if self.is_sum else _scan_max
        end = (
            min(stop, self.low + len(self.costs) + _LOOKAHEAD)
            if self.limit < math.inf
            else stop
        )
        while True:
            prev_row = self.window(start - 1, end)
            prev_row[0] = min(prev_row[0], left_cost)
            # Clip distances far above the limit so that a single outlier cannot ruin the precision of the prefix sums.
            steps = np.minimum(
                distances(self.columns[:, start:end], point),
                2 * self.limit + _TOLERANCE,
            )
            row = scan(np.minimum(prev_row[:-1], prev_row[1:]), steps)
            limits = self.cell_limits(slice(start, end), self.row)
            if end == stop or row[-1] > limits[-1]:
                return self._trim(start, row, limits)
            end = min(stop, start + 4 * (end - start))

    def _advance_by_cells(self, point: list[float], start: int, stop: int) -> None:
        row = []
        low = self.low
        left = math.inf
        diagonal = math.inf
        end = self.low + len(self.costs)
        for column, above in zip(
            range(self.low, stop), chain(self.costs, repeat(math.inf))
        ):
            dx = self.x[column] - point[0]
            dy = self.y[column] - point[1]
            distance = math.sqrt(dx * dx + dy * dy)
            prev_cost = min(left, diagonal, above)
            left = prev_cost + distance if self.is_sum else max(prev_cost, distance)
            diagonal = above
            if left > self.limit_at[column] or column < start:
                if column >= end:
                    break
                left = math.inf
            if row or left < math.inf:
                row.append(left)
            else:
                low += 1
        while row and row[-1] == math.inf:
            row.pop()
        self.low, self.costs = low, row

    def _trim(self, start: int, row: np.ndarray, limits: np.ndarray) -> None:
        active = np.flatnonzero(row <= limits)
        first, end = (int(active[0]), int(active[-1]) + 1) if len(active) else (0, 0)
        self.low, self.costs = start + first, (
            row[first:end] if end - first > _NARROW_BAND else row[first:end].tolist()
        )


def fill_tile(
    columns: np.ndarray,
    rows: np.ndarray,
    top_costs: np.ndarray,
    left_costs: np.ndarray,
    measure: str,
    limit: float,
    corridor: np.ndarray | None = None,
    max_cells: float = math.inf,
    remaining: np.ndarray | float = 0.0,
    sharing: SharingBound | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill one rectangular tile of the table and return its last row and last column.

    ``top_costs`` and ``left_costs`` are the row and column immediately before the tile. Both, like the returned
    arrays, start with an extra corner cell. ``corridor`` optionally restricts each row to a column range.
    ``remaining`` is a per-column lower bound on the cost a coupling adds after that column. ``sharing`` provides a
    second lower bound that also depends on the row.
    """
    width, height = columns.shape[1], rows.shape[1]
    band = _Band(
        columns, top_costs[1:], measure, limit * (1 + _TOLERANCE), remaining, sharing
    )
    entry_costs = np.minimum(left_costs[:-1], left_costs[1:])
    entry_costs[0] = min(entry_costs[0], top_costs[0])
    column_ranges = repeat((0, width)) if corridor is None else corridor.T.tolist()
    last_column = [top_costs[-1]]
    wide_threshold = (
        math.inf if corridor is not None else _WIDE_BAND * (1 + width / height)
    )
    for row_index, (point, entry, (start, stop)) in enumerate(
        zip(rows.T.tolist(), entry_costs.tolist(), column_ranges)
    ):
        if len(band.costs) >= wide_threshold and height - row_index >= _WIDE_BAND:
            top_edge = np.append(
                (
                    left_costs[row_index]
                    if row_index
                    else min(left_costs[0], top_costs[0])
                ),
                band.window(0, width),
            )
            bottom_edge, right_edge = _fill_diagonally(
                band, rows[:, row_index:], top_edge, left_costs[row_index:], max_cells
            )
            return np.append(left_costs[-1], bottom_edge), np.append(
                last_column, right_edge
            )
        max_cells -= len(band.costs) * _ROW_CELL_WEIGHT
        if max_cells < 0:
            raise CellLimitExceeded
        band.advance(point, entry, start, stop)
        last_column.append(
            band.costs[-1]
            if band.low < width == band.low + len(band.costs)
            else math.inf
        )
    return np.append(left_costs[-1], band.window(0, width)), np.array(last_column)


def _fill_diagonally(
    band: _Band,
    rows: np.ndarray,
    top_costs: np.ndarray,
    left_costs: np.ndarray,
    max_cells: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill by anti-diagonals, whose cells are independent, and return the last row and column without corners."""
    width = len(band.limits)
    height = rows.shape[1]
    combine = np.add if band.is_sum else np.maximum
    reversed_columns, rows, first_row = (
        *map(np.ascontiguousarray, (band.columns[:, ::-1], rows)),
        band.row + 1,
    )
    top_extent, left_extent = (
        np.flatnonzero(side < np.inf).max(initial=0) + 1
        for side in (top_costs, left_costs)
    )
    # Rolling buffers for the last three anti-diagonals, indexed by row. Row 0 is ``top_costs``; column 0 is ``left_costs``.
    prev2, prev, current = buffers = np.full((3, height + 1), np.inf)
    prev2[0], prev[0], prev[1] = top_costs[0], top_costs[1], left_costs[1]
    last_row = np.full(width, np.inf)
    last_column = np.full(height, np.inf)
    delta_buffer = np.empty((2, height))
    # Rows up to ``top`` and columns up to ``left`` are permanently pruned from the band.
    top, left = 0, 0
    for diagonal in range(2, width + height + 1):
        top = max(top, diagonal - width - 1)
        end = min(height, diagonal - 1 - left)
        if top >= end:
            break
        shift = width - diagonal + 1
        cells = current[top + 1 : end + 1]
        deltas = delta_buffer[:, : end - top]
        np.square(
            np.subtract(
                reversed_columns[:, shift + top : shift + end],
                rows[:, top:end],
                out=deltas,
            ),
            out=deltas,
        )
        np.minimum(
            np.minimum(prev[top:end], prev[top + 1 : end + 1], out=cells),
            prev2[top:end],
            out=cells,
        )
        combine(
            cells, np.sqrt(np.add(*deltas, out=deltas[0]), out=deltas[0]), out=cells
        )
        if diagonal <= width:
            current[0] = top_costs[diagonal]
        elif top == diagonal - width - 1:
            last_column[top] = cells[0]
        if diagonal <= height:
            current[diagonal] = left_costs[diagonal]
        elif end == height:
            last_row[diagonal - height - 1] = cells[-1]
        if (max_cells := max_cells - len(cells)) < 0:
            raise CellLimitExceeded
        if diagonal % _DIAGONALS_PER_TRIM == 0:
            row_indexes = np.arange(top, end)
            limits = band.cell_limits(
                diagonal - 2 - row_indexes, first_row + row_indexes
            )
            is_active = np.minimum(cells, prev[top + 1 : end + 1]) <= limits
            is_active[0] |= diagonal <= top_extent
            is_active[-1] |= diagonal <= left_extent
            if not len(active := top + np.flatnonzero(is_active)):
                break
            if active[0] > top:
                buffers[:, top : active[0] + 1] = np.inf
            buffers[:, active[-1] + 2 : end + 1] = np.inf
            top = int(active[0])
            left = diagonal - int(active[-1]) - 2
        prev2, prev, current = prev, current, prev2
    last_row[last_row > band.cell_limits(slice(None), -1)] = np.inf
    last_column[last_column > band.cell_limits(-1, first_row + np.arange(height))] = (
        np.inf
    )
    return last_row, last_column


def boundary_costs(size: int, corner: float = np.inf) -> np.ndarray:
    """Return the costs for a table boundary that a coupling can enter only at the corner."""
    return np.concatenate(([corner], np.full(size, np.inf)))


def _drop_consecutive_duplicates(line: np.ndarray) -> np.ndarray:
    return line[:, np.append(True, (line[:, 1:] != line[:, :-1]).any(axis=0))]


def coupling_cost(
    first: np.ndarray,
    second: np.ndarray,
    measure: str,
    limit: float = np.inf,
    max_cells: float = math.inf,
    remaining: np.ndarray | float = 0.0,
    sharing: SharingBound | None = None,
) -> float:
    """Return the minimum coupling cost of two lines, or infinity if it exceeds ``limit``.

    The lower bounds ``remaining`` and ``sharing`` are only valid for DTW.
    """
    if measure == FRECHET:
        first = _drop_consecutive_duplicates(first)
        second = _drop_consecutive_duplicates(second)
    top_costs = boundary_costs(first.shape[1], 0.0)
    left_costs = boundary_costs(second.shape[1], 0.0)
    return float(
        fill_tile(
            first,
            second,
            top_costs,
            left_costs,
            measure,
            limit,
            None,
            max_cells,
            remaining,
            sharing,
        )[0][-1]
    )


def corridor_cost(
    points: np.ndarray,
    kept: np.ndarray,
    kept_at: np.ndarray,
    measure: str,
    radius: int,
    is_last_optional: bool = False,
    limit: float = np.inf,
) -> float:
    """Return the minimum cost when each point is coupled within ``radius`` retained points of its own position.

    ``kept_at`` holds the ascending indexes of the retained points within ``points``.
    """
    size = points.shape[1]
    padded = np.concatenate(
        (np.zeros(radius, dtype=np.int64), kept_at, np.full(radius, size - 1))
    )
    corridor = np.stack((padded[: len(kept_at)], padded[2 * radius :] + 1))
    _, last_column = fill_tile(
        points,
        kept,
        boundary_costs(size, 0.0),
        boundary_costs(len(kept_at), 0.0),
        measure,
        limit,
        corridor,
    )
    return float(last_column[-2:].min() if is_last_optional else last_column[-1])


def widening_cost(
    points: np.ndarray,
    kept: np.ndarray,
    kept_at: np.ndarray,
    measure: str,
    is_last_optional: bool = False,
) -> float:
    """Compute :func:`corridor_cost`, doubling the radius until the cost stops improving significantly."""
    radius, cost = _FIRST_RADIUS, np.inf
    # The Frechet cost is a maximum and plateaus along a row, so it needs a limit to keep the band narrow.
    limit = (
        corridor_cost(points, kept, kept_at, measure, 1, is_last_optional)
        if measure == FRECHET
        else np.inf
    )
    while True:
        prev_cost = cost
        cost = corridor_cost(
            points, kept, kept_at, measure, radius, is_last_optional, min(cost, limit)
        )
        if radius >= len(kept_at) or cost >= prev_cost * (1 - _WORTHWHILE_GAIN):
            return cost
        radius *= 2
