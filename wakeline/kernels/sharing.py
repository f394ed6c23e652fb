"""A lower bound on the DTW cost that stays effective at a berth, where every point is very close to a kept point.

A track has more points than its simplification, so every coupling has *runs* of consecutive points that share one kept
point. Wherever that point lies, a run costs at least the sum of distances to its own geometric median. Long runs are
expensive, but there cannot be more runs than kept points. Lagrangian relaxation replaces that constraint with a cost:
the track is segmented into runs at minimum cost with a ``penalty`` per split, and one penalty is refunded per kept
point. Any penalty gives a valid bound.
"""

from collections import deque
from operator import add
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The penalty that prunes best, as a multiple of a good coupling's cost per dropped point.
PENALTY_FACTOR = 0.8

# Longer runs, and runs that cross a chunk boundary, are split without a penalty.
_MAX_RUN_LENGTH = 10
_PIECE_POINTS = 2048
_WEISZFELD_ITERATIONS = 4
# Refunds cancel most of the penalties, so the sums are reduced by a margin that exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-9


class SharingBound(NamedTuple):
    """A lower bound on the remaining cost after a coupling table cell: column ``costs`` minus row ``refunds``."""

    costs: np.ndarray
    refunds: np.ndarray


def refunds(penalty: float, n_remaining: int, n_rows: int) -> np.ndarray:
    """Return, for the first ``n_rows`` of ``n_remaining`` kept points, the total penalty of all later kept points."""
    return penalty * (n_remaining - 1 - np.arange(n_rows))


def run_cost_lower_bounds(points: np.ndarray, length: int) -> np.ndarray:
    """Return, for each run of ``length`` points, a lower bound on the sum of their distances to any single location.

    Weiszfeld iterations approach the geometric median, and after each one the weighted offsets sum to zero. Scaled to
    norm at most 1, they are a feasible dual solution: the sum of their dot products with the offsets is the same from
    every location, and never exceeds the sum of distances.
    """
    runs = sliding_window_view(points, points.shape[1] - length + 1, axis=1)
    offsets = runs - runs[:, :1]
    weights = np.ones(runs.shape[1:])
    with np.errstate(all="ignore"):
        for _ in range(_WEISZFELD_ITERATIONS + 1):
            offsets -= (offsets * weights).sum(axis=1, keepdims=True) / weights.sum(
                axis=0
            )
            norms = np.sqrt(offsets[0] ** 2 + offsets[1] ** 2)
            weighted_norms, weights = norms * weights, 1 / np.maximum(
                norms, norms.max(axis=0) / 1000
            )
        return np.nan_to_num(
            (weighted_norms * norms).sum(axis=0) / weighted_norms.max(axis=0),
            nan=0.0,
            posinf=0.0,
        )


def _chunk_costs(points: np.ndarray, penalty: float) -> np.ndarray:
    size = points.shape[1]
    run_costs = np.full((size, _MAX_RUN_LENGTH), np.inf)
    for length in range(1, min(size, _MAX_RUN_LENGTH) + 1):
        run_costs[: size - length + 1, length - 1] = run_cost_lower_bounds(
            points, length
        )
        run_costs[: size - length, length - 1] += (
            penalty if length < _MAX_RUN_LENGTH else 0.0
        )
    suffix_costs = deque([0.0])
    for costs_by_length in run_costs[::-1].tolist():
        suffix_costs.appendleft(min(map(add, costs_by_length, suffix_costs)))
    return np.array(suffix_costs)[:-1]


def sharing_costs(points: np.ndarray, penalty: float) -> np.ndarray:
    """Return the minimum segmentation cost of each suffix of the track, followed by 0. The result is non-increasing."""
    costs = np.zeros(points.shape[1] + 1)
    for start in reversed(range(0, points.shape[1], _PIECE_POINTS)):
        end = min(start + _PIECE_POINTS, points.shape[1])
        costs[start:end] = _chunk_costs(points[:, start:end], penalty) + costs[end]
    return np.minimum.accumulate(costs) * (1 - _ROUNDING_TOLERANCE)
