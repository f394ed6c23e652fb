"""Exact coupling cost between a track and its kept points, using upper and lower bounds to prune the coupling table.

Dividing each run of dropped points between the two adjacent kept points gives a valid coupling, and so an upper bound.
Matching every point to its nearest kept point gives a lower bound. The Frechet distance is searched for between the
two. For dynamic time warping, a cell is pruned once its cost plus the minimum cost of all later points exceeds the
upper bound. Where the nearest-neighbour bound is loose, such as at a berth, the bound from
:mod:`wakeline.kernels.sharing` is also applied.
"""

import math

import numpy as np

from wakeline.kernels.coupling import DTW, FRECHET, CellLimitExceeded, coupling_cost
from wakeline.kernels.frechet import frechet_distance
from wakeline.kernels.nearest import SpatialIndex, distances
from wakeline.kernels.sharing import (
    PENALTY_FACTOR,
    SharingBound,
    refunds,
    sharing_costs,
)

# Up to this many cells, filling the band is faster than building a spatial index.
_SMALL_TABLE_CELLS = 1 << 14
# The Frechet search visits few cells, so it is worth giving one task a larger budget before falling back to tiling.
_SEARCH_BUDGET_FACTOR = 16
# Minimum number of kept points at which the sharing bound saves more time than it takes to compute.
_MANY_KEPT = 30_000


def neighbour_coupling(points: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Return the pair distances of a coupling that divides each run of dropped points between its kept neighbours."""
    kept_indexes = np.flatnonzero(keep)
    gap_ids = np.cumsum(keep) - 1
    prev_kept = kept_indexes[gap_ids]
    next_kept = kept_indexes[np.minimum(gap_ids + 1, len(kept_indexes) - 1)]
    prev_dist, next_dist = (
        distances(points, points.take(side, axis=1)) for side in (prev_kept, next_kept)
    )
    n_closer_to_prev = np.add.reduceat(
        prev_dist <= next_dist, kept_indexes, dtype=np.int64
    )
    return np.where(
        np.arange(len(keep)) - prev_kept < n_closer_to_prev[gap_ids],
        prev_dist,
        next_dist,
    )


def exclusive_suffix_sums(min_costs: np.ndarray) -> np.ndarray:
    """Return, for each point, the sum of ``min_costs`` over all later points."""
    return np.append(min_costs[:0:-1].cumsum()[::-1], 0.0)


def build_sharing_bound(
    points: np.ndarray, n_kept: int, upper_bound: float
) -> SharingBound:
    """Build the sharing bound for a whole track with at least one dropped point, given a known coupling's cost."""
    penalty = PENALTY_FACTOR * upper_bound / (points.shape[1] - n_kept)
    return SharingBound(
        sharing_costs(points, penalty)[1:], refunds(penalty, n_kept, n_kept)
    )


def simplification_cost(
    points: np.ndarray, keep: np.ndarray, measure: str, max_cells: float = np.inf
) -> float | None:
    """Return the minimum cost of coupling a track with its kept points, which must include both endpoints.

    Returns None if the cell budget set by ``max_cells`` is exceeded.
    """
    pair_dists = neighbour_coupling(points, keep)
    kept = points[:, keep]
    limit = float(pair_dists.sum() if measure == DTW else pair_dists.max())
    if limit == 0 or (
        measure == FRECHET
        and distances(kept, points[:, pair_dists.argmax()]).min() == limit
    ):
        return limit
    try:
        if len(keep) * kept.shape[1] <= _SMALL_TABLE_CELLS or limit == math.inf:
            return coupling_cost(points, kept, measure, limit, max_cells)
        index = SpatialIndex(kept)
        if measure == FRECHET:
            return frechet_distance(
                points,
                kept,
                pair_dists,
                index.farthest(points, pair_dists),
                _SEARCH_BUDGET_FACTOR * max_cells,
            )
        nearest_dists = index.nearest(points, pair_dists)
        if np.array_equal(nearest_dists, pair_dists):
            return limit
        use_sharing_bound = (
            kept.shape[1] >= _MANY_KEPT and nearest_dists.sum() < limit / 2
        )
        sharing_bound = (
            build_sharing_bound(points, kept.shape[1], limit)
            if use_sharing_bound
            else None
        )
        return coupling_cost(
            points,
            kept,
            measure,
            limit,
            max_cells,
            exclusive_suffix_sums(nearest_dists),
            sharing_bound,
        )
    except CellLimitExceeded:
        return None
