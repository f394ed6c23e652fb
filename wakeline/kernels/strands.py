"""Assign a sequence of position fixes that share one vessel ID to strands (separate, physically plausible tracks)."""

import math
from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

# Longitude, latitude and epoch seconds.
Fix = Sequence[float]

# Vectorised and scalar code may round an angle differently, so steps this close to the limit are checked individually.
_ROUNDING_TOLERANCE = 1e-9


def _central_angle(a: Fix, b: Fix) -> float:
    sin_lat = math.sin(math.radians(b[1] - a[1]) / 2)
    sin_lon = math.sin(math.radians(b[0] - a[0]) / 2)
    half_chord = math.sqrt(
        sin_lat * sin_lat
        + math.cos(math.radians(a[1]))
        * math.cos(math.radians(b[1]))
        * sin_lon
        * sin_lon
    )
    return 2 * math.asin(min(half_chord, 1.0))


def _find_candidate_breaks(
    fixes: np.ndarray, max_gap: int, max_speed: float, min_interval: int
) -> list[int]:
    """Return the indexes of fixes that may be unreachable from the previous fix, followed by the number of fixes."""
    (sin_lon, sin_lat), seconds = np.sin(np.radians(np.diff(fixes[:2])) / 2), np.diff(
        fixes[2]
    )
    cos_lat = np.cos(np.radians(fixes[1]))
    angles = 2 * np.arcsin(
        np.minimum(
            np.sqrt(sin_lat * sin_lat + cos_lat[:-1] * cos_lat[1:] * sin_lon * sin_lon),
            1,
        )
    )
    is_reachable = (seconds <= max_gap) & (
        angles * (1 + _ROUNDING_TOLERANCE)
        <= max_speed * np.maximum(seconds, min_interval)
    )
    return [*(np.flatnonzero(~is_reachable) + 1).tolist(), fixes.shape[1]]


def assign_strands(
    tails: Sequence[Fix],
    fixes: np.ndarray,
    max_gap: int,
    max_speed: float,
    min_interval: int,
) -> np.ndarray:
    """Return the strand ID of each fix in a 3 x n array.

    A fix joins the nearest strand that can reach it, with ties going to the lowest ID, or else starts a new strand.
    Existing strands end in ``tails`` and are numbered from 0; new ones get the following IDs. Speeds are in radians per
    second. While only one strand is open, all fixes up to the next candidate break are assigned to it in bulk.
    """
    open_tails = dict(enumerate(tails))
    n_strands = len(tails)
    strand_ids = np.empty(fixes.shape[1], np.int64)
    breaks = _find_candidate_breaks(fixes, max_gap, max_speed, min_interval)
    index = 0
    while index < len(strand_ids):
        fix = fixes[:, index].tolist()
        min_angle = math.inf
        best_strand = n_strands
        for strand, tail in list(open_tails.items()):
            if (seconds := fix[2] - tail[2]) > max_gap:
                del open_tails[strand]
            elif (
                min_angle
                > (angle := _central_angle(tail, fix))
                <= max_speed * max(seconds, min_interval)
            ):
                min_angle, best_strand = angle, strand
        end = (
            breaks[bisect_right(breaks, index)]
            if open_tails.keys() <= {best_strand}
            else index + 1
        )
        open_tails[best_strand], n_strands = fixes[:, end - 1].tolist(), max(
            n_strands, best_strand + 1
        )
        strand_ids[index:end], index = best_strand, end
    return strand_ids


def strand_row_numbers(strand_ids: np.ndarray) -> np.ndarray:
    """Return each fix's 1-based row number within its strand."""
    order = np.argsort(strand_ids, kind="stable")
    row_numbers = np.empty_like(strand_ids)
    row_numbers[order] = np.arange(1, len(order) + 1) - np.searchsorted(
        strand_ids[order], strand_ids[order]
    )
    return row_numbers
