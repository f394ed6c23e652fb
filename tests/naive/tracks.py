"""Reference track algorithms, implemented directly from their definitions on lists of rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise


def is_fix(row: dict) -> bool:
    has_key = row["mmsi"] is not None and row["base_date_time"] is not None
    return has_key and all(
        row[axis] is not None and math.isfinite(row[axis]) for axis in ("lon", "lat")
    )


def is_valid_fix(row: dict) -> bool:
    return is_fix(row) and abs(row["lon"]) <= 180 and abs(row["lat"]) <= 90


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def build_tracks(rows: Iterable[dict], *keys: str) -> list[list[dict]]:
    """Group rows by ``keys`` into tracks sorted by timestamp, then ``report_id`` if present, then input order."""
    return list(
        group_rows(
            sorted(
                rows, key=lambda row: (row["base_date_time"], row.get("report_id") or 0)
            ),
            *keys
        ).values()
    )


def distance(a: dict, b: dict) -> float:
    return math.sqrt((a["lon"] - b["lon"]) ** 2 + (a["lat"] - b["lat"]) ** 2)


def great_circle_km(a: dict, b: dict) -> float:
    """Return the great-circle distance, using a formula that is accurate from millimetres to antipodal points."""
    half_dlon, half_dlat = (
        math.radians(b[axis] - a[axis]) / 2 for axis in ("lon", "lat")
    )
    mean_lat = math.radians(a["lat"] + b["lat"]) / 2
    sine = math.hypot(
        math.sin(half_dlat) * math.cos(half_dlon),
        math.cos(mean_lat) * math.sin(half_dlon),
    )
    cosine = math.hypot(
        math.cos(half_dlat) * math.cos(half_dlon),
        math.sin(mean_lat) * math.sin(half_dlon),
    )
    return 2 * 6371 * math.atan2(sine, cosine)


def length(track: list[dict]) -> float:
    return sum(distance(a, b) for a, b in pairwise(track))


def area(a: dict, b: dict, c: dict) -> float:
    return (
        abs(
            (b["lon"] - a["lon"]) * (c["lat"] - a["lat"])
            - (c["lon"] - a["lon"]) * (b["lat"] - a["lat"])
        )
        / 2
    )


def off_line(start: dict, fix: dict, end: dict) -> float:
    if distance(start, end) == 0:
        return distance(start, fix)
    dlon = end["lon"] - start["lon"]
    dlat = end["lat"] - start["lat"]
    return abs(
        dlon * (start["lat"] - fix["lat"]) - dlat * (start["lon"] - fix["lon"])
    ) / distance(start, end)


def off_schedule(start: dict, fix: dict, end: dict) -> float:
    elapsed, duration = (
        (row["base_date_time"] - start["base_date_time"]).total_seconds()
        for row in (fix, end)
    )
    fraction = elapsed / duration if duration else 0
    return distance(
        fix,
        {
            axis: start[axis] + (end[axis] - start[axis]) * fraction
            for axis in ("lon", "lat")
        },
    )


def neighbour_errors(track: list[dict]) -> list[float | None]:
    errors = [
        off_schedule(a, b, c) if a["base_date_time"] != c["base_date_time"] else None
        for a, b, c in zip(track, track[1:], track[2:])
    ]
    return [None, *errors, None][: len(track)]


def by_area(track: list[dict], threshold: float, budget: int = 2) -> list[dict]:
    remaining = list(track)
    areas = list(map(area, remaining, remaining[1:], remaining[2:]))
    while len(remaining) > budget and min(areas) <= threshold:
        min_index = areas.index(min(areas))
        del remaining[min_index + 1]
        neighbours = remaining[max(min_index - 1, 0) : min_index + 3]
        areas[max(min_index - 1, 0) : min_index + 2] = map(
            area, neighbours, neighbours[1:], neighbours[2:]
        )
    return remaining


def by_splitting(
    track: list[dict], threshold: float, error: Callable = off_line
) -> list[dict]:
    errors = [error(track[0], fix, track[-1]) for fix in track[1:-1]]
    if not errors:
        return track
    if max(errors) <= threshold:
        return [track[0], track[-1]]
    split_index = 1 + errors.index(max(errors))
    return (
        by_splitting(track[: split_index + 1], threshold, error)
        + by_splitting(track[split_index:], threshold, error)[1:]
    )


def by_neighbours(track: list[dict], threshold: float) -> list[dict]:
    return [
        fix
        for fix, error in zip(track, neighbour_errors(track))
        if error is None or error >= threshold
    ]


SIMPLIFIERS = {
    "vw": by_area,
    "rdp": by_splitting,
    "tdtr": by_neighbours,
    "bounded": lambda track, threshold: by_splitting(track, threshold, off_schedule),
}


def _coupling_cost(first: list[dict], second: list[dict], combine: Callable) -> float:
    costs = [0.0] + [math.inf] * len(second)
    for a in first:
        prev_costs, costs = costs, [math.inf]
        for j, b in enumerate(second):
            costs.append(
                combine(
                    (distance(a, b), min(prev_costs[j], prev_costs[j + 1], costs[j]))
                )
            )
    return costs[-1]


def dtw(first: list[dict], second: list[dict]) -> float:
    return _coupling_cost(first, second, sum)


def frechet(first: list[dict], second: list[dict]) -> float:
    return _coupling_cost(first, second, max)


def quality_metrics(track: list[dict], simplified: list[dict]) -> dict:
    return {
        **track[0],
        "point_origin": len(track),
        "length_origin": length(track),
        "sr": 1 - len(simplified) / len(track),
        "llr": 1 - length(simplified) / length(track) if length(track) else 0.0,
        "dtw": dtw(track, simplified),
        "frechet": frechet(track, simplified),
        "ased": sum(filter(None, neighbour_errors(track))) / len(track),
        "ship_type": track[0]["vessel_type"] or "",
    }


def reconstruction_metrics(track: list[dict], simplified: list[dict]) -> dict:
    index_by_id = {id(fix): index for index, fix in enumerate(track)}
    errors = [
        off_schedule(start, fix, end)
        for start, end in pairwise(simplified)
        for fix in track[index_by_id[id(start)] + 1 : index_by_id[id(end)]]
    ]
    counts = {"n_points": len(track), "n_dropped": len(errors)}
    return (
        track[0]
        | counts
        | {
            "mean_error": sum(errors) / len(track),
            "max_error": max(errors, default=0.0),
        }
    )


def find_gaps(rows: Iterable[dict]) -> list[dict]:
    gaps = [
        {
            "mmsi": a["mmsi"],
            "silent_from": a["base_date_time"],
            "silent_to": b["base_date_time"],
            "duration_s": (b["base_date_time"] - a["base_date_time"]).total_seconds(),
            "distance_km": great_circle_km(a, b),
        }
        for track in build_tracks(filter(is_valid_fix, rows), "mmsi")
        for a, b in pairwise(track)
    ]
    return [gap for gap in gaps if gap["duration_s"] > 3600]
