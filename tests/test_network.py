"""Compare speed audits and routes to ports with pure-Python reference implementations."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import groupby, pairwise
from statistics import median_low

import pytest

from tests.naive import tracks as naive
from tests.support import (
    assert_same_rows,
    make_positions_df,
    make_reports,
    stored_rows,
    make_table_df,
    make_track,
    collect_tuples,
    make_random_track,
)
from wakeline.jobs.routes import route_to_ports
from wakeline.operators.boxes import BOUNDS
from wakeline.operators.speed_limits import audit_speeds
from wakeline.plans.movement import quickest_routes_to_ports


def seconds(start, end):
    return int((end["base_date_time"] - start["base_date_time"]).total_seconds())


def reference_track_lines(rows):
    for track in naive.build_tracks(filter(naive.is_valid_fix, rows), "mmsi"):
        deduped = [
            next(duplicates)
            for _, duplicates in groupby(track, lambda fix: fix["base_date_time"])
        ]
        lines = [deduped[:1]]
        for start, end in pairwise(deduped):
            knots = (
                naive.great_circle_km(start, end)
                / 1.852
                * 3600
                / max(seconds(start, end), 10)
            )
            if (
                seconds(start, end) > 1800
                or abs(end["lon"] - start["lon"]) > 180
                or knots > 60
            ):
                lines.append([])
            lines[-1].append(end)
        yield from lines


def is_valid(box):
    west, south, east, north = (
        math.nan if box[bound] is None else box[bound] for bound in BOUNDS
    )
    return -180 <= west <= east <= 180 and -90 <= south <= north <= 90


def fraction_inside_box(start, end, box):
    """Return the fraction of the segment that lies inside the box.

    Splits the segment wherever it crosses a box edge or its extension, then sums the intervals whose midpoints
    are inside the box.
    """
    axes = [
        tuple(
            map(
                Fraction,
                (start[axis], end[axis], box[f"min_{axis}"], box[f"max_{axis}"]),
            )
        )
        for axis in ("lon", "lat")
    ]
    crossings = {
        (edge - a) / (b - a) for a, b, *edges in axes if a != b for edge in edges
    }
    intervals = pairwise(
        sorted({0, 1, *(fraction for fraction in crossings if 0 < fraction < 1)})
    )
    return float(
        sum(
            t - s
            for s, t in intervals
            if all(lo <= a + (b - a) * (s + t) / 2 <= hi for a, b, lo, hi in axes)
        )
    )


def reference_audit(rows, boxes, limit_knots):
    totals = defaultdict(
        lambda: dict.fromkeys(
            ["seconds_inside", "distance_km", "fast_km", "unknown_km"], 0.0
        )
    )
    for start, end in (
        segment for line in reference_track_lines(rows) for segment in pairwise(line)
    ):
        has_speed = start["sog"] is not None and 0 <= start["sog"] <= 102.2
        for box in filter(is_valid, boxes):
            if (fraction := fraction_inside_box(start, end, box)) >= 1e-6:
                row, distance_km = totals[
                    box["box_id"], start["mmsi"]
                ], fraction * naive.great_circle_km(start, end)
                row["seconds_inside"] += fraction * seconds(start, end)
                row["distance_km"] += distance_km
                row["fast_km"] += distance_km * (
                    has_speed and start["sog"] > limit_knots
                )
                row["unknown_km"] += distance_km * (not has_speed)
    return [
        row | {"box_id": box_id, "mmsi": mmsi} for (box_id, mmsi), row in totals.items()
    ]


def cell_of(place, prefix=""):
    return math.floor(place[f"{prefix}lon"] * 100), math.floor(
        place[f"{prefix}lat"] * 100
    )


def reference_links(rows):
    durations_by_link = defaultdict(list)
    for line in reference_track_lines(rows):
        for start, end in pairwise(next(run) for _, run in groupby(line, cell_of)):
            durations_by_link[cell_of(start), cell_of(end)].append(seconds(start, end))
    return {
        link: median_low(durations) for link, durations in durations_by_link.items()
    }


def reference_routes(links, ports):
    incoming_links = defaultdict(list)
    for (start, end), cost in links.items():
        incoming_links[end].append((start, cost))
    for port in filter(is_valid, ports):
        (west, south), (east, north) = cell_of(port, "min_"), cell_of(port, "max_")
        best_routes = {
            (x, y): (0, None, None)
            for link in links
            for x, y in link
            if west <= x <= east and south <= y <= north
        }
        queue = list(best_routes)
        for end in queue:
            for start, cost in incoming_links[end]:
                if (candidate := (best_routes[end][0] + cost, *end)) < best_routes.get(
                    start, (math.inf,)
                ):
                    best_routes[start] = candidate
                    queue.append(start)
        columns = "box_id", "cell_x", "cell_y", "sailing_seconds", "next_x", "next_y"
        yield from (
            dict(zip(columns, (port["box_id"], *cell, *route)))
            for cell, route in best_routes.items()
        )


@pytest.fixture(scope="module")
def fleet():
    """Return tracks from a common origin, some reversed copies, a track clipping a box corner and invalid rows."""
    outbound_tracks = [make_random_track(150, seed, mmsi=seed) for seed in range(6)]
    return_rows = [
        fix
        | {
            "mmsi": 10 + fix["mmsi"],
            "lon": reverse_fix["lon"],
            "lat": reverse_fix["lat"],
            "sog": (None, 102.3, 10.0)[i % 3],
        }
        for track in outbound_tracks[:3]
        for i, (fix, reverse_fix) in enumerate(zip(track, reversed(track)))
    ]
    corner_rows = make_track(
        [(-0.002, 0.004), (0.004, -0.002), (0.004, -0.002), (181, 91)],
        mmsi=20,
        sog=math.nan,
    )
    return make_reports(
        [fix for track in outbound_tracks for fix in track]
        + return_rows
        + corner_rows
        + make_track([(0, 0)], mmsi=None)
    )


@pytest.fixture(scope="module")
def boxes():
    bounds = [
        (-70.02, 40.99, -69.99, 41.01),
        (-70, 40, -70, 42),
        (-180, -90, 180, 90),
        (0, 0, 0.125, 0.125),
    ]
    bounds += [
        (-75, 41.05, -60, 41.125),
        (10, 10, 11, 11),
        (-69, 40, -71, 42),
        (None, 40, -60, math.nan),
    ]
    return [
        {"box_id": box_id, **dict(zip(BOUNDS, box))}
        for box_id, box in enumerate(bounds)
    ]


def test_audit_clips_segments_to_every_intersecting_box(
    spark, either_scale, fleet, boxes, caplog
):
    audit_df = audit_speeds(
        make_positions_df(spark, fleet),
        make_table_df(spark, "area_boxes", boxes),
        limit_knots=10,
    )
    assert_same_rows(audit_df, reference_audit(fleet, boxes, 10))
    assert audit_df.where("box_id = 3").first().seconds_inside == pytest.approx(20)
    assert caplog.text.count("Invalid box") == 2


def test_routes_match_reference_across_multiple_tiles(
    spark, tmp_path, tiny_slices, fleet, boxes
):
    result = route_to_ports(
        make_positions_df(spark, fleet),
        make_table_df(spark, "area_boxes", boxes),
        tmp_path,
        tile_cells=8,
    )
    links = reference_links(fleet)
    expected = sorted((*start, *end, cost) for (start, end), cost in links.items())
    assert (
        collect_tuples(
            spark.read.parquet(str(tmp_path)),
            "from_x",
            "from_y",
            "to_x",
            "to_y",
            "seconds",
        )
        == expected
    )
    assert_same_rows(result.routes, reference_routes(links, boxes))


def test_empty_input_returns_no_routes(spark, tmp_path, boxes):
    assert route_to_ports(
        make_positions_df(spark, []),
        make_table_df(spark, "area_boxes", boxes),
        tmp_path,
    ).routes.isEmpty()


def test_routes_match_reference_on_standard_tables(spark, data_dir, compiled):
    ports = [
        box for box in stored_rows(data_dir, "area_boxes") if box["box_kind"] == "port"
    ]
    expected = reference_routes(
        reference_links(stored_rows(data_dir, "ais_positions")), ports
    )
    assert_same_rows(quickest_routes_to_ports(spark, data_dir), expected)
