"""Tests for trips, stops, visits, encounters and traffic, using small hand-written tracks."""

import math
import random
from itertools import combinations

import pytest

from tests.naive import tracks as naive
from tests.support import (
    timestamp_at,
    collect_column,
    get_executed_plan,
    make_positions_df,
    make_table_df,
    make_track,
    collect_tuples,
)
from wakeline.frames import create_local_df
from wakeline.operators import movement, reports, traffic, vessels
from wakeline.operators.boxes import BOUNDS, Box, match_boxes
from wakeline.operators.components import label_connected_cells
from wakeline.operators.dedupe import deduplicate_reports_with_conflicts
from wakeline.operators.encounters import find_encounters
from wakeline.operators.tracks import tracks_of, filter_valid_fixes


def make_tracks(spark, rows):
    return tracks_of(filter_valid_fixes(make_positions_df(spark, rows)))


def make_timed_fixes(*fixes, **columns):
    """Build fixes on the equator from (seconds, longitude) pairs."""
    return [
        {
            "base_date_time": timestamp_at(seconds),
            "lon": float(lon),
            "lat": 0.0,
            **columns,
        }
        for seconds, lon in fixes
    ]


def make_boxes_df(spark, *bounds):
    boxes = [
        {"box_id": box_id, **dict(zip(BOUNDS, box))}
        for box_id, box in enumerate(bounds)
    ]
    return make_table_df(spark, "area_boxes", boxes)


@pytest.mark.parametrize(
    "bounds", [(10, 0, -10, 1), (0, 95, 1, 99), (-181, 0, 0, 1), (0, math.nan, 1, 1)]
)
def test_box_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Box(*bounds)


def test_match_boxes_includes_boundaries_for_all_box_sizes(spark):
    valid = [(-180, -90, 180, 90), (-70, 40, -55, 50), (-70, 40, -70, 40)]
    valid += [(-0.125, -0.125, 0.25, 0.25), (179, 89, 180, 90)]
    invalid = [(170, 0, -170, 1), (0, 0, 181, 1), (None, 0, 1, 1), (0, 0, math.nan, 1)]
    corners = [(box[x], box[y]) for box in valid for x in (0, 2) for y in (1, 3)]
    points = [
        (lon + offset, lat + offset)
        for lon, lat in corners
        for offset in (-1e-9, 0, 1e-9)
    ] + [(math.nan, 0)]
    expected = [
        (box_id, report_id)
        for box_id, (west, south, east, north) in enumerate(valid)
        for report_id, (lon, lat) in enumerate(points)
        if west <= lon <= east and south <= lat <= north
    ]
    matched_df = match_boxes(
        make_positions_df(spark, make_track(points)),
        make_boxes_df(spark, *valid, *invalid),
    )
    assert collect_tuples(matched_df, "box_id", "report_id") == expected
    assert "NestedLoop" not in get_executed_plan(matched_df)


def test_find_spikes_flags_outliers_but_not_antimeridian_crossings(spark):
    rows = make_timed_fixes((0, 0), (60, 1), (120, 0), (180, 0), (240, 5))
    rows += make_timed_fixes((0, 179.999), (60, -179.999), (120, 179.999), mmsi=2)
    assert collect_column(
        movement.find_spikes(make_tracks(spark, rows)), "report_id"
    ) == [1]


def test_jump_rates_detect_shared_mmsi(spark):
    shared_mmsi_rows = make_track([(0, 0), (5, 5)] * 20)
    single_spike_rows = make_track([(0, 0)] * 20 + [(5, 5), (0, 0)], mmsi=2)
    rates_df = movement.compute_jump_rates(
        make_tracks(
            spark, shared_mmsi_rows + single_spike_rows + make_track([(0, 0)], mmsi=3)
        )
    )
    assert collect_tuples(rates_df, *rates_df.columns) == [
        (1, 39, 39, True),
        (2, 21, 2, False),
        (3, 0, 0, False),
    ]


def test_resample_does_not_interpolate_across_gaps_or_antimeridian(spark):
    rows = make_timed_fixes((0, 0), (0, 9), (400, 4), (2400, 179), (2800, -179))
    resampled_df = movement.resample(make_tracks(spark, rows))
    expected = [
        (timestamp_at(0), 0, False),
        (timestamp_at(300), 3, True),
        (timestamp_at(2400), 179, False),
    ]
    assert collect_tuples(resampled_df, "tick", "lon", "is_interpolated") == expected


def test_trip_ends_at_gap_over_30_minutes(spark):
    trips_df = movement.find_trips(
        make_tracks(spark, make_timed_fixes((0, 0), (1800, 1), (3601, 2)))
    )
    assert collect_tuples(trips_df, "trip_no", "n_fixes", "distance_km") == [
        (1, 2, pytest.approx(111.1949266)),
        (2, 1, 0),
    ]


def test_stop_ends_at_unknown_speed_or_reporting_gap(spark):
    speeds = {
        0: 0.5,
        1200: 0.0,
        1300: math.nan,
        1400: 0.0,
        2599: 0.0,
        5000: 0.0,
        6200: 0.1,
        6300: 0.6,
    }
    rows = [
        fix
        for seconds, sog in speeds.items()
        for fix in make_timed_fixes((seconds, 0), sog=sog)
    ]
    stops_df = movement.find_stops(make_tracks(spark, rows))
    assert collect_tuples(stops_df, "start_time", "duration_s", "n_fixes") == [
        (timestamp_at(0), 1200, 2),
        (timestamp_at(5000), 1200, 2),
    ]


def test_visit_ends_at_fix_outside_box_or_reporting_gap(spark):
    rows = make_timed_fixes((0, 0), (60, 1), (120, 2), (180, 1), (3000, 1))
    visits_df = movement.find_visits(
        make_tracks(spark, rows), make_boxes_df(spark, (0, 0, 1, 1), (1, 0, 2, 1))
    )
    expected = [(0, 0, 2), (0, 3, 1), (0, 4, 1), (1, 1, 3), (1, 4, 1)]
    assert collect_tuples(visits_df, "box_id", "first_report_id", "n_fixes") == expected


def test_passages_use_lowest_box_id_when_ports_overlap(spark):
    fixes_df = filter_valid_fixes(
        make_positions_df(
            spark, make_timed_fixes((0, 0), (60, 9), (120, 1), (500, 2), (500, 0))
        )
    )
    flows_df = traffic.aggregate_port_flows(
        movement.find_passages(
            fixes_df, make_boxes_df(spark, (0, 0, 1, 1), (1, 0, 2, 1))
        )
    )
    assert collect_tuples(flows_df, "from_box_id", "to_box_id", "min_seconds") == [
        (0, 1, 380),
        (1, 0, 0),
    ]


def test_find_encounters_handles_dense_areas_antimeridian_and_pole(spark):
    rng = random.Random(0)
    areas = [
        (-70, 0.01, 41, 0.005, 600),
        (180, 0.02, 60, 0.01, 60),
        (0, 180, 89.99, 0.01, 60),
        (0, 0.02, 0, 0.02, 60),
    ]
    points = [
        (
            (lon + rng.uniform(-half_width, half_width) + 180) % 360 - 180,
            lat + rng.uniform(-half_height, half_height),
        )
        for lon, half_width, lat, half_height, count in areas
        for _ in range(count)
    ]
    rows = [
        fix | {"mmsi": mmsi}
        for mmsi, fix in enumerate(
            make_track(points, sog=5.0, base_date_time=timestamp_at(1))
        )
    ]
    expected = [
        (a["mmsi"], b["mmsi"], 1)
        for a, b in combinations(rows, 2)
        if naive.great_circle_km(a, b) <= 0.5
    ]
    ignored_rows = [
        rows[0] | {"mmsi": -1, "sog": 1.9},
        rows[0] | {"mmsi": -2, "base_date_time": timestamp_at(60)},
        rows[0],
    ]
    encounters_df = find_encounters(
        filter_valid_fixes(make_positions_df(spark, rows + ignored_rows))
    )
    assert collect_tuples(encounters_df, "mmsi_a", "mmsi_b", "n_minutes") == expected


def test_long_zigzag_of_cells_is_one_connected_component(spark):
    zigzag = [(x, abs(x % 40 - 20)) for x in range(-9000, 9000)]
    cells_df = create_local_df(
        spark, [*zigzag, (0, 23), (1, 24), (5, -2)], "cell_x int, cell_y int"
    )
    sizes_df = label_connected_cells(cells_df).groupBy("cluster_x", "cluster_y").count()
    assert collect_tuples(sizes_df, *sizes_df.columns) == [
        (-9000, 20, 18_000),
        (0, 23, 2),
        (5, -2, 1),
    ]


def test_vessel_attributes_use_event_time_not_arrival_order(spark):
    names = [
        (60, " ALBA "),
        (120, None),
        (180, "Alba"),
        (180, "ALBA"),
        (0, "ALBA"),
        (240, "  "),
    ]
    positions_df = make_positions_df(
        spark,
        [
            {"base_date_time": timestamp_at(seconds), "vessel_name": name}
            for seconds, name in names
        ],
    )
    assert collect_tuples(
        vessels.build_vessel_registry(positions_df), "vessel_name", "imo", "n_reports"
    ) == [("ALBA", None, 6)]
    history = collect_tuples(
        vessels.build_identity_history(positions_df),
        "version_no",
        "vessel_name",
        "valid_to",
        "n_reports",
    )
    assert history == [
        (1, "ALBA", timestamp_at(180), 2),
        (2, "Alba", timestamp_at(180), 1),
        (3, "ALBA", None, 1),
    ]


def test_deduplication_counts_distinct_files_and_positions(spark):
    duplicates = make_track(
        [(math.nan, 1), (0.0, 1), (-0.0, 1), (2, 1)], base_date_time=timestamp_at(0)
    )
    deduped_df = deduplicate_reports_with_conflicts(
        make_positions_df(
            spark, [*duplicates, duplicates[1] | {"source_file": "other.csv"}]
        )
    )
    assert collect_tuples(
        deduped_df, "report_id", "n_reports", "n_files", "n_places"
    ) == [(0, 5, 2, 2)]


def test_quality_profile_counts_each_defect_independently(spark):
    valid_row = {"lon": 0.0, "lat": 0.0, "sog": 3.0, "vessel_name": "ALBA"}
    defects = [
        {},
        {"mmsi": None},
        {"base_date_time": timestamp_at(-1)},
        {"lat": 91.0, "sog": 102.3},
        {"lon": math.inf},
    ]
    profile_df = reports.build_quality_profile(
        make_positions_df(spark, [valid_row | defect for defect in defects])
    )
    counters = (
        "n_rows",
        "no_mmsi",
        "no_time",
        "no_place",
        "out_of_range",
        "no_speed",
        "no_name",
        "out_of_order",
    )
    assert collect_tuples(profile_df, *counters) == [(5, 1, 0, 1, 1, 1, 0, 1)]
