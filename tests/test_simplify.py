"""Test track simplification and quality metrics with hand-computed edge cases and brute-force checks on long tracks."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.naive import tracks as naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    get_executed_plan,
    make_positions_df,
    make_reports,
    collect_rows,
    make_track,
    collect_tuples,
    make_random_track,
)
from wakeline.operators import couplings, tuning
from wakeline.operators.similarity import find_nearest_tracks
from wakeline.operators.simplify import ALGORITHMS, Simplifier, reduce_to_budget
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    assemble_tracks,
    filter_finite_fixes,
    number_reports,
    filter_reports,
    tracks_of,
)
from wakeline.settings import SLICE_ROWS, TASK_CELLS, TASK_POINTS

PEAK = [(0, 0), (1, 1), (2, 0)]
PLATEAU = [(0, 0), (1, 1), (2, 1), (3, 0)]
THRESHOLDS = {"vw": 2e-5, "rdp": 5e-3, "tdtr": 1e-3, "bounded": 5e-3}


def make_tracks(spark, rows):
    return tracks_of(
        filter_finite_fixes(make_positions_df(spark, rows)).select(
            *FIX_COLUMNS, "source_file", "vessel_type"
        )
    )


@pytest.mark.parametrize(
    ("algorithm", "threshold", "points", "kept"),
    [
        pytest.param(
            "vw",
            0.01,
            [(0, 0), (1, 0), (2, 0), (3, 1)],
            [0, 2, 3],
            id="vw drops a straight point",
        ),
        pytest.param("vw", 1, PEAK, [0, 2], id="vw drops at the threshold"),
        pytest.param(
            "vw", 0.5, PLATEAU, [0, 2, 3], id="vw drops the earliest of equals"
        ),
        pytest.param("rdp", 1, PEAK, [0, 2], id="rdp drops at the threshold"),
        pytest.param(
            "rdp", 0.5, PLATEAU, [0, 1, 3], id="rdp keeps the earliest of equals"
        ),
        pytest.param(
            "rdp",
            0.5,
            [(0, 0), (5, 0), (1, 0)],
            [0, 2],
            id="rdp measures to the infinite line",
        ),
        pytest.param(
            "rdp", 0.5, [(0, 0), (3, 3), (0, 0)], [0, 1, 2], id="rdp keeps a loop open"
        ),
        pytest.param(
            "tdtr", 0.1, [(0, 0), (1, 1), (2, 2)], [0, 2], id="tdtr drops steady motion"
        ),
        pytest.param("tdtr", 1, PEAK, [0, 1, 2], id="tdtr keeps at the threshold"),
        pytest.param(
            "bounded",
            0.5,
            [(0, 0), (5, 0), (6, 0)],
            [0, 1, 2],
            id="bounded keeps a change of speed",
        ),
    ],
)
def test_algorithm_edge_cases(spark, algorithm, threshold, points, kept):
    result = Simplifier(algorithm, threshold).apply(
        make_tracks(spark, make_track(points))
    )
    assert collect_column(result, "report_id") == kept


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_preserves_short_tracks_and_drops_unusable_rows(spark, algorithm):
    usable = make_track([(0, 0)], mmsi=1) + make_track([(0, 0), (181, 91)], mmsi=2)
    unusable = make_track([(math.nan, 0), (0, math.inf)])
    unusable += make_track(PEAK, mmsi=None) + make_track(PEAK, base_date_time=None)
    assert collect_column(
        Simplifier(algorithm, 9).apply(make_tracks(spark, usable + unusable)),
        "report_id",
    ) == [0, 1, 2]
    assert Simplifier(algorithm).apply(make_tracks(spark, unusable)).isEmpty()


def test_tdtr_keeps_point_when_neighbours_share_timestamp(spark):
    result = Simplifier("tdtr", 9).apply(
        make_tracks(spark, make_track(PEAK, base_date_time=timestamp_at(0)))
    )
    assert result.count() == 3
    assert "Arrow" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "settings", [("spline", 1), ("vw", math.nan), ("rdp", math.inf), ("tdtr", -1)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Simplifier(*settings)


@pytest.fixture(scope="module")
def fleet():
    """Return two short tracks plus tracks that span several tiny slices, each covering a different edge case."""
    rng = random.Random(1)
    moored = make_track(
        [(0, 0)] * 90 + [(1, 1)] + [(0, 0)] * 90, mmsi=2, base_date_time=timestamp_at(0)
    )
    shared_mmsi = [
        fix | {"lon": fix["lon"] + rng.choice([0, 0, 40, 200])}
        for fix in make_random_track(200, seed=3, mmsi=3)
    ]
    straight = make_track([(step / 8, 0) for step in range(120)], mmsi=4)
    short = make_random_track(20, seed=5, mmsi=5) + make_random_track(1, seed=6, mmsi=6)
    return make_reports(
        make_random_track(300, seed=1, mmsi=1) + moored + shared_mmsi + straight + short
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_sliced_tracks_match_brute_force(spark, tiny_slices, fleet, algorithm):
    threshold = THRESHOLDS[algorithm]
    simplify = naive.SIMPLIFIERS[algorithm]
    expected = [
        fix
        for track in naive.build_tracks(fleet, "mmsi")
        for fix in simplify(track, threshold)
    ]
    assert_same_rows(
        Simplifier(algorithm, threshold).apply(make_tracks(spark, fleet)), expected
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize("threshold", [0.0, 0.5, 2.0])
def test_long_tracks_with_many_ties_match_brute_force(
    spark, tiny_slices, algorithm, threshold
):
    rng, rows = random.Random(1), []
    for mmsi in range(100):
        lon = 0
        lat = 0
        seconds = 0
        move_probability = rng.choice([0.1, 1])
        for _ in range(rng.randint(60, 330)):
            seconds += rng.choice([0, 1, 1, 5])
            if rng.random() < move_probability:
                lon = lon + rng.randint(-2, 2)
                lat = lat + rng.randint(-1, 1)
            rows += make_track(
                [(lon, lat)], mmsi=mmsi, base_date_time=timestamp_at(seconds)
            )
    simplify = naive.SIMPLIFIERS[algorithm]
    expected = [
        fix
        for track in naive.build_tracks(make_reports(rows), "mmsi")
        for fix in simplify(track, threshold)
    ]
    assert_same_rows(
        Simplifier(algorithm, threshold).apply(make_tracks(spark, rows)), expected
    )


def test_reduces_long_tracks_to_point_budget(spark, tiny_slices, fleet):
    simplified = [
        naive.by_area(track, math.inf, budget=7)
        for track in naive.build_tracks(fleet, "mmsi")
    ]
    expected = [
        fix | {"point_no": point_no}
        for track in simplified
        for point_no, fix in enumerate(track, 1)
    ]
    assert_same_rows(reduce_to_budget(make_tracks(spark, fleet), 7), expected)


def test_dtw_is_exact_when_cost_matrix_is_split_across_tasks(spark, configure):
    configure(TASK_CELLS.name, 30_000)
    rng = random.Random(2)
    moored = make_track([(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(200)])
    rows = make_reports(moored + make_track(PEAK, mmsi=2))
    track_pairs = [
        (track, naive.by_neighbours(track, 2.0))
        for track in naive.build_tracks(rows, "mmsi")
    ]
    result = couplings.coupling_distances(
        Simplifier("tdtr", 2.0).flag(make_tracks(spark, rows)), ["dtw"]
    )
    assert_same_rows(
        result.select("mmsi", "dtw"),
        [naive.quality_metrics(*pair) for pair in track_pairs],
    )
    assert "Union" in get_executed_plan(result)


def test_dtw_is_exact_for_moored_tracks_with_tile_pruning(spark, configure):
    configure(SLICE_ROWS.name, 110)
    configure(TASK_POINTS.name, 110)
    rng, rows = random.Random(3), []
    for mmsi, n_points in ((1, 500), (2, 330)):
        rows += make_track(
            [(rng.gauss(0, mmsi), rng.gauss(0, mmsi)) for _ in range(n_points)],
            mmsi=mmsi,
        )
    rows = make_reports(rows)
    expected = [
        {
            "mmsi": track[0]["mmsi"],
            "dtw": naive.dtw(track, naive.by_neighbours(track, 1.0)),
        }
        for track in naive.build_tracks(rows, "mmsi")
    ]
    result = couplings.coupling_distances(
        Simplifier("tdtr", 1.0).flag(make_tracks(spark, rows)), ["dtw"]
    )
    assert_same_rows(result.select("mmsi", "dtw"), expected)
    assert "Union" in get_executed_plan(result)


def test_dtw_estimate_is_tight_upper_bound_independent_of_slice_size(
    spark, configure, fleet
):
    def estimate_dtw():
        flagged = Simplifier("tdtr", 2e-3).flag(make_tracks(spark, fleet))
        return dict(
            collect_tuples(
                couplings.estimate_distances(flagged, block_points=32),
                "mmsi",
                "dtw_estimate",
            )
        )

    estimates = estimate_dtw()
    configure(SLICE_ROWS.name, 25)
    assert estimate_dtw() == pytest.approx(estimates, rel=1e-12)
    for track in naive.build_tracks(fleet, "mmsi"):
        exact = naive.dtw(track, naive.by_neighbours(track, 2e-3))
        assert exact - 1e-9 <= estimates[track[0]["mmsi"]] <= 1.1 * exact


@pytest.mark.parametrize("count", [1, 10])
def test_nearest_track_search_includes_long_tracks(spark, tiny_slices, fleet, count):
    query_track = fleet[:300:12]
    distances = sorted(
        (naive.frechet(track, query_track), track[0]["mmsi"], len(track))
        for track in naive.build_tracks(fleet, "mmsi")
    )
    expected = [
        {"rank_no": rank, "frechet": distance, "mmsi": mmsi, "n_points": n_points}
        for rank, (distance, mmsi, n_points) in enumerate(distances[:count], 1)
    ]
    query_coords = np.array([[fix["lon"], fix["lat"]] for fix in query_track]).T
    assert_same_rows(
        find_nearest_tracks(make_tracks(spark, fleet), query_coords, count), expected
    )


def test_sweep_on_empty_input_returns_one_row_per_setting(spark):
    assert (
        collect_tuples(
            tuning.sweep_thresholds(make_tracks(spark, []), [0.1, 1.0]),
            "n_kept",
            "length_kept",
        )
        == [(0, 0.0)] * 6
    )


def test_finds_min_threshold_or_flags_target_as_unreached(spark):
    bump = [(step, 0.25 if step == 5 else 0) for step in range(10)]
    rows = make_track(bump, source_file="bump") + make_track(
        PEAK, source_file="short", mmsi=2
    )
    result = tuning.find_min_thresholds(
        make_tracks(spark, rows), "source_file", 5, steps_per_degree=100, max_steps=50
    )
    expected = [("bump", 25, True, 2), ("short", 50, False, 3)]
    assert (
        collect_tuples(result, "source_file", "threshold_steps", "is_reached", "n_kept")
        == expected
    )


def test_reports_are_numbered_by_mmsi_then_time_then_input_order(spark):
    rows = [{"mmsi": 1000}, {"mmsi": 999}] + [
        {"mmsi": 999, "base_date_time": timestamp_at(0)}
    ] * 2
    numbered_df = number_reports(
        filter_reports(make_positions_df(spark, [*rows, {"mmsi": None}]))
    )
    assert collect_tuples(numbered_df, "row_no", "point_no", "report_id") == [
        (1, 1, 2),
        (2, 2, 3),
        (3, 3, 1),
        (4, 1, 0),
    ]


def test_assemble_tracks_nulls_non_finite_coordinates_and_splits_at_max_points(spark):
    df = make_positions_df(
        spark, make_track([(0, 0), (math.nan, 1), (2, math.inf)])
    ).orderBy(desc("report_id"))
    assert [
        (row["lons"], row["lats"]) for row in collect_rows(assemble_tracks(df))
    ] == [([0, None, 2], [0, 1, None])]
    assert collect_tuples(
        assemble_tracks(df, max_points=2), "part_no", "report_ids"
    ) == [(1, [0, 1]), (2, [2])]
