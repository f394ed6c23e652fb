"""Tests for the ML models: held-out accuracy, and detection of known routes and anomalies in a synthetic fleet."""

import math
import random
import statistics
from bisect import bisect_left
from datetime import timedelta

import pytest

from tests.naive import tracks as naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_positions_df,
    collect_rows,
    stored_rows,
    make_track,
    collect_tuples,
    make_random_track,
)
from wakeline.models.next_position import forecast_positions
from wakeline.models.routes import assign_routes, compute_trip_shapes
from wakeline.models.unusual import score_trips
from wakeline.models.vessel_type import CATEGORIES, classify_vessels
from wakeline.operators.tracks import tracks_of, filter_valid_fixes
from wakeline.plans.common import read_positions, read_valid_tracks
from wakeline.plans.learning import (
    TEST_PERIOD_START,
    classify_vessel_type,
    cluster_routes,
    predict_next_position,
    score_unusual_tracks,
)

LANES = {
    "out": ((-70, 41), (-69.5, 41)),
    "back": ((-69.5, 41), (-70, 41)),
    "dateline": ((179.8, 52), (180.3, 52.2)),
}
EDGE_CASE_ROWS = (
    make_track([(0, 0)], mmsi=None)
    + make_track([(math.nan, 0)], mmsi=998)
    + make_track([(0, 90)], mmsi=999)
)


def make_tracks(spark, rows):
    return tracks_of(filter_valid_fixes(make_positions_df(spark, rows)))


def make_voyage(mmsi, start, end, steps=30, **columns):
    lat_offset = random.Random(mmsi).uniform(0.001, 0.005)
    fractions = [step / steps for step in range(steps + 1)]
    points = [
        [a + (b - a) * fraction for a, b in zip(start, end)] for fraction in fractions
    ]
    course = math.degrees(math.atan2(end[0] - start[0], end[1] - start[1])) % 360
    defaults = {"mmsi": mmsi, "sog": 12.0, "cog": course, "vessel_type": "70"}
    return make_track(
        [((lon + 180) % 360 - 180, lat + lat_offset) for lon, lat in points],
        **defaults | columns,
    )


@pytest.fixture(scope="module")
def lane_traffic():
    """Return fixes for twelve vessels per lane with different reporting rates. ``mmsi // 100`` identifies the lane."""
    return [
        fix
        for lane_no, endpoints in enumerate(LANES.values())
        for vessel_no in range(12)
        for fix in make_voyage(
            100 * lane_no + vessel_no, *endpoints, steps=30 + 3 * vessel_no
        )
    ]


def test_vessel_classifier_beats_majority_class_baseline(spark, data_dir):
    result = classify_vessels(
        read_valid_tracks(spark, data_dir, "sog", "cog", "vessel_type")
    )
    labelled = collect_tuples(
        result.vessels.dropna(subset="label"), "label", "predicted"
    )
    assert result.held_out_accuracy == pytest.approx(
        statistics.mean(label == predicted for label, predicted in labelled)
    )
    assert result.held_out_accuracy >= result.commonest_share + 0.2
    assert set(collect_column(result.vessels, "predicted")) <= set(CATEGORIES)


def test_vessel_classifier_has_no_label_leakage(spark):
    def classify_with_type(type_code):
        rows = (
            make_random_track(30, seed=1, vessel_type=type_code)
            + make_random_track(30, seed=2, mmsi=2, vessel_type="070")
            + EDGE_CASE_ROWS
        )
        return collect_tuples(
            classify_vessels(make_tracks(spark, rows)).vessels,
            "mmsi",
            "label",
            "predicted",
        )

    as_fishing = classify_with_type("30")
    as_tug = classify_with_type("52")
    assert [row[:2] for row in as_fishing] == [(1, "fishing"), (2, None)]
    assert as_fishing[0][2] == as_tug[0][2]


def test_forecast_covers_test_set_and_beats_stationary_baseline(
    spark, data_dir, either_scale
):
    expected = []
    for track in naive.build_tracks(
        filter(naive.is_valid_fix, stored_rows(data_dir, "ais_positions")), "mmsi"
    ):
        times = [fix["base_date_time"] for fix in track]
        for sample, sample_time in zip(track, times):
            for target in track[
                bisect_left(times, sample_time + timedelta(seconds=600)) :
            ][:1]:
                horizon = (target["base_date_time"] - sample_time).total_seconds()
                if (
                    sample_time >= TEST_PERIOD_START
                    and 2 <= (sample["sog"] or 0) <= 102.2
                    and horizon <= 900
                ):
                    actual = {"actual_lon": target["lon"], "actual_lat": target["lat"]}
                    expected.append(
                        sample
                        | actual
                        | {
                            "horizon_s": horizon,
                            "sailed": naive.great_circle_km(sample, target),
                        }
                    )
    forecast = forecast_positions(
        filter_valid_fixes(read_positions(spark, data_dir)), TEST_PERIOD_START
    )
    assert_same_rows(
        forecast.predictions.drop("predicted_lon", "predicted_lat"), expected
    )

    def get_position(row, prefix):
        return {"lon": row[f"{prefix}_lon"], "lat": row[f"{prefix}_lat"]}

    errors_km = [
        naive.great_circle_km(
            get_position(row, "actual"), get_position(row, "predicted")
        )
        for row in collect_rows(forecast.predictions)
    ]
    assert forecast.median_error_km == pytest.approx(
        statistics.median(errors_km), rel=0.02
    )
    assert (
        forecast.median_error_km
        <= statistics.median(sample["sailed"] for sample in expected) / 2
    )


def test_forecast_returns_valid_coordinates_without_training_data_or_course(spark):
    rows = make_voyage(
        1, (179.9, 89.9), (180.1, 89.99), sog=100.0, cog=0.0
    ) + make_voyage(2, (0, 0), (0, 0), cog=math.nan)
    predictions = collect_rows(
        forecast_positions(
            filter_valid_fixes(make_positions_df(spark, rows + EDGE_CASE_ROWS)),
            timestamp_at(0),
        ).predictions
    )
    assert len(predictions) == 42
    assert all(
        abs(row["predicted_lon"]) <= 180 and abs(row["predicted_lat"]) <= 90
        for row in predictions
    )


def test_forecast_weights_adapt_to_small_training_set(spark):
    slower_than_reported = make_voyage(1, (0, 0), (0.04, 0), steps=15)
    weights = forecast_positions(
        filter_valid_fixes(make_positions_df(spark, slower_than_reported)),
        timestamp_at(9000),
    ).weights
    assert 0.8 < weights[0] < 0.9


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (classify_vessel_type, 36),
        (predict_next_position, 0),
        (cluster_routes, 36),
        (score_unusual_tracks, 36),
    ],
)
def test_predefined_queries_return_expected_row_counts(
    spark, tmp_path, lane_traffic, query, n_rows
):
    make_positions_df(spark, lane_traffic).write.parquet(
        str(tmp_path / "ais_positions.parquet")
    )
    assert query(spark, str(tmp_path)).count() == n_rows


def test_synthetic_lanes_are_clustered_into_routes(spark, either_scale, lane_traffic):
    noise_rows = make_voyage(900, (-70, 41), (-70, 40.6))
    noise_rows += [
        fix
        for mmsi in (901, 902, 903)
        for fix in make_voyage(mmsi, (-70, 41), (-70.01, 41))
    ]
    trips = collect_rows(
        assign_routes(
            compute_trip_shapes(
                make_tracks(spark, lane_traffic + noise_rows + EDGE_CASE_ROWS)
            )
        )
    )
    routes = naive.group_rows(trips, "route_id")
    assert sorted(trip["mmsi"] for trip in routes.pop((None,))) == [900, 901, 902, 903]
    assert sorted(
        [trip["mmsi"] // 100 for trip in route_trips] for route_trips in routes.values()
    ) == [[0] * 12, [1] * 12, [2] * 12]
    assert all(
        sum(trip["is_typical"] for trip in route_trips) == 1
        for route_trips in routes.values()
    )


def test_anomalous_trips_rank_above_normal_trips(spark, either_scale, lane_traffic):
    anomalous_rows = make_voyage(900, *LANES["out"], sog=40.0) + make_voyage(
        901, (-70, 39), (-69.5, 39)
    )
    ranking = collect_tuples(
        score_trips(make_tracks(spark, lane_traffic + anomalous_rows + EDGE_CASE_ROWS)),
        "rank_no",
        "mmsi",
    )
    assert [rank for rank, _ in ranking] == list(range(1, 40))
    assert {mmsi for _, mmsi in ranking[:2]} == {900, 901}


def test_models_return_empty_results_without_valid_fixes(spark):
    empty_tracks = make_tracks(spark, EDGE_CASE_ROWS[:2])
    results = [
        classify_vessels(empty_tracks).vessels,
        forecast_positions(empty_tracks.to_frame(), timestamp_at(0)).predictions,
    ]
    assert all(
        df.isEmpty()
        for df in [
            *results,
            assign_routes(compute_trip_shapes(empty_tracks)),
            score_trips(empty_tracks),
        ]
    )
