"""Compare strands, transits, trip lines and tiles with pure-Python reference implementations."""

import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from tests.naive import tracks as naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    get_executed_plan,
    make_positions_df,
    read_tree,
    make_reports,
    make_track,
    collect_tuples,
    make_random_track,
)
from wakeline.jobs.map_lines import export_trip_lines
from wakeline.jobs.tiles import TiledStore
from wakeline.operators.boxes import Box
from wakeline.operators.strands import separate_strands
from wakeline.operators.tracks import FIX_COLUMNS, tracks_of, filter_valid_fixes
from wakeline.operators.transits import count_transits


@pytest.fixture(scope="module")
def fleet():
    """Return reports covering edge cases.

    Includes three vessels sharing an MMSI, a random walk over cell corners, an antimeridian crossing and invalid rows.
    """
    rng, points = random.Random(1), [(0, 0)]
    for _ in range(250):
        points.append(tuple(coord + rng.randint(-4, 4) for coord in points[-1]))
    corner_rows = make_track([(x / 200, y / 200) for x, y in points], mmsi=2)
    corner_rows = [
        fix | {"base_date_time": timestamp_at(90 * i)}
        for i, fix in enumerate(corner_rows)
    ]
    shared_mmsi_rows = [
        fix | {"lat": fix["lat"] + seed / 50}
        for seed in range(3)
        for fix in make_random_track(120, seed)
    ]
    antimeridian_rows = make_track(
        [(179.98, 0), (179.99, 0.001), (-179.999, 0), (-179.99, 0), (180, 90)], mmsi=3
    )
    invalid_rows = make_track([(181, 91), (math.nan, 0)]) + make_track(
        [(0, 0)], mmsi=None
    )
    return make_reports(
        shared_mmsi_rows + corner_rows + antimeridian_rows + invalid_rows
    )


@pytest.fixture(scope="module")
def histories(fleet):
    return naive.build_tracks(filter(naive.is_valid_fix, fleet), "mmsi")


def make_tracks(spark, rows):
    return tracks_of(
        filter_valid_fixes(make_positions_df(spark, rows)).select(*FIX_COLUMNS)
    )


def seconds(a, b):
    return (b["base_date_time"] - a["base_date_time"]).total_seconds()


def speed_knots(a, b):
    return naive.great_circle_km(a, b) / 1.852 * 3600 / max(seconds(a, b), 10)


def dedupe_by_second(track):
    return [
        next(fixes) for _, fixes in groupby(track, lambda fix: fix["base_date_time"])
    ]


def reference_track_lines(track):
    lines = [[track[0]]]
    for a, b in pairwise(track):
        if (
            seconds(a, b) > 1800
            or abs(a["lon"] - b["lon"]) > 180
            or speed_knots(a, b) > 60
        ):
            lines.append([])
        lines[-1].append(b)
    return lines


@pytest.mark.parametrize("plans", ["spark", "tiny_slices"])
def test_strands_match_reference(request, spark, plans, fleet, histories):
    request.getfixturevalue(plans)
    expected = []
    for track in histories:
        strands = []
        for fix in track:
            candidates = [
                strand
                for strand in strands
                if seconds(strand[-1], fix) <= 1800
                and speed_knots(strand[-1], fix) <= 60
            ]
            if candidates:
                min(
                    candidates,
                    key=lambda strand: naive.great_circle_km(strand[-1], fix),
                ).append(fix)
            else:
                strands.append([fix])
        for strand_no, strand in enumerate(strands, 1):
            expected += [
                fix | {"strand_no": strand_no, "point_no": point_no}
                for point_no, fix in enumerate(strand, 1)
            ]
    result_df = separate_strands(make_tracks(spark, fleet))
    assert result_df.columns == [*FIX_COLUMNS, "strand_no", "point_no"]
    assert_same_rows(result_df, expected)


def test_transits_match_reference(spark, fleet, histories):
    transits_by_cell = defaultdict(list)
    for line in (
        line
        for track in histories
        for line in reference_track_lines(dedupe_by_second(track))
    ):
        points = [
            (round(fix["lon"] * 100_000), round(fix["lat"] * 100_000)) for fix in line
        ]
        samples = [(points[0], True)]
        for start, end in pairwise(points):
            edges = [
                (edge, a, b)
                for a, b in zip(start, end)
                for edge in range(*sorted((a, b)))
                if not edge % 1000
            ]
            fractions = sorted(
                {0, 1, *[Fraction(edge - a, b - a) for edge, a, b in edges]}
            )
            for fraction in (
                fraction
                for low, high in pairwise(fractions)
                for fraction in (Fraction(low + high, 2), high)
            ):
                samples.append(
                    (
                        [a + (b - a) * fraction for a, b in zip(start, end)],
                        fraction == 1,
                    )
                )
        for cell, cell_samples in groupby(
            samples, lambda sample: tuple(value // 1000 for value in sample[0])
        ):
            transits_by_cell[cell].append(
                (line[0]["mmsi"], not any(is_fix for _, is_fix in cell_samples))
            )
    expected = [
        (
            *cell,
            len(transits),
            len(dict(transits)),
            sum(is_interpolated for _, is_interpolated in transits),
        )
        for cell, transits in transits_by_cell.items()
    ]
    result_df = count_transits(make_tracks(spark, fleet))
    assert collect_tuples(result_df, *result_df.columns) == sorted(expected)


def test_trip_lines_match_reference(spark, tmp_path, fleet, histories):
    expected, stage_counts = [], Counter()
    for track in histories:
        deduped = dedupe_by_second(track)
        spikes = [
            b
            for a, b, c in zip(deduped, deduped[1:], deduped[2:])
            if min(speed_knots(a, b), speed_knots(b, c)) > 60
        ]
        stage_counts.update(
            valid=len(track), dedupe=len(deduped), spikes=len(deduped) - len(spikes)
        )
        for trip in reference_track_lines(
            [fix for fix in deduped if fix not in spikes]
        ):
            points = [(fix["lon"], fix["lat"]) for fix in naive.by_area(trip, 1e-6)]
            stage_counts.update(simplify=len(points))
            if len(set(points)) > 1:
                time_range = trip[0]["base_date_time"], trip[-1]["base_date_time"]
                expected.append(
                    (trip[0]["mmsi"], *time_range, len(trip), *map(list, zip(*points)))
                )
    result = export_trip_lines(make_positions_df(spark, fleet), tmp_path)
    assert (
        collect_tuples(result.lines, *result.lines.columns) == sorted(expected)
        and result.stage_fixes == stage_counts
    )

    features = [
        json.loads(line)
        for text in read_tree(tmp_path).values()
        for line in text.splitlines()
    ]
    exported_lines = [
        (feature["properties"]["mmsi"], feature["geometry"]["coordinates"])
        for feature in features
    ]
    assert sorted(exported_lines) == sorted(
        (line[0], list(map(list, zip(*line[4:])))) for line in expected
    )
    assert {(feature["type"], feature["geometry"]["type"]) for feature in features} == {
        ("Feature", "LineString")
    }


def test_tile_index_and_box_query_match_reference(spark, tmp_path, fleet):
    rows = make_reports(
        fleet + make_track([(-1e-300, 45), (90, -90), (90, -90)], yyyymm="202302")
    )

    def build_tiles(tile_rows, total, quadkey="q", lon=0.0, lat=0.0, lat_offset=45.0):
        if len(tile_rows) * 100 <= total or len(quadkey) > 20:
            bounds = [
                agg(row[axis] for row in tile_rows)
                for agg in (min, max)
                for axis in ("lon", "lat")
            ]
            return [(tile_rows[0]["yyyymm"], quadkey, len(tile_rows), *bounds)]
        rows_with_quadrant = [
            row | {"x": row["lon"] >= lon, "y": row["lat"] >= lat} for row in tile_rows
        ]
        tiles = []
        for (x, y), quadrant_rows in naive.group_rows(
            rows_with_quadrant, "x", "y"
        ).items():
            center = lon + lat_offset * (4 * x - 2), lat + lat_offset * (2 * y - 1)
            tiles += build_tiles(
                quadrant_rows, total, f"{quadkey}{x + 2 * y}", *center, lat_offset / 2
            )
        return tiles

    months = naive.group_rows(
        [row for row in rows if abs(row["lon"]) <= 180], "yyyymm"
    ).values()
    expected = [
        ("202301", "none", 2, *[None] * 4),
        *[
            tile
            for month_rows in months
            for tile in build_tiles(month_rows, len(month_rows))
        ],
    ]
    store = TiledStore(spark, tmp_path / "store")
    store.replace(make_positions_df(spark, []))
    store.replace(make_positions_df(spark, rows))
    assert collect_tuples(store.index(), *store.index().columns) == sorted(expected)
    assert len(list((tmp_path / "store").glob("version-*"))) == 1

    selected_df = store.select(Box(0, 0, 0.05, 45))
    expected_ids = [
        row["report_id"]
        for row in rows
        if 0 <= row["lon"] <= 0.05 and 0 <= row["lat"] <= 45
    ]
    assert collect_column(
        selected_df, "report_id"
    ) == expected_ids and "PartitionFilters: [concat_ws" in get_executed_plan(
        selected_df
    )
