"""Tests comparing the NumPy kernels with brute-force references, on small grids where ties and duplicates are common."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.naive import tracks as naive
from tests.support import timestamp_at, make_random_track
from wakeline.kernels import bottom_up, coupling, frechet, sharing, top_down
from wakeline.kernels.batches import iter_complete_groups
from wakeline.kernels.graph import label_connected_components
from wakeline.kernels.nearest import SpatialIndex, distances
from wakeline.kernels.simplification_cost import (
    exclusive_suffix_sums,
    neighbour_coupling,
    build_sharing_bound,
    simplification_cost,
)
from wakeline.sources.lines import (
    join_lines,
    read_line_range,
    split_lines,
    align_chunks_to_lines,
)

thorough_settings = settings(max_examples=200, deadline=None, database=None)
DISTANCES = {"rdp": top_down.line_distance, "bounded": top_down.time_distance}
MEASURES = {coupling.DTW: naive.dtw, coupling.FRECHET: naive.frechet}


@st.composite
def tracks(draw, max_size=40):
    steps = st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(0, 2))
    track, seconds = [], 0
    for report_id, (lon, lat, gap_seconds) in enumerate(
        draw(st.lists(steps, min_size=1, max_size=max_size))
    ):
        seconds += gap_seconds
        track.append(
            {
                "report_id": report_id,
                "lon": float(lon),
                "lat": float(lat),
                "base_date_time": timestamp_at(seconds),
            }
        )
    return track


def to_point_array(track):
    return np.array(
        [[fix["lon"], fix["lat"], fix["base_date_time"].timestamp()] for fix in track]
    ).T


def ids(track):
    return [fix["report_id"] for fix in track]


@thorough_settings
@given(tracks(), st.sampled_from([0.0, 0.5, 1.0, 3.0]))
def test_area_levels_match_reference_for_thresholds_up_to_max_area(track, threshold):
    levels = bottom_up.area_levels(
        to_point_array(track), np.array([0, len(track)]), max_area=3.0
    )
    assert np.flatnonzero(levels > threshold).tolist() == ids(
        naive.by_area(track, threshold)
    )


@thorough_settings
@given(tracks(), st.integers(2, 8))
def test_elimination_stops_at_point_budget(track, point_budget):
    levels = bottom_up.area_levels(
        to_point_array(track), np.array([0, len(track)]), math.inf, point_budget
    )
    assert np.flatnonzero(levels == np.inf).tolist() == ids(
        naive.by_area(track, math.inf, point_budget)
    )


def test_area_levels_match_reference_on_track_spanning_multiple_queues():
    track = make_random_track(6000, seed=2)
    levels = bottom_up.area_levels(
        to_point_array(track), np.array([0, len(track)]), max_area=1e-4
    )
    assert np.flatnonzero(levels > 1e-4).tolist() == ids(naive.by_area(track, 1e-4))


@thorough_settings
@given(
    tracks(), st.sampled_from(list(DISTANCES)), st.sampled_from([0.0, 0.5, 1.0, 2.0])
)
def test_split_levels_match_reference_for_thresholds_at_or_above_floor(
    track, algorithm, threshold
):
    levels = top_down.split_levels(
        to_point_array(track),
        np.array([0, len(track)]),
        DISTANCES[algorithm],
        floor=0.0,
    )
    assert np.flatnonzero(levels > threshold).tolist() == ids(
        naive.SIMPLIFIERS[algorithm](track, threshold)
    )


@thorough_settings
@given(tracks(), st.sampled_from(list(DISTANCES.values())), st.data())
def test_farthest_point_search_breaks_ties_by_lowest_index(track, distance_fn, data):
    points = to_point_array(track)
    first, last = sorted(
        data.draw(st.lists(st.integers(0, len(track) - 1), min_size=2, max_size=2))
    )
    point_distances = distance_fn(
        points[:, first + 1 : last], points[:, first], points[:, last]
    )
    expected = (
        (first + 1 + point_distances.argmax(), point_distances.max())
        if len(point_distances)
        else None
    )
    assert (
        top_down.FarthestPointSearch(points, distance_fn).split(first, last) == expected
    )


@pytest.mark.parametrize("algorithm", DISTANCES)
def test_split_levels_match_reference_when_long_spans_use_farthest_point_search(
    algorithm,
):
    track = make_random_track(12_000, seed=3, stray_share=0.001)
    levels = top_down.split_levels(
        to_point_array(track),
        np.array([0, len(track)]),
        DISTANCES[algorithm],
        floor=0.05,
    )
    assert np.flatnonzero(levels).tolist() == ids(
        naive.SIMPLIFIERS[algorithm](track, 0.05)
    )


@thorough_settings
@given(
    tracks(),
    tracks(),
    st.sampled_from(list(MEASURES)),
    st.sampled_from([0.9, 1.0, 2.0, math.inf]),
)
def test_coupling_cost_is_exact_within_limit(track_a, track_b, measure, limit_factor):
    exact = MEASURES[measure](track_a, track_b)
    limit = exact * limit_factor if exact else limit_factor
    cost = coupling.coupling_cost(
        to_point_array(track_a)[:2], to_point_array(track_b)[:2], measure, limit
    )
    assert cost == pytest.approx(exact if exact <= limit else math.inf)


@pytest.mark.parametrize("measure", MEASURES)
@pytest.mark.parametrize("algorithm", ["vw", "rdp", "tdtr"])
@pytest.mark.parametrize("seed", range(5))
def test_simplification_cost_is_exact_and_corridor_cost_is_upper_bound(
    seed, algorithm, measure
):
    track = make_random_track(200, seed)
    simplified = naive.SIMPLIFIERS[algorithm](
        track, 1e-4 if algorithm == "vw" else 1e-2
    )
    points = to_point_array(track)[:2]
    keep_mask = np.isin(ids(track), ids(simplified))
    exact = MEASURES[measure](track, simplified)
    assert simplification_cost(points, keep_mask, measure) == pytest.approx(exact)

    narrow_cost, wide_cost = (
        coupling.corridor_cost(
            points, points[:, keep_mask], np.array(ids(simplified)), measure, radius
        )
        for radius in (1, 200)
    )
    assert wide_cost == pytest.approx(exact)
    assert exact - 1e-9 <= narrow_cost < math.inf
    assert simplification_cost(points, keep_mask, coupling.DTW, max_cells=10) is None


@thorough_settings
@given(
    tracks(),
    tracks(),
    st.sampled_from(list(MEASURES)),
    st.integers(1, 40),
    st.integers(1, 5),
)
def test_anti_diagonal_tile_fill_gives_exact_cost(
    track_a, track_b, measure, tile_size, trim_interval
):
    column_blocks, row_blocks = (
        np.array_split(
            to_point_array(track)[:2], range(tile_size, len(track), tile_size), 1
        )
        for track in (track_a, track_b)
    )
    exact = MEASURES[measure](track_a, track_b)
    top_boundaries = [
        coupling.boundary_costs(block.shape[1]) for block in column_blocks
    ]
    top_boundaries[0][0] = 0.0
    nearest_distances = distances(
        to_point_array(track_a)[:, :, None], to_point_array(track_b)[:, None]
    ).min(axis=1)
    remaining_costs = np.array_split(
        exclusive_suffix_sums(nearest_distances) * (measure == coupling.DTW),
        range(tile_size, len(track_a), tile_size),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(coupling, "_WIDE_BAND", trim_interval % 2)
        patch.setattr(coupling, "_DIAGONALS_PER_TRIM", trim_interval)
        for row_block in row_blocks:
            left_boundary = coupling.boundary_costs(row_block.shape[1])
            for i, column_block in enumerate(column_blocks):
                tile = column_block, row_block, top_boundaries[i], left_boundary
                top_boundaries[i], left_boundary = coupling.fill_tile(
                    *tile, measure, exact, remaining=remaining_costs[i]
                )
    assert left_boundary[-1] == top_boundaries[-1][-1] == pytest.approx(exact)


def make_moored_track(size, seed=0):
    """Return Gaussian noise around a fixed position and a mask of the points to keep.

    The mask selects both endpoints and every point at least one standard deviation from the midpoint of its neighbours.
    """
    points = np.random.default_rng(seed).normal(0, 1, (2, size))
    return (
        points,
        np.r_[
            True,
            distances(points[:, 1:-1], (points[:, 2:] + points[:, :-2]) / 2) >= 1,
            True,
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_spatial_index_finds_nearest_neighbour_in_dense_and_sparse_regions(seed):
    rng = np.random.default_rng(seed)
    indexed_points, query_points = (
        (rng.normal(size=(2, n)) * 10.0 ** rng.integers(-5, 9, n)).round(5)
        for n in (900, 20_000)
    )
    exact = distances(query_points[:, :, None], indexed_points[:, None]).min(axis=1)
    upper_bounds = rng.choice([np.inf, 1, 0], 20_000)
    assert np.array_equal(
        SpatialIndex(indexed_points).nearest(query_points, upper_bounds),
        np.minimum(exact, upper_bounds),
    )
    assert (
        SpatialIndex(indexed_points).farthest(query_points, upper_bounds)
        == np.minimum(exact, upper_bounds).max()
    )


@thorough_settings
@given(tracks(), tracks(), st.integers(1, 9), st.integers(1, 3))
def test_leftmost_path_search_gives_frechet_distance(
    track_a, track_b, strip_rows, margin
):
    polylines = to_point_array(track_a)[:2], to_point_array(track_b)[:2]
    edge_path_distances = frechet.FreeSpace(*polylines).distances_along(
        np.array([*[0] * len(track_b), len(track_a)])
    )[0]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frechet, "STRIP_ROWS", strip_rows)
        patch.setattr(frechet, "_MARGIN", margin)
        assert frechet.frechet_distance(
            *polylines, edge_path_distances
        ) == naive.frechet(track_a, track_b)


@pytest.mark.parametrize("measure", MEASURES)
@pytest.mark.parametrize("many_kept", [0, math.inf])
@pytest.mark.parametrize("seed", range(3))
def test_moored_track_cost_matches_full_cost_matrix(
    monkeypatch, seed, many_kept, measure
):
    monkeypatch.setattr("wakeline.kernels.simplification_cost._MANY_KEPT", many_kept)
    points, keep_mask = make_moored_track(2500, seed)
    exact = coupling.coupling_cost(points, points[:, keep_mask], measure)
    assert simplification_cost(points, keep_mask, measure) == pytest.approx(
        exact, rel=1e-12
    )


def test_frechet_search_scales_near_linearly_on_moored_track():
    def count_visited_cells(size):
        points, keep_mask = make_moored_track(size)
        free_space = frechet.FreeSpace(points, points[:, keep_mask], cells_left=1e12)
        assert (
            free_space.leftmost_way(2.2) is None
            and free_space.leftmost_way(2.5) is not None
        )
        return 1e12 - free_space.cells_left

    assert count_visited_cells(80_000) < 2.5**2 * count_visited_cells(20_000)


def test_remaining_cost_bound_keeps_dtw_band_narrow_on_moving_track():
    course = np.random.default_rng(0).normal(0, 0.01, 60_000).cumsum()
    points = np.stack([np.sin(course), np.cos(course)]).cumsum(axis=1)
    keep_mask = np.arange(60_000) % 20 == 0
    points[:, -300:], keep_mask[-1] = (
        points[:, -300:-299] + make_moored_track(300)[0],
        True,
    )
    limit = neighbour_coupling(points, keep_mask).sum()
    max_cells = 100 * len(keep_mask)
    exact = coupling.coupling_cost(points, points[:, keep_mask], coupling.DTW, limit)
    assert (
        simplification_cost(points, keep_mask, coupling.DTW, max_cells)
        == pytest.approx(exact)
        and exact < limit
    )
    with pytest.raises(coupling.CellLimitExceeded):
        coupling.coupling_cost(
            points, points[:, keep_mask], coupling.DTW, limit, max_cells
        )


@thorough_settings
@given(tracks(max_size=12), st.sampled_from([1e-5, 1.0, 1e6]))
def test_run_cost_is_lower_bound_on_total_distance_to_any_point(track, scale):
    run_points = to_point_array(track)[:2] * scale
    grid_points = np.mgrid[0:4:81j, 0:4:81j].reshape(2, -1) * scale
    min_total_distance = (
        distances(run_points[:, :, None], grid_points[:, None]).sum(axis=0).min()
    )
    assert (
        min_total_distance / 2
        <= sharing.run_cost_lower_bounds(run_points, len(track)).item()
        <= min_total_distance * (1 + 1e-10)
    )


@thorough_settings
@given(
    tracks(),
    tracks(),
    st.sampled_from([0.0, 0.5, 2.0, 9.0]),
    st.integers(1, 40),
    st.integers(1, 5),
)
def test_tiles_pruned_by_sharing_bound_give_exact_cost_for_any_penalty(
    track_a, track_b, penalty, tile_size, trim_interval
):
    def split_into_blocks(values):
        return np.array_split(
            values, range(tile_size, values.shape[-1], tile_size), axis=-1
        )

    column_blocks = split_into_blocks(to_point_array(track_a)[:2])
    row_blocks = split_into_blocks(to_point_array(track_b)[:2])
    exact = naive.dtw(track_a, track_b)
    top_boundaries = [
        coupling.boundary_costs(block.shape[1]) for block in column_blocks
    ]
    top_boundaries[0][0] = 0.0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(coupling, "_WIDE_BAND", trim_interval % 3)
        patch.setattr(coupling, "_NARROW_BAND", trim_interval // 2)
        patch.setattr(coupling, "_DIAGONALS_PER_TRIM", trim_interval)
        patch.setattr(sharing, "_PIECE_POINTS", 7 * trim_interval)
        costs = split_into_blocks(
            sharing.sharing_costs(to_point_array(track_a)[:2], penalty)[1:]
        )
        for row_block, penalty_offsets in zip(
            row_blocks,
            split_into_blocks(sharing.refunds(penalty, len(track_b), len(track_b))),
        ):
            left_boundary = coupling.boundary_costs(row_block.shape[1])
            for i, column_block in enumerate(column_blocks):
                tile, bound = (
                    column_block,
                    row_block,
                    top_boundaries[i],
                    left_boundary,
                ), sharing.SharingBound(costs[i], penalty_offsets)
                top_boundaries[i], left_boundary = coupling.fill_tile(
                    *tile, coupling.DTW, exact, sharing=bound
                )
    assert left_boundary[-1] == top_boundaries[-1][-1] == pytest.approx(exact)


def test_sharing_bound_prunes_moored_track_where_nearest_neighbour_bound_cannot(
    monkeypatch,
):
    monkeypatch.setattr("wakeline.kernels.simplification_cost._MANY_KEPT", 0)
    points, keep_mask = make_moored_track(12_000)
    kept_points = points[:, keep_mask]
    pair_distances = neighbour_coupling(points, keep_mask)
    remaining_costs = exclusive_suffix_sums(
        SpatialIndex(kept_points).nearest(points, pair_distances)
    )
    max_cells = 0.2 * len(keep_mask) * keep_mask.sum()
    exact = coupling.coupling_cost(points, kept_points, coupling.DTW)
    bound = build_sharing_bound(points, keep_mask.sum(), pair_distances.sum())
    assert (
        remaining_costs[0] < exact / 20
        and exact / 2 < bound.costs[0] - bound.refunds[0] < exact
    )
    assert simplification_cost(
        points, keep_mask, coupling.DTW, max_cells
    ) == pytest.approx(exact, rel=1e-12)
    with pytest.raises(coupling.CellLimitExceeded):
        coupling.coupling_cost(
            points,
            kept_points,
            coupling.DTW,
            pair_distances.sum(),
            max_cells,
            remaining_costs,
        )


def test_corridor_widens_while_it_excludes_optimal_coupling():
    points = np.array([np.arange(200.0), np.zeros(200)])
    lagged_points = points[:, np.maximum(np.arange(200) - 60, 0)]
    exact = coupling.coupling_cost(points, lagged_points, coupling.DTW)
    assert (
        coupling.corridor_cost(points, lagged_points, np.arange(200), coupling.DTW, 16)
        > 2 * exact
    )
    assert coupling.widening_cost(
        points, lagged_points, np.arange(200), coupling.DTW
    ) == pytest.approx(exact)


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1))
def test_connected_components_are_labelled_by_smallest_node(edges):
    expected_labels = {node: node for edge in edges for node in edge}
    for _ in edges:
        for a, b in edges:
            expected_labels[a] = expected_labels[b] = min(
                expected_labels[a], expected_labels[b]
            )
    assert dict(zip(*label_connected_components(*np.array(edges).T))) == expected_labels


@thorough_settings
@given(st.lists(st.sampled_from([None, 1, 2, 3])), st.integers(1, 5))
def test_batches_are_realigned_to_group_boundaries(keys, batch_size):
    keys.sort(key=str)
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        table["key"][start:end].to_pylist()
        for table, offsets in iter_complete_groups(batches, ["key"])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in dict.fromkeys(keys)]


@thorough_settings
@given(st.text("a\r\n", max_size=20).map(str.encode), st.integers(1, 5))
def test_adjacent_byte_ranges_read_each_line_exactly_once(content, split_size):
    splits = [
        read_line_range(pa.BufferReader(content), start, start + split_size)
        for start in range(0, len(content), split_size)
    ]
    assert [
        line for split in splits for line in split.splitlines()
    ] == content.splitlines()


@thorough_settings
@given(st.text("a\t\r\n", max_size=20).map(str.encode), st.integers(1, 5))
def test_split_and_join_lines_are_independent_of_chunk_boundaries(content, chunk_size):
    chunks = align_chunks_to_lines(
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    )
    lines = pa.chunked_array(map(split_lines, chunks), pa.binary())
    assert lines.to_pylist() == split_lines(content).to_pylist() == content.splitlines()
    for remaining_lines in (lines[1:], split_lines(content)[1:]):
        assert join_lines(remaining_lines) == b"".join(
            line + b"\n" for line in content.splitlines()[1:]
        )
