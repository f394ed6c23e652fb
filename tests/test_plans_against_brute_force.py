"""Check predefined queries that cannot be expressed in SQL against brute-force Python implementations."""

import math
from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.naive import files
from tests.naive import tracks as naive
from tests.support import assert_same_rows, collect_rows, stored_rows
from wakeline.plans import catalog, legacy, movement, positions, simplification
from wakeline.plans.common import STUDY_BOX
from wakeline.schema import TEXT_COLUMNS
from wakeline.session import checkpoint

pytestmark = pytest.mark.usefixtures("scenario_plans")


@pytest.fixture(scope="module")
def fixes(tables):
    return list(filter(naive.is_fix, stored_rows(tables, "ais_positions")))


@pytest.fixture(scope="module")
def valid(fixes):
    return list(filter(naive.is_valid_fix, fixes))


@pytest.fixture(scope="module")
def daily(valid):
    return naive.build_tracks(valid, "source_file", "mmsi")


def test_simplify_merged_vw(spark, tables, fixes):
    expected = [
        fix
        for track in naive.build_tracks(fixes, "yyyymm", "mmsi")
        for fix in naive.by_area(track, 1e-6)
    ]
    assert_same_rows(simplification.simplify_merged_vw(spark, tables), expected)


def test_simplify_merged_rdp(spark, tables, fixes):
    expected = [
        fix
        for track in naive.build_tracks(fixes, "mmsi")
        for fix in naive.by_splitting(track, 1e-3)
    ]
    assert_same_rows(simplification.simplify_merged_rdp(spark, tables), expected)


def test_simplify_error_bounded(spark, tables, valid):
    expected = [
        fix
        for track in naive.build_tracks(valid, "mmsi")
        for fix in naive.SIMPLIFIERS["bounded"](track, 1e-3)
    ]
    assert_same_rows(simplification.simplify_error_bounded(spark, tables), expected)


def test_simplify_to_budget(spark, tables, daily):
    simplified = [naive.by_area(track, math.inf, budget=32) for track in daily]
    expected = [
        fix | {"point_no": point_no}
        for track in simplified
        for point_no, fix in enumerate(track, 1)
    ]
    assert_same_rows(simplification.simplify_to_budget(spark, tables), expected)


@pytest.mark.parametrize(
    ("query", "algorithm", "threshold", "measure"),
    [
        (simplification.dtw_distance, "rdp", 1e-3, naive.dtw),
        (simplification.frechet_distance, "tdtr", 1e-4, naive.frechet),
    ],
)
def test_dtw_and_frechet_distances(
    spark, tables, fixes, query, algorithm, threshold, measure
):
    expected = []
    for track in naive.build_tracks(fixes, "source_file", "mmsi"):
        simplified = naive.SIMPLIFIERS[algorithm](track, threshold)
        counts = {"n_points": len(track), "n_kept": len(simplified)}
        expected.append(
            track[0] | counts | {measure.__name__: measure(track, simplified)}
        )
    assert_same_rows(query(spark, tables), expected)


def test_approx_dtw_is_tight_upper_bound(spark, tables, fixes):
    estimates = {
        row["mmsi"]: row
        for row in collect_rows(simplification.approx_dtw_distance(spark, tables))
    }
    vessel_tracks = naive.build_tracks(fixes, "mmsi")
    assert len(estimates) == len(vessel_tracks)
    n_within_tolerance = 0
    for track in vessel_tracks:
        simplified, row = naive.by_splitting(track, 1e-3), estimates[track[0]["mmsi"]]
        exact = naive.dtw(track, simplified)
        assert (row["n_points"], row["n_kept"]) == (len(track), len(simplified))
        assert exact * (1 - 1e-9) <= row["dtw_estimate"] < math.inf
        n_within_tolerance += row["dtw_estimate"] <= 1.1 * exact
    assert n_within_tolerance >= 0.95 * len(vessel_tracks)


def test_monthly_track_quality_metrics(spark, tables, fixes):
    expected = [
        naive.quality_metrics(track, naive.by_area(track, 1e-6))
        for track in naive.build_tracks(fixes, "yyyymm", "mmsi")
    ]
    result = checkpoint(simplification.evaluate_merged_tracks(spark, tables))
    assert_same_rows(result.drop("dtw_estimate", "frechet_estimate"), expected)
    exact_by_track = naive.group_rows(expected, "yyyymm", "mmsi")
    for measure in ("dtw", "frechet"):
        estimates = {
            (row["yyyymm"], row["mmsi"]): row[f"{measure}_estimate"]
            for row in collect_rows(result)
        }
        pairs = [
            (estimate, exact_by_track[key][0][measure])
            for key, estimate in estimates.items()
        ]
        assert all(
            exact * (1 - 1e-9) <= estimate < math.inf for estimate, exact in pairs
        )
        assert sum(estimate <= 1.1 * exact for estimate, exact in pairs) >= 0.95 * len(
            pairs
        )


def test_reconstruction_error(spark, tables, daily):
    expected = [
        naive.reconstruction_metrics(track, naive.by_splitting(track, 1e-3))
        for track in daily
    ]
    assert_same_rows(simplification.reconstruction_error(spark, tables), expected)


def totals(tracks, algorithm, threshold):
    simplified = [naive.SIMPLIFIERS[algorithm](track, threshold) for track in tracks]
    n_points = sum(map(len, tracks))
    n_kept = sum(map(len, simplified))
    lengths = {
        "length_origin": sum(map(naive.length, tracks)),
        "length_kept": sum(map(naive.length, simplified)),
    }
    counts = {
        "n_tracks": len(tracks),
        "n_points": n_points,
        "n_kept": n_kept,
        "sr": 1 - n_kept / n_points,
    }
    return {"algorithm": algorithm, **counts, **lengths}


def test_compare_algorithms_by_ship_type(spark, tables, daily):
    by_type = naive.group_rows(
        [{"type": track[0]["vessel_type"] or "", "track": track} for track in daily],
        "type",
    )
    expected = [
        totals([row["track"] for row in group], algorithm, 1e-6)
        | {"ship_type": ship_type}
        for (ship_type,), group in by_type.items()
        for algorithm in ("vw", "rdp", "tdtr")
    ]
    assert_same_rows(simplification.compare_algorithms(spark, tables), expected)


def test_threshold_sweep(spark, tables, daily):
    expected = [
        totals(daily, algorithm, float(f"1e{exponent}"))
        | {"threshold_exponent": exponent}
        for algorithm in ("vw", "rdp", "tdtr")
        for exponent in range(-7, -2)
    ]
    assert_same_rows(simplification.threshold_sweep(spark, tables), expected)


def test_tune_threshold_targets_5x_reduction_per_file(spark, tables, valid):
    def tune_file(rows):
        file_tracks = naive.build_tracks(rows, "mmsi")

        def count_kept(steps):
            return sum(
                len(naive.by_splitting(track, steps / 100_000)) for track in file_tracks
            )

        steps = bisect_left(
            range(10_000), True, key=lambda steps: count_kept(steps) * 5 <= len(rows)
        )
        result = {
            "threshold_steps": steps,
            "is_reached": count_kept(steps) * 5 <= len(rows),
            "n_kept": count_kept(steps),
        }
        return rows[0] | result | {"n_points": len(rows)}

    expected = map(tune_file, naive.group_rows(valid, "source_file").values())
    assert_same_rows(simplification.tune_threshold(spark, tables), expected)


def test_approx_sed_quantiles_have_small_rank_error(spark, tables, valid):
    sed_rows = [
        {"class": fix["transceiver_class"] or "", "sed": error}
        for track in naive.build_tracks(valid, "mmsi")
        for fix, error in zip(track, naive.neighbour_errors(track))
        if error is not None
    ]
    by_class = naive.group_rows(sed_rows, "class")
    rows = collect_rows(simplification.approx_sed_quantiles(spark, tables))
    assert len(rows) == 5 * len(by_class)
    for row in rows:
        values = [sed_row["sed"] for sed_row in by_class[(row["transceiver_class"],)]]
        assert row["n_values"] == len(values)
        assert (
            100 * sum(value < row["sed_estimate"] for value in values) / len(values)
            <= row["pct"] + 0.5
        )
        assert (
            100 * sum(value <= row["sed_estimate"] for value in values) / len(values)
            >= row["pct"] - 0.5
        )


def test_approx_vessel_counts_are_within_tolerance(spark, tables, valid):
    cells = [
        {
            "x": math.floor(fix["lon"] * 10),
            "y": math.floor(fix["lat"] * 10),
            "period": period,
            "mmsi": fix["mmsi"],
        }
        for fix in valid
        for period in (f"{fix['base_date_time']:%Y%m}", "all")
    ]
    by_cell = naive.group_rows(cells, "x", "y", "period")
    rows = collect_rows(movement.approx_vessel_counts(spark, tables))
    assert len(rows) == len(by_cell)
    for row in rows:
        cell_fixes = by_cell[row["cell_x"], row["cell_y"], row["report_month"]]
        assert row["n_fixes"] == len(cell_fixes)
        assert row["vessels_estimate"] == pytest.approx(
            len({fix["mmsi"] for fix in cell_fixes}), rel=0.05, abs=1
        )


def test_incremental_refresh_matches_full_rebuild(spark, tables):
    originals = sorted(
        stored_rows(tables, "ais_positions"), key=lambda row: -row["report_id"]
    )
    resends = sorted(
        stored_rows(tables, "ais_resends"),
        key=lambda row: (row["sent_at"], row["resend_id"]),
    )
    upserted = {
        (row["mmsi"], row["base_date_time"]): row for row in originals + resends
    }
    affected_keys = {
        (row["mmsi"], row["base_date_time"].date())
        for row in resends
        if row["base_date_time"]
    }
    valid_fixes = [
        row | {"day": row["base_date_time"].date()}
        for row in upserted.values()
        if naive.is_valid_fix(row)
    ]
    expected = [
        fix | {"is_refreshed": (fix["mmsi"], fix["day"]) in affected_keys}
        for track in naive.build_tracks(valid_fixes, "mmsi", "day")
        for fix in naive.by_area(track, 1e-6)
    ]
    assert_same_rows(positions.refresh_simplified_tracks(spark, tables), expected)


def test_archive_manifest_links_match_html_parser(spark, tables):
    expected = [
        {"page_id": page["page_id"], "link_no": link_no, "href": href}
        for page in stored_rows(tables, "index_pages")
        for link_no, href in enumerate(
            files.extract_archive_links(page["html"] or ""), 1
        )
    ]
    assert_same_rows(
        catalog.archive_manifest(spark, tables).select("page_id", "link_no", "href"),
        expected,
    )


def test_extract_report(spark, tables):
    extracted = [
        archive | {"yyyymm": month, "members": files.read_archive_members(archive)}
        for archive in stored_rows(tables, "archive_files")
        if files.is_month(archive["folder"])
        and archive["archive_name"].endswith((".zip", ".csv.zst"))
        for month in (archive["folder"], "total")
    ]
    expected = []
    for (month,), archives in naive.group_rows(extracted, "yyyymm").items():
        contents = [
            content for archive in archives for _, content in archive["members"] or []
        ]
        counts = {
            "n_archives": len(archives),
            "n_failed": sum(archive["members"] is None for archive in archives),
        }
        payloads = [archive["payload"] for archive in archives]
        sizes = {
            "packed_bytes": sum(map(len, payloads)),
            "unpacked_bytes": sum(map(len, contents)),
        }
        expected.append(
            {"yyyymm": month, "n_members": len(contents), **counts, **sizes}
        )
    assert_same_rows(catalog.extract_report(spark, tables), expected)


@pytest.fixture(scope="module")
def broadcasts(tables):
    return [
        row | files.decode_point(row["shape"])
        for row in stored_rows(tables, "gdb_broadcasts")
    ]


def test_flatten_points(spark, tables, broadcasts):
    assert_same_rows(legacy.flatten_points(spark, tables), broadcasts)


def test_filter_legacy_points_by_bounding_box(spark, tables, broadcasts):
    expected = [
        row for row in broadcasts if files.in_box(STUDY_BOX, row["x"], row["y"])
    ]
    assert_same_rows(legacy.filter_legacy_points(spark, tables), expected)


def test_export_geodatabase_layers(spark, tables, broadcasts):
    vessels, voyages = (
        stored_rows(tables, table) for table in ("gdb_vessels", "gdb_voyages")
    )
    layers = {"Broadcast": broadcasts, "Vessel": vessels, "Voyage": voyages}

    def summarize_layer(gdb_name, layer):
        layer_rows = [row for row in layers[layer] if row["gdb_name"] == gdb_name]
        has_failed = any(row.get("shape_state") == "invalid" for row in layer_rows)
        written_rows = [] if has_failed else layer_rows
        xs, ys = (
            [row[axis] for row in written_rows if row.get(axis) is not None]
            for axis in "xy"
        )
        return {
            "gdb_name": gdb_name,
            "layer": layer,
            "dataset": f"{gdb_name}_{layer}",
            "status": "failed" if has_failed else "written" if layer_rows else "empty",
            "n_rows": len(written_rows),
            "n_points": len(xs),
            "min_x": min(xs, default=None),
            "max_x": max(xs, default=None),
            "min_y": min(ys, default=None),
            "max_y": max(ys, default=None),
        }

    gdb_names = {row["gdb_name"] for rows in layers.values() for row in rows}
    expected = [
        summarize_layer(gdb_name, layer) for gdb_name in gdb_names for layer in layers
    ]
    assert_same_rows(legacy.export_geodatabase_layers(spark, tables), expected)


def test_legacy_layers_to_positions(spark, tables, broadcasts):
    def index_first_rows(table, id_column, join_key):
        rows = sorted(stored_rows(tables, table), key=lambda row: -row[id_column])
        return {
            (row["gdb_name"], row[join_key]): row
            for row in rows
            if row[join_key] is not None
        }

    def format_value(value):
        if isinstance(value, float):
            return (
                str(Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_UP))
                if math.isfinite(value)
                else ""
            )
        return "" if value is None else str(value)

    vessels = index_first_rows("gdb_vessels", "vessel_row_id", "mmsi")
    voyages = index_first_rows("gdb_voyages", "voyage_row_id", "voyage_id")

    def to_position(row):
        vessel = vessels.get((row["gdb_name"], row["mmsi"]), {})
        voyage = voyages.get((row["gdb_name"], row["voyage_id"]), {})
        text_values = {
            name: format_value((vessel | voyage | row).get(name))
            for name in TEXT_COLUMNS
        }
        return row | text_values | {"lon": row["x"], "lat": row["y"]}

    expected = [
        to_position(row)
        for row in broadcasts
        if None not in (row["mmsi"], row["base_date_time"])
    ]
    assert_same_rows(legacy.legacy_layers_to_positions(spark, tables), expected)
