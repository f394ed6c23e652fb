"""Check predefined queries against hand-computed results on small tables of synthetic data."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_reports,
    make_track,
    collect_tuples,
)
from wakeline.plans import catalog, lines, movement, positions

# Test timestamps are offsets from 2023-01-31 22:00 UTC.
FEBRUARY_OFFSET_SECONDS = 7200


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            rows = make_reports(rows) if name == "ais_positions" else rows
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        result = query(spark, str(tmp_path))
        return collect_tuples(result, *result.columns)

    return run_query


def listing(*files):
    return [
        {"feed_id": 1, "folder": folder, "file_name": name, "size_bytes": size}
        for folder, name, size in files
    ]


def test_reconcile_downloads(run):
    page = {"page_id": 1, "feed_id": 1, "base_url": "/", "index_year": 2024}
    pages = [
        page
        | {
            "html": "<a href=x/a.zip><a href=b.zip><A HREF='c.zip'><a href=a.zip><!-- <a href=d.zip> -->"
        }
    ]
    downloads = listing(
        ("", "2024_a.zip", 0),
        ("202401", "2024_a.zip", 7),
        ("", "2024_b.zip", None),
        ("", "2024_d.zip", 3),
    )
    assert run(
        catalog.reconcile_downloads, index_pages=pages, download_listing=downloads
    ) == [
        (1, "2024_a.zip", "held", 2, 7),
        (1, "2024_b.zip", "empty", 1, None),
        (1, "2024_c.zip", "missing", 0, None),
        (1, "2024_d.zip", "unlisted", 1, 3),
    ]


def test_archive_coverage_gaps(run):
    size_by_day = {
        "2023_12_30": 1,
        "2024_01_01": 0,
        "2024_01_03": 1,
        "2024_01_04": 1,
        "2024_02_30": 1,
    }
    downloads = listing(
        *[("", f"2024_AIS_{day}.zip", size) for day, size in size_by_day.items()]
    )
    assert run(catalog.archive_coverage_gaps, download_listing=downloads) == [
        (1, date(2023, 12, 31), date(2024, 1, 2), 3)
    ]


def test_filter_rollup(run):
    files = {
        "202301/a.csv": "40,-60 40,-60 0,0",
        "202301/b.csv": "x,y",
        "202302/c.txt": "40,-60",
    }
    rows = [
        {"source_file": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(["LAT,LON", *text.split()])
    ]
    result = run(lines.filter_rollup, csv_lines=rows)
    assert result[:3] == [
        ("202301", False, 2, 1, 2),
        ("202302", False, 0, 0, 0),
        ("202303", True, 0, 0, 0),
    ]
    assert result[24:] == [("total", False, 2, 1, 2)]


def test_daily_traffic_by_type(run):
    samples = [
        (FEBRUARY_OFFSET_SECONDS - 600, 40, "70"),
        (FEBRUARY_OFFSET_SECONDS - 600, 45, "70"),
        (FEBRUARY_OFFSET_SECONDS, 41, "70"),
        (FEBRUARY_OFFSET_SECONDS + 1801, 42, None),
    ]
    rows = [
        {
            "base_date_time": timestamp_at(offset),
            "lon": -60.0,
            "lat": lat,
            "vessel_type": vessel_type,
        }
        for offset, lat, vessel_type in samples
    ]
    assert run(
        movement.daily_traffic_by_type, ais_positions=rows + make_track([(0, 0)])
    ) == [
        (date(2023, 1, 31), "70", 1, 1, 0, 0),
        (date(2023, 2, 1), "", 1, 1, 0, 0),
        (date(2023, 2, 1), "70", 1, 1, 600, pytest.approx(math.radians(6371))),
    ]


def test_traffic_density_grid(run):
    rows = [
        {"base_date_time": timestamp_at(offset), "lon": -0.005, "lat": 0.015}
        for offset in (0, 1800, FEBRUARY_OFFSET_SECONDS - 9, FEBRUARY_OFFSET_SECONDS)
    ]
    result = run(
        movement.traffic_density_grid,
        ais_positions=rows + make_track([(-0.001, 0.011)], mmsi=2),
    )
    assert result == [("202301", -1, 1, 4, 2, 1809), ("202302", -1, 1, 1, 1, 0)]


def test_repartition_by_report_month(run):
    rows = [
        {},
        {"mmsi": 2},
        {"base_date_time": timestamp_at(FEBRUARY_OFFSET_SECONDS)},
        {"base_date_time": None, "mmsi": None},
    ]
    assert run(positions.refile_by_report_month, ais_positions=rows) == [
        ("202301", "202301", False, 2, 2, timestamp_at(0), timestamp_at(60)),
        (
            "202301",
            "202302",
            True,
            1,
            1,
            timestamp_at(FEBRUARY_OFFSET_SECONDS),
            timestamp_at(FEBRUARY_OFFSET_SECONDS),
        ),
        ("202301", "unknown", True, 1, 0, None, None),
    ]


def test_anchorage_clusters(run):
    cell_visits = [(0, 0, 1, 5), (1, 1, 1, 2), (1, 1, 2, 4), (2, 2, 3, 4), (3, 3, 4, 5)]
    rows = [
        {"lon": (x + 0.5) / 200, "lat": (y + 0.5) / 200, "mmsi": mmsi, "sog": 0.5}
        for x, y, mmsi, n_fixes in cell_visits
        for _ in range(n_fixes)
    ]
    result = run(
        movement.anchorage_clusters, ais_positions=[*rows, rows[-6] | {"sog": 0.6}]
    )
    assert result == [
        (0, 0, 5, 0, 0, 2, 2),
        (1, 1, 6, 0, 0, 2, 2),
        (3, 3, 5, 3, 3, 1, 1),
    ]


def test_corner_crossing_counts_for_cell_containing_corner(run):
    rows = make_track([(-0.005, 0.005), (0.005, -0.005)]) + make_track(
        [(0.005, 0.005), (-0.005, -0.005)], mmsi=2
    )
    result = run(movement.count_cell_transits, ais_positions=rows)
    assert result == [
        (-1, -1, 1, 1, 0),
        (-1, 0, 1, 1, 0),
        (0, -1, 1, 1, 0),
        (0, 0, 2, 2, 1),
    ]
