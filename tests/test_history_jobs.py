"""Tests for the archive mirroring and source integration jobs. All corrupted archives are synthetic."""

import math
import struct

import pytest
from zstandard import compress

from tests.support import (
    timestamp_at,
    collect_column,
    make_table_df,
    collect_tuples,
    write_tree,
    make_zip,
)
from wakeline.frames import create_local_df
from wakeline.jobs.integrate import GeodatabaseLayers, integrate_sources
from wakeline.jobs.mirror import ArchiveMirror
from wakeline.problems import JobFailed


def make_daily_csv(*minutes, lat=0):
    lines = [
        f"1,{timestamp_at(60 * minute):%Y-%m-%dT%H:%M:%S},{lat},{minute}\n"
        for minute in minutes
    ]
    return "".join(["MMSI,BaseDateTime,LAT,LON\n", *lines])


def test_mirror_repairs_store_and_loads_each_archive_exactly_once(
    spark, tmp_path, monkeypatch
):
    valid_archives = {
        f"AIS_2024_0{month}_01.zip": make_zip(("day.csv", make_daily_csv(month)))
        for month in range(1, 6)
    }
    intact, truncated, already_stored, corrupted_later, missing = valid_archives
    index_html = "".join(f"<a href={name}>" for name in [*valid_archives, "notes.zip"])
    site = write_tree(tmp_path / "site/2024", {"index.html": index_html})
    store = tmp_path / "store/feed_id=7"
    write_tree(
        site,
        {
            intact: valid_archives[intact],
            truncated: valid_archives[truncated][:-1],
            corrupted_later: valid_archives[corrupted_later],
        },
    )
    write_tree(
        store,
        {
            f"2024_{already_stored}": valid_archives[already_stored],
            f"202401/2024_{intact}": "an error page",
        },
    )
    feeds_df = create_local_df(
        spark, [(7, f"{site.parent.as_uri()}/")], "feed_id bigint, base_url string"
    )
    mirror = ArchiveMirror(spark, store.parent, tmp_path / "table")

    with pytest.raises(JobFailed) as exc_info:
        mirror.update(feeds_df, (2024, 2024), wait_seconds=0)
    assert collect_column(
        exc_info.value.report.where("status = 'failed'"), "yyyymm"
    ) == ["202402", "202405"]
    assert collect_column(mirror.positions.read(), "lon") == [1, 3, 4]

    write_tree(site, valid_archives)
    write_tree(store, {f"202404/2024_{corrupted_later}": ""})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(mirror.ledger, "put", lambda entries: 1 / 0)
        mirror.update(feeds_df, (2024, 2024))
    report_rows = collect_tuples(
        mirror.update(feeds_df, (2024, 2024)), "yyyymm", "status", "n_rows", "error"
    )
    expected_statuses = enumerate(
        ["loaded", "repaired", "loaded", "loaded", "repaired"], 1
    )
    assert report_rows == [
        (f"20240{month}", status, 1, None) for month, status in expected_statuses
    ]
    assert collect_column(spark.read.parquet(str(tmp_path / "table")), "lon") == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert [path.read_bytes() for path in sorted(store.glob("*/*"))] == list(
        valid_archives.values()
    )


def test_integrate_prefers_archives_over_geodatabases_and_accepts_either_alone(
    spark, tmp_path, caplog
):
    files = {"202301/b.csv.zst": compress(make_daily_csv(0, 1, 1, lat=2).encode())}
    files |= {"202301/a.zip": make_zip(("a.csv", make_daily_csv(0, lat=1)))}
    files |= {
        "2023_AIS_2023_02_01.zip": make_zip(("a.csv", make_daily_csv(2))),
        "stray.zip": make_zip(),
        "202301/cut.zip": "PK",
    }
    wkb_point = struct.pack("<BIdd", 1, 1, math.inf, 9)
    rows = [
        (4, "Zone1_2011_05", 1),
        (3, "Zone1_2011_05", 7),
        (2, "odd", 7),
        (1, "Zone1_2011_05", 8),
    ]
    broadcasts = [
        {
            "broadcast_id": broadcast_id,
            "gdb_name": name,
            "mmsi": 1,
            "base_date_time": timestamp_at(60 * minute),
            "shape": wkb_point,
        }
        for broadcast_id, name, minute in rows
    ]
    layers = GeodatabaseLayers(
        *[
            make_table_df(spark, f"gdb_{name}", broadcasts * (name == "broadcasts"))
            for name in GeodatabaseLayers._fields
        ]
    )
    store = write_tree(tmp_path / "store", files)
    target = tmp_path / "table"

    result = integrate_sources(spark, target, store, layers)
    assert collect_tuples(
        result.positions,
        "base_date_time",
        "yyyymm",
        "origin_id",
        "lat",
        "lon",
        "n_copies",
    ) == [
        (timestamp_at(0), "202301", None, 1, 0, 2),
        (timestamp_at(60), "202301", None, 2, 1, 3),
        (timestamp_at(120), "202302", None, 0, 2, 1),
        (timestamp_at(420), "unknown", 2, 9, None, 2),
        (timestamp_at(480), "201105", 1, 9, None, 1),
    ]
    expected_counts = [
        ("201105", 3, 1),
        ("202301", 4, 2),
        ("202302", 1, 1),
        ("unknown", 1, 1),
    ]
    assert (
        collect_tuples(result.report, "yyyymm", "rows_read", "rows_kept")
        == expected_counts
    )
    assert (
        collect_column(result.damaged, "file_name") == ["cut.zip"]
        and "stray.zip" in caplog.text
    )
    assert (
        collect_column(
            integrate_sources(spark, target, layers=layers).positions, "source_label"
        )
        == ["geodatabase"] * 3
    )
    assert (
        collect_column(
            integrate_sources(spark, target, store).positions, "source_label"
        )
        == ["ais_archive"] * 3
    )
    with pytest.raises(ValueError):
        integrate_sources(spark, target)
