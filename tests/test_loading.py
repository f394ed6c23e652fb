"""Tests for repeated writes to tables and databases, including recovery from injected failures."""

import struct
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tests.support import (
    timestamp_at,
    collect_column,
    get_executed_plan,
    make_positions_df,
    read_tree,
    make_table_df,
    make_track,
    collect_tuples,
    write_tree,
)
from wakeline.frames import create_local_df
from wakeline.jobs import load
from wakeline.jobs.filter import extract_boxes, filter_points, select_positions
from wakeline.jobs.legacy import NAMES_TABLE, export_layers, export_positions
from wakeline.jobs.load import MonthTable, load_months, with_month_stats
from wakeline.jobs.resends import LatestReportsTable, DailyTracksTable
from wakeline.jobs.sync import sync_table
from wakeline.operators.boxes import BOUNDS, Box
from wakeline.operators.months import MonthRange, month_grid
from wakeline.operators.simplify import Simplifier
from wakeline.problems import JobFailed
from wakeline.schema import LOADED_COLUMNS, LOADED_SCHEMA
from wakeline.sinks.jdbc import URL_ENV_VAR, JdbcDatabase
from wakeline.sinks.sqlite import SqliteDatabase
from wakeline.sinks.tables import Table, write_table
from wakeline.sources import csv_files
from wakeline.sources.tables import read_loaded_positions

HEADER = "MMSI,BaseDateTime,LAT,LON,VesselName\n"
LONG_NAME = "Ærø " * 9000
WINTER_LOAD_OPTIONS = {"years": (2023, 2023), "months": (1, 2), "wait_seconds": 0}


@pytest.fixture(params=["parquet", "sqlite", "jdbc"])
def target(request, spark, tmp_path, monkeypatch):
    if request.param == "jdbc":
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(tmp_path / "derby.log")
        )
        monkeypatch.setenv(
            URL_ENV_VAR, f"jdbc:derby:memory:{tmp_path.name};create=true"
        )
        return JdbcDatabase(spark)
    return (MonthTable if request.param == "parquet" else SqliteDatabase)(
        spark, tmp_path / "target"
    )


@pytest.fixture
def source(tmp_path):
    duplicate_lines = f"007,2023-01-31T22:00:00,1,2,{LONG_NAME}\n" * 2
    tree = {
        "202301/a.csv": f"{HEADER}{duplicate_lines}x,y\n",
        "202302/b.csv": f"{HEADER}8,2023-01-31T22:00:01\n",
    }
    return write_tree(tmp_path / "source", tree)


def test_month_grid_and_month_range_select_months():
    assert month_grid(2023, 2024, 1, 2) == ["202301", "202302", "202401", "202402"]
    assert month_grid(2023, 2024, 11, 2) == []
    winter = MonthRange("202212", "202302")
    assert [month in winter for month in ("202301", "202303", "202301_old")] == [
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError):
        MonthRange(last="2023")


def test_reload_overwrites_month_with_empty_input(spark, source, target):
    load_months(spark, source, target, **WINTER_LOAD_OPTIONS)
    write_tree(source, {"202302/b.csv": HEADER})
    report_df = with_month_stats(
        load_months(spark, source, target, **WINTER_LOAD_OPTIONS), target
    )
    stats = collect_tuples(
        report_df, "yyyymm", "status", "n_files", "n_rows", "first_time"
    )
    assert stats == [
        ("202301", "loaded", 1, 2, timestamp_at(0)),
        ("202302", "loaded", 1, 0, None),
    ]
    assert (
        collect_tuples(target.read(["202301"]), "mmsi", "sog", "imo", "vessel_name")
        == [(7, None, "", LONG_NAME)] * 2
    )


def test_replace_month_preserves_existing_data_on_failure(spark, source, target):
    load_months(spark, source, target, **WINTER_LOAD_OPTIONS)
    line_no = (
        when(col("id") < 7, col("id")).otherwise(raise_error("fault")).alias("line_no")
    )
    failing_df = spark.range(0, 8, 1, 4).select(line_no, lit("202301").alias("yyyymm"))
    with pytest.raises(Exception, match="fault"):
        target.replace_month(
            "202301",
            create_local_df(spark, [], LOADED_SCHEMA).unionByName(failing_df, True),
        )
    assert collect_column(target.read(["202301", "202302"]), "mmsi") == [7, 7, 8]


def test_sqlite_deduplicates_rows_from_retried_tasks(spark, source, tmp_path):
    database = SqliteDatabase(spark, tmp_path / "ais.db")
    load_months(spark, source, database, **WINTER_LOAD_OPTIONS)
    df = database.read(["202301"])
    database.replace_month("202301", df.union(df))
    assert database.read(["202301"]).count() == 2


def test_sqlite_preserves_nulls_empty_strings_and_large_integers(spark, tmp_path):
    database = SqliteDatabase(spark, tmp_path / "ais.db")
    max_bigint = 2**63 - 1
    values = [
        (max_bigint - 1, None, 0.0, ""),
        (max_bigint, max_bigint, None, None),
        (None, 0, 0.1, "Ærø\0"),
    ]
    df = create_local_df(
        spark, values, "line_no bigint, mmsi bigint, lat double, imo string"
    )
    database.replace_month(
        "202301",
        create_local_df(spark, [], LOADED_SCHEMA).unionByName(df, True).coalesce(1),
    )
    stored = database.read(["202301"]).collect()
    assert {(row.line_no, row.mmsi, row.lat, row.imo) for row in stored} == set(values)
    assert {
        row[name] for row in stored for name in LOADED_COLUMNS if name not in df.columns
    } == {None}


def test_load_shares_one_scan_across_months(spark, tmp_path, monkeypatch):
    line = "8,2023-01-31T22:00:01\n"
    scans = []
    scan_files = csv_files.scan_files
    tree = {
        f"{month}/{day}.csv": HEADER + line
        for month in ("202301", "yyyymm=202302")
        for day in range(4)
    }
    source = write_tree(tmp_path / "source", tree | {"202303/empty.csv": ""})
    table = MonthTable(spark, tmp_path / "table")

    def spy_scan_files(*args, **kwargs):
        scans.append(scan_files(*args, **kwargs))
        return scans[-1]

    monkeypatch.setattr(csv_files, "scan_files", spy_scan_files)
    report_df = with_month_stats(
        load_months(spark, source, table, (2023, 2023), (1, 4)), table
    )
    expected = [("202301", 4, 4), ("202302", 4, 4), ("202303", 1, 0), ("202304", 0, 0)]
    assert collect_tuples(report_df, "yyyymm", "n_files", "n_rows") == expected
    assert [scan.n_files for scan in scans] == [9]
    assert len(table.read().inputFiles()) <= scans[0].n_tasks


def test_unreadable_file_fails_only_its_month(spark, source, tmp_path, monkeypatch):
    def find_files_with_missing_path(session, root, months):
        files_df = find_files(session, root, months)
        missing_path = when(
            col("source_file") == "202301/a.csv", concat("path", lit(".lost"))
        )
        return files_df.withColumn("path", coalesce(missing_path, "path"))

    find_files = csv_files.find_files
    monkeypatch.setattr(csv_files, "find_files", find_files_with_missing_path)
    with pytest.raises(JobFailed) as exc_info:
        load_months(
            spark,
            source,
            MonthTable(spark, tmp_path / "table"),
            **WINTER_LOAD_OPTIONS,
            retries=0,
        )
    assert collect_tuples(exc_info.value.report, "yyyymm", "status") == [
        ("202301", "failed"),
        ("202302", "loaded"),
    ]


def test_retry_refreshes_file_listing(spark, source, tmp_path):
    class FailOnceTable(MonthTable):
        def replace_month(self, yyyymm, rows):
            if not (source / "202302/c.csv").exists():
                write_tree(source, {"202302/c.csv": f"{HEADER}9,2023-01-31T22:00:01\n"})
                raise OSError("fault")
            super().replace_month(yyyymm, rows)

    table = FailOnceTable(spark, tmp_path / "table")
    report_df = load.replace_months(
        spark, source, table, ["202302"], "label", retries=1, wait_seconds=0
    )
    assert collect_tuples(report_df, "attempts", "n_files") == [
        (2, 2)
    ] and collect_column(table.read(), "mmsi") == [8, 9]


def test_failed_month_is_retried_isolated_and_resumed(spark, source, tmp_path):
    class FailingJanuaryTable(MonthTable):
        def replace_month(self, yyyymm, rows):
            if yyyymm == "202301":
                raise OSError("fault")
            super().replace_month(yyyymm, rows)

    options = {
        **WINTER_LOAD_OPTIONS,
        "retries": 1,
        "journal": tmp_path / "journal",
        "resume": True,
    }
    with pytest.raises(JobFailed) as exc_info:
        load_months(
            spark, source, FailingJanuaryTable(spark, tmp_path / "table"), **options
        )
    assert collect_tuples(exc_info.value.report, "status", "attempts") == [
        ("failed", 2),
        ("loaded", 1),
    ]
    report_df = load_months(
        spark, source, MonthTable(spark, tmp_path / "table"), **options
    )
    assert collect_tuples(report_df, "yyyymm", "status") == [
        ("202301", "loaded"),
        ("202302", "skipped"),
    ]


def test_sync_reloads_only_changed_or_interrupted_months(
    spark, source, tmp_path, monkeypatch
):
    table_path = tmp_path / "table"
    original_files = read_tree(source)
    replace_month = MonthTable.replace_month
    sync_table(spark, source, table_path)
    january_files = read_tree(table_path / "yyyymm=202301")

    def replace_then_interrupt(*args):
        replace_month(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthTable, "replace_month", replace_then_interrupt)
        sync_table(spark, write_tree(source, {"202302/b.csv": HEADER}), table_path)
    crlf_files = {
        name: text.replace("\n", "\r\n") for name, text in original_files.items()
    }
    result = sync_table(spark, write_tree(source, crlf_files), table_path)
    assert collect_tuples(result.files, "change", "rows_before", "rows_after") == [
        ("same", 0, 1),
        ("same", 2, 2),
    ]
    assert collect_tuples(result.months, "yyyymm", "status") == [("202302", "loaded")]
    assert read_tree(table_path / "yyyymm=202301") == january_files


def test_sync_writes_each_month_without_sorting(spark, tmp_path, monkeypatch):
    line = "8,2023-01-31T22:00:01\n"
    plans = []
    replace_month = MonthTable.replace_month
    tree = {
        "202301/late/a.csv": f"{HEADER}{line}\n,\n{line}",
        "yyyymm=202302/b.csv": HEADER + line,
    }

    def spy_replace_month(table, yyyymm, rows):
        plans.append(get_executed_plan(rows.sortWithinPartitions("yyyymm")))
        replace_month(table, yyyymm, rows)

    monkeypatch.setattr(MonthTable, "replace_month", spy_replace_month)
    sync_table(spark, write_tree(tmp_path / "source", tree), tmp_path / "table")
    assert len(plans) == 2 and not any("Sort [yyyymm" in plan for plan in plans)
    stored_df = MonthTable(spark, tmp_path / "table").read()
    assert collect_tuples(stored_df, "yyyymm", "line_no") == [
        ("202301", 2),
        ("202301", 5),
        ("202302", 2),
    ]


def test_read_loaded_positions_assigns_report_ids_in_input_order(
    spark, source, tmp_path
):
    load_months(
        spark, source, MonthTable(spark, tmp_path / "table"), **WINTER_LOAD_OPTIONS
    )
    reports = collect_tuples(
        read_loaded_positions(spark, tmp_path / "table"), "report_id", "yyyymm", "mmsi"
    )
    assert reports == [(2, "202301", 7), (3, "202301", 7), (5, "202302", 8)]


def test_jdbc_requires_url_and_valid_table_name(spark, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    for options in (
        {},
        {"url": "jdbc:derby:memory:unused", "table": "positions; DROP"},
    ):
        with pytest.raises(ValueError):
            JdbcDatabase(spark, **options)


def test_table_preserves_unrelated_files_and_survives_failed_write(spark, tmp_path):
    table = Table(
        spark,
        write_tree(tmp_path, {"notes.txt": "mine"}),
        "id bigint, part bigint",
        "part",
    )
    table.replace(spark.range(2).withColumn("part", col("id")))
    with pytest.raises(PySparkException):
        table.replace(spark.range(2).withColumn("part", (1 / col("id")).cast("bigint")))
    assert collect_column(table.read(), "id") == [0, 1]
    table.replace(spark.range(1).withColumn("part", col("id")))
    assert collect_column(table.read(), "id") == [0]
    assert read_tree(tmp_path)["notes.txt"] == "mine"


def test_interrupted_update_is_completed_by_next_update(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path / "table", "id bigint, part bigint", "part")
    table.replace(spark.range(2).withColumn("part", col("id")))

    def interrupt_overwrite(*args):
        (tmp_path / "table/part=0").rename(tmp_path / "lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "put", interrupt_overwrite)
        table.update([0], lambda df: df.withColumn("id", col("id") + 10))
    table.update([1], lambda df: df.withColumn("id", col("id") + 20))
    assert collect_column(table.read(), "id") == [10, 21]


def test_select_positions_prunes_partitions_and_pushes_down_box_filter(spark, tmp_path):
    positions_df = make_positions_df(
        spark, make_track([(0, 0), (5, 5)]) + make_track([(0, 0)], yyyymm="202212")
    )
    selected_df = select_positions(
        write_table(positions_df, tmp_path, "yyyymm"),
        MonthRange(first="202301"),
        Box(0, 0, 1, 1),
    )
    assert collect_column(selected_df, "report_id") == [0]
    plan = get_executed_plan(selected_df)
    assert (
        "PartitionFilters: [isnotnull(yyyymm" in plan
        and "GreaterThanOrEqual(lon,0.0)" in plan
    )


def test_extract_boxes_removes_stale_output_for_empty_box(spark, tmp_path):
    bounds = {1: (0, 0, 1, 1), 2: (1, 1, 2, 2), 3: (2, 2, 0, 0)}
    boxes_df = make_table_df(
        spark,
        "area_boxes",
        [{"box_id": key, **dict(zip(BOUNDS, box))} for key, box in bounds.items()],
    )
    for point in ((1, 1), (0, 0)):
        report_df = extract_boxes(
            make_positions_df(spark, make_track([point])), boxes_df, tmp_path
        )
    assert collect_tuples(report_df, "box_id", "is_valid", "n_rows") == [
        (1, True, 1),
        (2, True, 0),
        (3, False, 0),
    ]
    assert {name.rpartition("/")[0] for name in read_tree(tmp_path, hidden=True)} == {
        "box_id=1/yyyymm=202301"
    }


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    rows = [
        (1, None),
        (1, ""),
        (1, "a\0b"),
        (1, "plain"),
        (1, "x" * 80),
        (2, "x" * 80 + "y"),
    ]
    written_df = write_table(
        create_local_df(spark, rows, "n int, name string"), tmp_path, "n", "name"
    )
    assert collect_tuples(written_df, "n", "name") == rows


def test_long_geodatabase_names_map_to_partition_directories(spark, tmp_path):
    name = "Zone" * 30
    row = {
        "broadcast_id": 1,
        "gdb_name": name,
        "mmsi": 1,
        "base_date_time": timestamp_at(0),
    }
    layers = [
        make_table_df(spark, f"gdb_{layer}", [row])
        for layer in ("broadcasts", "vessels", "voyages")
    ]
    exported = export_layers({"Vessel": layers[1]}, tmp_path / "layers").first()
    assert exported.dataset == f"{name}_Vessel" and read_tree(
        tmp_path / f"layers/dataset={exported.folder}"
    )
    export_positions(*layers, tmp_path / "positions")
    (mapping,) = pq.read_table(
        tmp_path / "positions" / NAMES_TABLE / "is_shortened=true"
    ).to_pylist()
    assert mapping["gdb_name"] == name and read_tree(
        tmp_path / f"positions/gdb_name={mapping['folder']}"
    )


def test_legacy_filter_writes_counters(spark, tmp_path):
    inside, outside = (struct.pack("<BIdd", 1, 1, coord, coord) for coord in (0.5, 9))
    shapes = [("a", inside), ("a", outside), ("a", None), ("b", inside[:-1])]
    broadcasts_df = make_table_df(
        spark,
        "gdb_broadcasts",
        [{"gdb_name": name, "shape": shape} for name, shape in shapes],
    )
    assert filter_points(broadcasts_df, Box(0, 0, 1, 1), tmp_path).kept.count() == 1
    counters = ("gdb_name", "rows_processed", "rows_kept", "rows_skipped")
    assert collect_tuples(spark.read.parquet(str(tmp_path)), *counters) == [
        ("a", 3, 1, 1),
        ("b", 1, 0, 1),
    ]


def make_resends_df(spark, *rows):
    defaults = {
        "mmsi": 1,
        "base_date_time": timestamp_at(0),
        "sent_at": timestamp_at(0),
        "resend_id": 1,
    }
    return make_table_df(spark, "ais_resends", [defaults | row for row in rows])


def test_merge_keeps_latest_resend_regardless_of_batch_order(spark, tmp_path):
    latest_reports = LatestReportsTable(spark, tmp_path)
    latest_reports.load(
        make_positions_df(
            spark,
            [
                {"sog": 1.0},
                {"sog": 2.0},
                {"base_date_time": timestamp_at(60)},
                {"mmsi": None},
            ],
        )
    )
    unmatched_row = {"resend_id": 2, "mmsi": 2, "sog": 3.0}
    null_key_row = {"resend_id": 3, "mmsi": None}
    newer_df = make_resends_df(
        spark, {"sent_at": timestamp_at(9)}, unmatched_row, null_key_row
    )
    older_df = make_resends_df(spark, {"resend_id": 4, "sog": 4.0})
    for name, batch_df in (
        ("newer", newer_df),
        ("older", older_df),
        ("newer", newer_df),
    ):
        latest_reports.merge(batch_df, name)
    assert collect_tuples(latest_reports.read(), "outcome", "sog") == [
        ("inserted", 3),
        ("kept", 2),
        ("updated", None),
    ]
    assert (
        latest_reports.keyless_positions.read().count()
        == latest_reports.keyless_resends.read().count()
        == 1
    )


def test_merge_scans_affected_partitions_once(
    spark, tmp_path, monkeypatch, either_scale
):
    latest_reports = LatestReportsTable(spark, tmp_path)
    rows_scanned = spark.sparkContext.accumulator(0)
    latest_reports.load(
        make_positions_df(
            spark,
            [{"base_date_time": timestamp_at(second)} for second in (0, 1, 2, 9000)],
        )
    )
    read = latest_reports.table.read

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        patch.setattr(
            latest_reports.table,
            "read",
            lambda days: read(days).mapInArrow(count_rows, read(days).schema),
        )
        latest_reports.merge(make_resends_df(spark, {}), "first")
    assert rows_scanned.value == 3
    assert collect_column(latest_reports.read(), "outcome") == [
        "kept",
        "kept",
        "kept",
        "updated",
    ]


def test_merge_handles_duplicates_null_keys_and_new_or_fully_updated_partitions(
    spark, tmp_path
):
    latest_reports = LatestReportsTable(spark, tmp_path)
    latest_reports.load(make_positions_df(spark, [{"sog": 1.0}]))
    latest_reports.merge(make_resends_df(spark, {"base_date_time": None}), "keyless")
    latest_reports.merge(
        make_resends_df(
            spark,
            *[{"resend_id": 2, "base_date_time": timestamp_at(9000), "sog": 2.0}] * 2,
        ),
        "new day",
    )
    latest_reports.merge(make_resends_df(spark, *[{"resend_id": 3}] * 2), "whole day")
    assert collect_tuples(latest_reports.read(), "resend_id", "outcome", "sog") == [
        (2, "inserted", 2),
        (3, "updated", None),
    ]
    assert collect_column(latest_reports.keyless_resends.read(), "batch") == ["keyless"]


def test_interrupted_merge_preserves_unchanged_rows(spark, tmp_path, monkeypatch):
    latest_reports = LatestReportsTable(spark, tmp_path)
    latest_reports.load(
        make_positions_df(spark, [{"sog": 1.0}, {"mmsi": 2, "sog": 2.0}])
    )

    def interrupt_overwrite(*args):
        (tmp_path / "reports/report_day=2023-01-31").rename(tmp_path / "lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(latest_reports.table, "put", interrupt_overwrite)
        latest_reports.merge(make_resends_df(spark, {"sog": 3.0}), "first")
    latest_reports.merge(make_resends_df(spark, {"sog": 3.0}), "first")
    assert collect_tuples(latest_reports.read(), "outcome", "sog") == [
        ("kept", 2),
        ("updated", 3),
    ]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    next_day_rows = make_track([(0, 0)], base_date_time=timestamp_at(9000))
    positions_df = make_positions_df(
        spark,
        make_track([(0, 0), (1, 0), (2, 0)])
        + make_track([(7, 7)], mmsi=2)
        + next_day_rows,
    )
    tracks = DailyTracksTable(spark, tmp_path, Simplifier())
    tracks.build(positions_df)
    unaffected_files = read_tree(tmp_path / "report_day=2023-02-01")
    for _ in range(2):
        tracks.refresh(
            positions_df,
            make_resends_df(
                spark, {"base_date_time": timestamp_at(60), "lon": 1.0, "lat": 1.0}
            ),
        )
    assert collect_tuples(tracks.read(), "is_refreshed", "lon") == [
        (False, 0),
        (False, 7),
        (True, 0),
        (True, 1),
        (True, 2),
    ]
    assert read_tree(tmp_path / "report_day=2023-02-01") == unaffected_files != {}


def test_export_finds_stale_layers_on_executors_and_keeps_other_geodatabases(
    spark, tmp_path, listed_here
):
    def export_and_list_partitions(vessel_gdbs, voyage_gdbs):
        names = {"Vessel": vessel_gdbs, "Voyage": voyage_gdbs}
        layers = {
            layer: create_local_df(
                spark, enumerate(names[layer]), "n int, gdb_name string"
            )
            for layer in names
        }
        export_layers(layers, tmp_path / "out")
        return sorted(
            {unquote(name.split("/")[0]) for name in read_tree(tmp_path / "out")}
        )

    export_and_list_partitions(["a", "b +%:/é", "c"], ["a", "b +%:/é"])
    remaining = export_and_list_partitions(["a", "b +%:/é"], ["a"])
    assert remaining == [
        f"dataset={name}"
        for name in ("a_Vessel", "a_Voyage", "b +%:/é_Vessel", "c_Vessel")
    ]
    assert not listed_here
