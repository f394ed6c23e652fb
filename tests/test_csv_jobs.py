"""Tests for the CSV directory jobs and their output files. All corrupted input is synthetic."""

import pytest

from tests.naive import tracks as naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_column,
    get_executed_plan,
    read_tree,
    make_reports,
    collect_tuples,
    make_random_track,
    write_tree,
)
from wakeline.jobs import clean, read
from wakeline.jobs.filter import filter_files, filter_months
from wakeline.jobs.load import MonthTable, load_months
from wakeline.jobs.simplify import build_file_tracks, flag_sorted_fixes, simplify_files
from wakeline.operators import records
from wakeline.operators.boxes import Box
from wakeline.operators.simplify import Simplifier
from wakeline.schema import STANDARD_HEADER
from wakeline.settings import SLICE_ROWS, SPLIT_BYTES
from wakeline.sinks.text_files import write_files
from wakeline.sources.csv_files import LINEAGE_COLUMNS, find_files, scan_directory

BOX = Box(-70, 40, -55, 50)
HEADER = "MMSI,BaseDateTime,LAT,LON"


def csv(*lines):
    return "".join(f"{line}\n" for line in lines)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    tree = {
        "202301/a [1] 100%.csv": f"{HEADER}\r\n007,2023-01-31T22:00:00,1,2\r\rx,2023-01-31T22:00:00,1,2",
        "202301/b.csv": b'LON,Extra,"LAT",MMSI,BaseDateTime,VesselName\n2,,1,8,2023-1-31 22:0:1,"A, \xff"\n',
        "202301/empty.csv": "",
        "202301/loud.CSV": csv(HEADER, "9,2023-01-31T22:00:00,1,2"),
    }
    positions_df = records.positions(
        scan_directory(spark, write_tree(tmp_path, tree)).lines, LINEAGE_COLUMNS
    )
    expected = [
        (7, timestamp_at(0), 1.0, 2.0, None, ""),
        (8, timestamp_at(1), 1.0, 2.0, None, "A, \ufffd"),
    ]
    assert (
        collect_tuples(
            positions_df, "mmsi", "base_date_time", "lat", "lon", "sog", "vessel_name"
        )
        == expected
    )
    assert "Python" not in get_executed_plan(
        positions_df
    ) and "hashpartitioning" not in get_executed_plan(positions_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(SPLIT_BYTES.name, 700)
    lines = [str(number) * (4000 if number == 50 else 1) for number in range(1, 2000)]
    scan = scan_directory(
        spark, write_tree(tmp_path, {"a.csv": csv(*lines), "b.csv": csv(*lines[:9])})
    )
    expected = [
        (name, *line)
        for name, end in (("a.csv", None), ("b.csv", 9))
        for line in enumerate(lines[1:end], 2)
    ]
    assert collect_tuples(scan.lines, *LINEAGE_COLUMNS, "line_text") == expected


def test_filter_preserves_text_and_order_and_reports_row_counts(
    spark, tmp_path, caplog
):
    rows_in_box = ["007,t,40,-70", '2,"a,b", 50.0 ,-55']
    dropped_rows = ["3,t,25,-80", "4,t,north,-60", "5,t,45", "6,t,45,-60,extra", " "]
    tree = {
        "202301/mixed.csv": csv(HEADER, rows_in_box[0], *dropped_rows, rows_in_box[1]),
        "202301/lower.csv": csv("lat,lon", "45,-60"),
        "202303/unasked.csv": csv(HEADER, *rows_in_box),
    }
    result = filter_months(
        spark,
        write_tree(tmp_path / "in", tree),
        tmp_path / "out",
        BOX,
        (2023, 2023),
        (1, 2),
    )
    assert read_tree(tmp_path / "out", hidden=True) == {
        "202301/mixed.csv": csv(HEADER, *rows_in_box)
    }
    report_columns = (
        "source_file",
        "rows_processed",
        "rows_kept",
        "rows_skipped",
        "rows_malformed",
    )
    assert collect_tuples(result.report, *report_columns) == [
        ("202301/lower.csv", 1, 0, 1, 0),
        ("202301/mixed.csv", 5, 2, 2, 1),
    ]
    assert result.totals() == {"rows_processed": 6, "rows_kept": 2, "rows_skipped": 3}
    assert "202302" in caplog.text


def test_filter_removes_stale_output_and_continues_after_missing_file(spark, tmp_path):
    source = write_tree(
        tmp_path / "in", {"a.csv": csv("Y,X", "45,-60"), "b.csv": csv("Y,X", "0,0")}
    )
    output = write_tree(tmp_path / "out", {"cut_b.csv": "stale", "notes.txt": "mine"})
    paths = dict(collect_tuples(find_files(spark, source), "source_file", "path")) | {
        "gone.csv": f"file:{source}/gone.csv"
    }
    result = filter_files(
        spark, paths, output, BOX, prefix="cut_", lon_column="X", lat_column="Y"
    )
    assert read_tree(output, hidden=True) == {
        "cut_a.csv": csv("Y,X", "45,-60"),
        "notes.txt": "mine",
    }
    assert list(read_tree(tmp_path / "_retired").values()) == ["stale"]
    assert collect_tuples(
        result.report.where("error IS NOT NULL"), "source_file", "rows_processed"
    ) == [("gone.csv", 0)]
    with pytest.raises(ValueError):
        filter_files(spark, paths, source, BOX)


def test_dedupe_in_place(spark, tmp_path):
    tree = {"a.csv": csv("h", " b", "a", "b\t", "", "h", "h", "A")}
    tree |= {"b.csv": "h\r\na", "empty.csv": "", "c.txt": "a\na\n"}
    report_df = clean.dedupe_files(spark, write_tree(tmp_path, tree)).report
    assert read_tree(tmp_path, hidden=True) == tree | {
        "a.csv": csv("h", " b", "a", "h", "A")
    }
    assert collect_tuples(report_df, *report_df.columns) == [
        ("a.csv", 7, 4, 3),
        ("b.csv", 1, 1, 0),
        ("empty.csv", 0, 0, 0),
    ]
    assert collect_column(
        clean.dedupe_files(spark, tmp_path).report, "duplicates_removed"
    ) == [0, 0, 0]


def test_dedupe_accepts_empty_directory_and_rejects_missing_directory(spark, tmp_path):
    assert clean.dedupe_files(spark, tmp_path).report.isEmpty()
    with pytest.raises(FileNotFoundError):
        clean.dedupe_files(spark, tmp_path / "missing")


def test_non_recursive_dedupe_skips_subdirectories(spark, tmp_path):
    tree = dict.fromkeys(["a.csv", "late/a.csv"], csv("h", 1, 1))
    clean.dedupe_files(spark, write_tree(tmp_path, tree), recursive=False)
    assert read_tree(tmp_path, hidden=True) == tree | {"a.csv": csv("h", 1)}


def test_large_file_is_written_in_parts_and_concatenated(spark, tmp_path, tiny_slices):
    lines_df = spark.range(300).selectExpr(
        "'a.csv' AS name", "id", "string(id) AS line_text"
    )
    write_files(
        lines_df,
        lines_df.selectExpr("name", "'h' AS header").limit(1),
        tmp_path,
        ["id"],
    )
    assert read_tree(tmp_path, hidden=True) == {"a.csv": csv("h", *range(300))}


def test_multi_split_input_produces_single_output_file(spark, tmp_path, configure):
    configure(SPLIT_BYTES.name, 200)
    rows = [f"{number % 150},{45 if number % 3 else 0},-60" for number in range(300)]
    rows_in_box = [row for row in rows if ",45," in row]
    source = write_tree(tmp_path / "in", {"a.csv": csv("MMSI,LAT,LON", *rows)})
    output = tmp_path / "out"
    result = filter_files(
        spark, find_files(spark, source), write_tree(output, {"a.csv": "earlier"}), BOX
    )
    assert read_tree(output, hidden=True) == {
        "a.csv": csv("MMSI,LAT,LON", *rows_in_box)
    }
    assert result.totals() == {
        "rows_processed": 300,
        "rows_kept": 200,
        "rows_skipped": 0,
    }

    write_tree(
        output,
        {"a.csv": csv("h", *[number // 2 for number in range(300)], *range(200))},
    )
    deduped = clean.dedupe_files(spark, output)
    assert read_tree(output, hidden=True) == {"a.csv": csv("h", *range(200))}
    assert collect_tuples(deduped.report, *deduped.report.columns) == [
        ("a.csv", 500, 200, 300)
    ]
    expected_line_numbers = list(enumerate([1, *range(2, 302, 2), *range(452, 502)], 1))
    assert (
        collect_tuples(deduped.lines, "new_line_no", "line_no") == expected_line_numbers
    )


def test_inputs_named_like_part_files_are_not_merged(spark, tmp_path):
    text = csv(
        HEADER, *[f"1,2023-01-31T22:0{minute}:00,0,{minute}" for minute in range(3)]
    )
    tree = dict.fromkeys(["202301/part-1-east.csv", "202301/part-2-west.csv"], text)
    source = write_tree(tmp_path / "in", tree)
    assert collect_column(
        clean.dedupe_files(spark, source).report, "source_file"
    ) == list(tree)
    assert read_tree(source, hidden=True) == tree
    result = simplify_files(
        spark, find_files(spark, source), tmp_path / "out", with_metrics=True
    )
    assert result.positions.count() == len(read_tree(tmp_path / "out")) == 4
    assert collect_column(result.metrics, "source_file") == list(tree)


def test_directories_are_listed_only_on_executors(spark, tmp_path, listed_here):
    tree = {
        f"{folder}{day}.csv": csv("h", 1)
        for folder in ("", "202301/", "202301/a/")
        for day in range(3)
    }
    source = write_tree(tmp_path, tree)
    assert collect_column(scan_directory(spark, source).lines, "source_file") == sorted(
        tree
    )
    assert scan_directory(spark, source, ["202301"]).n_files == 6 and not listed_here


def test_load_reads_special_file_names_and_skips_work_directories(spark, tmp_path):
    data_files = [
        "202301/.a.csv",
        "202301/_c*.csv",
        "202301/_late/b.csv",
        "202301/ais_00:00.csv",
    ]
    work_files = [
        "202301/_temporary/0/a.csv",
        f"202301/_draft-{'0' * 32}/a.csv",
        "202301/_retired/a.csv",
    ]
    source = write_tree(
        tmp_path / "in",
        dict.fromkeys(
            data_files + work_files, csv(HEADER, "1,2023-01-31T22:00:00,1,2")
        ),
    )
    table = MonthTable(spark, tmp_path / "table")
    report = load_months(spark, source, table, (2023, 2023), (1, 1)).first()
    assert collect_column(table.read(), "source_file") == data_files
    assert report.n_files == 4 and report.seconds > 0


def test_merged_months_can_be_deduplicated_and_simplified(spark, tmp_path):
    first_row = "1,2023-01-31T22:00:00,1,2"
    second_row = "1,2023-01-31T22:01:00,1,3"
    tree = {
        "202301/b.csv": csv(
            "LON,LAT,BaseDateTime,MMSI",
            "3,1,2023-01-31T22:01:00,1",
            "2,1,2023-01-31T22:00:00,1",
        ),
        "202301/a.csv": csv(HEADER, first_row, HEADER, "", '"unclosed'),
        "stray/c.csv": csv(HEADER, first_row),
    }
    source = write_tree(tmp_path / "in", tree)
    merged_dir = tmp_path / "merged"
    empty_fields = "," * 13
    for _ in range(2):
        lines_df = clean.merge_months(spark, source, merged_dir)
    expected = [
        first_row + empty_fields,
        second_row + empty_fields,
        first_row + empty_fields,
    ]
    assert collect_tuples(lines_df, "row_no", "line_text") == list(
        enumerate(expected, 1)
    )
    assert "".join(read_tree(merged_dir).values()).replace(
        f"{STANDARD_HEADER}\n", ""
    ) == csv(*expected)

    assert collect_column(
        clean.dedupe_files(spark, merged_dir).report, "duplicates_removed"
    ) == [1]
    assert not (tmp_path / "_retired").exists()
    assert (
        simplify_files(
            spark, find_files(spark, merged_dir), tmp_path / "out"
        ).positions.count()
        == 2
    )
    assert list(read_tree(tmp_path / "out")) == ["202301/vw_202301.csv"]


def test_merge_preserves_field_values(spark, tmp_path):
    lines = [",", '#1," a,""b"" "', '\\,back\\"slash', " 7\t,\u00a0"]
    source = write_tree(
        tmp_path / "in", {"202301/a.csv": csv("MMSI,VesselName", *lines)}
    )
    clean.merge_months(spark, source, tmp_path / "merged")
    source_df, merged_df = (
        read.read_position_files(spark, root) for root in (source, tmp_path / "merged")
    )
    assert_same_rows(merged_df.drop("source_file"), source_df)


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    timestamp = "2023-01-31T22:00:00"
    lines_by_reason = {
        "blank": "\t",
        "malformed": '1,"2"3',
        "bad_time": HEADER,
        "bad_mmsi": f"1.0,{timestamp},x,y",
    }
    lines_by_reason |= {
        "bad_coordinates": f"1,{timestamp},NaN,2",
        "out_of_range": f"1,{timestamp},91,181",
    }
    tree = {
        "a.csv": csv(HEADER, *lines_by_reason.values(), f"1,{timestamp},90,180"),
        "202301/b.csv": csv("MMSI", "1"),
    }
    rejected_df = clean.quarantine_lines(
        spark, write_tree(tmp_path / "in", tree), tmp_path / "good", tmp_path / "bad"
    )
    assert dict(
        collect_tuples(rejected_df, "reason", "line_text")
    ) == lines_by_reason | {"missing_columns": "1"}
    assert collect_column(spark.read.parquet(str(tmp_path / "good")), "line_no") == [8]


def test_simplify_writes_track_and_metrics_files(spark, tmp_path):
    collinear_rows = [
        f'10,2023-01-31T22:0{minute}:00,0,{minute},"7,0"' for minute in (2, 0, 1)
    ]
    tree = {
        "202301/a.csv": csv(
            f"{HEADER},VesselType",
            *collinear_rows,
            "9,2023-01-31 22:00:00,5,5",
            "9,never,5,5",
        ),
        "no_time.csv": csv("MMSI,LAT,LON", "1,2,3"),
    }
    paths = find_files(spark, write_tree(tmp_path / "in", tree))
    output = tmp_path / "out"
    result = simplify_files(
        spark,
        paths,
        write_tree(output, {"tdtr_no_time.csv": "stale"}),
        "tdtr",
        with_metrics=True,
    )
    assert collect_column(result.skipped, "source_file") == ["no_time.csv"]
    assert read_tree(output) == {
        "202301/tdtr_a.csv": csv(
            STANDARD_HEADER,
            "9,2023-01-31T22:00:00,5.0,5.0,,,,,,,,,,,,,",
            '10,2023-01-31T22:00:00,0.0,0.0,,,,,,,"7,0",,,,,,',
            '10,2023-01-31T22:02:00,0.0,2.0,,,,,,,"7,0",,,,,,',
        ),
        "202301/eval_tdtr_a.csv": csv(
            "SR,LLR,DTW,Frechet,ASED,mmsi,length_origin,point_origin,ship_type",
            "0.0,0.0,0.0,0.0,0.0,9,0.0,1,",
            f'{1 / 3},0.0,1.0,1.0,0.0,10,2.0,3,"7,0"',
        ),
    }
    simplify_files(spark, paths, output, "tdtr", time_format="epoch")
    assert (
        f"\n9,{timestamp_at(0).timestamp():.0f},5.0,"
        in read_tree(output)["202301/tdtr_a.csv"]
    )


def write_daily_files(root, track_sizes):
    """Write two time-ordered CSV files, each with one track per given size, and return the tracks by file name."""
    tracks_by_file, tree = {}, {}
    for day, name in enumerate(["a.csv", "b.csv"]):
        rows = [
            fix
            for mmsi, size in enumerate(track_sizes, 95)
            for fix in make_random_track(size, mmsi + day, mmsi=mmsi)
        ]
        rows = make_reports(sorted(rows, key=lambda fix: fix["base_date_time"]))
        tracks_by_file[name] = sorted(
            naive.build_tracks(rows, "mmsi"), key=lambda track: track[0]["mmsi"]
        )
        tree[name] = csv(HEADER, *map(line_of, rows))
    write_tree(root, tree)
    return tracks_by_file


def line_of(fix):
    return f"{fix['mmsi']},{fix['base_date_time']:%Y-%m-%dT%H:%M:%S},{fix['lat']},{fix['lon']}"


@pytest.mark.parametrize(("algorithm", "threshold"), [("vw", 2e-5), ("tdtr", 1e-3)])
def test_range_partitions_and_long_tracks_are_concatenated_in_mmsi_order(
    spark, tmp_path, configure, algorithm, threshold
):
    configure(SLICE_ROWS.name, 64)
    configure(SPLIT_BYTES.name, 5000)
    tracks_by_file = write_daily_files(
        tmp_path / "in", [*[12] * 15, 300, 250, 1, 2, 280, *[30] * 8]
    )
    simplify_files(
        spark,
        find_files(spark, tmp_path / "in"),
        tmp_path / "out",
        algorithm,
        threshold,
    )
    for name, text in read_tree(tmp_path / "out", hidden=True).items():
        expected_tracks = [
            naive.SIMPLIFIERS[algorithm](track, threshold)
            for track in tracks_by_file.pop(name.partition("_")[2])
        ]
        assert text == csv(
            STANDARD_HEADER,
            *[line_of(fix) + "," * 13 for track in expected_tracks for fix in track],
        )
    assert not tracks_by_file


@pytest.mark.parametrize("largest_bytes", [1000, 10**9], ids=["small_files", "sampled"])
def test_short_tracks_are_shuffled_and_sorted_once_without_materialization(
    spark, tmp_path, largest_bytes
):
    write_daily_files(tmp_path, [20] * 5)
    tracks = build_file_tracks(scan_directory(spark, tmp_path), largest_bytes)
    for algorithm in ("vw", "tdtr"):
        plan = get_executed_plan(
            flag_sorted_fixes(tracks, Simplifier(algorithm), only_kept=True)
        )
        assert (
            plan.count("hashpartitioning") == plan.count("Sort [") == 1
            and "parquet" not in plan
        )
