"""Tests for downloading, organizing, extracting and ingesting archives. All corrupt archives here are synthetic."""

import io
from contextlib import suppress
from functools import partial
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from zstandard import ZstdCompressionParameters, ZstdCompressor, compress

from tests.support import (
    collect_column,
    get_executed_plan,
    read_tree,
    make_table_df,
    collect_tuples,
    write_tree,
    make_zip,
)
from wakeline import storage
from wakeline.frames import create_local_df
from wakeline.jobs import download, extract, ingest, organize, read
from wakeline.operators.boxes import Box
from wakeline.operators.months import MonthRange
from wakeline.operators.simplify import Simplifier
from wakeline.problems import JobFailed
from wakeline.sources import archives, lines, one_pass, unpacking

HEADER = "MMSI,BaseDateTime,LAT,LON\n"


def make_track_csv(*minutes, lat=0):
    return HEADER + "".join(
        f"1,2024-01-01T00:{minute:02}:00,{lat},{minute}\n" for minute in minutes
    )


@pytest.mark.parametrize("size", [1, 2, 100])
def test_splits_lines_with_mixed_endings_across_chunks(size):
    content = "a\r\né\r\rb\n".encode() + b"\xff"
    chunks = [content[start : start + size] for start in range(0, len(content), size)]
    blocks = [
        lines.build_line_blocks(part, 1)[0]["lines"].flatten().to_pylist()
        for part in lines.align_chunks_to_lines(chunks)
    ]
    assert [line.decode() for block in blocks for line in block] == [
        "a",
        "é",
        "",
        "b",
        "\ufffd",
    ]


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    def raise_timeout(path):
        raise TimeoutError(path)

    monkeypatch.setattr(storage, "open_file", raise_timeout)
    with pytest.raises(unpacking.StorageReadError):
        unpacking.list_members({"path": "a.zip", "file_name": "a.zip"})


def test_download_resumes_and_reports_failures(spark, tmp_path):
    html = "".join(
        f'<a href="{name}">'
        for name in ("held.zip", "filed.zip", "sub/empty.zip", "late one.zip")
    )
    site = write_tree(
        tmp_path / "site",
        {"2024/index.html": html, "2024/held.zip": "new", "2024/sub/empty.zip": "new"},
    )
    existing_files = {
        "feed_id=7/2024_held.zip": "old",
        "feed_id=7/202401/2024_filed.zip": "old",
    }
    store = write_tree(
        tmp_path / "store", existing_files | {"feed_id=7/2024_empty.zip": ""}
    )
    feeds_df = create_local_df(
        spark, [(7, f"{site.as_uri()}/")], "feed_id bigint, base_url string"
    )
    pages_df = download.fetch_index_pages(feeds_df, (2023, 2024), wait_seconds=0)
    assert collect_column(pages_df.where("error IS NOT NULL"), "index_year") == [2023]

    with pytest.raises(JobFailed) as exc_info:
        download.fetch_archives(pages_df, store, (2023, 2024), wait_seconds=0)
    statuses = collect_tuples(exc_info.value.report, "target", "status")
    assert statuses == [("2024_empty.zip", "fetched"), ("2024_late one.zip", "failed")]
    assert read_tree(store, hidden=True) == existing_files | {
        "feed_id=7/2024_empty.zip": "new"
    }

    write_tree(site, {"2024/late one.zip": "new"})
    assert collect_column(
        download.fetch_archives(pages_df, store, (2023, 2024)), "target"
    ) == ["2024_late one.zip"]


def test_new_manifest_lists_only_missing_archives(spark, tmp_path):
    page = {
        "page_id": 1,
        "feed_id": 1,
        "base_url": "site/",
        "index_year": 2024,
        "html": "<a href=a.zip>",
    }
    existing_file = {
        "feed_id": 1,
        "folder": "",
        "file_name": "2024_a.zip",
        "size_bytes": 1,
    }
    pages_df = make_table_df(spark, "index_pages", [page])
    listing_df = make_table_df(spark, "download_listing", [existing_file])
    full_manifest_df = download.plan_downloads(
        pages_df, listing_df, tmp_path, (2024, 2024), include_held=True
    )
    assert collect_column(full_manifest_df, "url") == ["site/2024/a.zip"]
    assert download.plan_downloads(
        pages_df, listing_df, tmp_path, (2024, 2024)
    ).isEmpty()


def test_organize_moves_matched_files_without_overwriting(spark, tmp_path):
    unmoved_files = {"other.zip": "?", "notes.txt": ""}
    unmoved_files |= {
        "2024_AIS_2024_02_01.zip": "new",
        "202402/2024_AIS_2024_02_01.zip": "old",
    }
    routes_df = organize.organize_store(
        spark,
        write_tree(tmp_path, unmoved_files | {"2025_AIS_2024_01_31.zip": "moved"}),
    )
    assert collect_column(routes_df, "status") == ["routed", "routed", "unmatched"]
    assert read_tree(tmp_path) == unmoved_files | {
        "202401/2025_AIS_2024_01_31.zip": "moved"
    }
    with pytest.raises(FileNotFoundError):
        organize.organize_store(spark, tmp_path / "missing")


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extraction_is_atomic_per_archive(spark, tmp_path):
    corrupt_files = {
        "202401/checksum.zip": make_zip(
            ("fine.csv", "fine"), ("hit.csv", "content")
        ).replace(b"content", b"CONTENT"),
        "202401/cut.csv.zst": compress(b"whole\n") + compress(b"cut off\n")[:-2],
        "202401/trailing.csv.zst": compress(b"whole\n") + b"more",
        "202401/empty.zip": b"",
    }
    valid_files = {
        "202401/a.zip": make_zip(
            ("day.csv", "first"),
            ("day.csv", "again"),
            ("../../up.txt", "inside"),
            ("folder/", ""),
        ),
        "202402/b.csv.zst": compress(b"two ") + compress(b"frames"),
        "202402/no_members.zip": make_zip(),
        "202403/unasked.zip": make_zip(("day.csv", "")),
    }
    store = write_tree(tmp_path / "store", corrupt_files | valid_files)
    output_dir = tmp_path / "mirror"
    for _ in range(2):
        with pytest.raises(JobFailed) as exc_info:
            extract.extract_archives(spark, store, output_dir, last_month="202402")
    assert collect_column(
        exc_info.value.report.where("status = 'failed'"), "archive"
    ) == sorted(corrupt_files)
    assert read_tree(output_dir, hidden=True) == {
        "202401/a.zip.d/day.csv": "first",
        "202401/a.zip.2.d/day.csv": "again",
        "202401/a.zip.d/up.txt": "inside",
        "202402/b.csv.zst.d/b.csv": "two frames",
    }


def test_reads_archives_without_extracting_to_disk(spark, tmp_path):
    csv_bytes = make_track_csv(0, 1).encode()
    valid_files = {"a.zip": make_zip(("a/", ""), ("a/b.csv", "h\r\n\rx"))}
    valid_files |= {"day.csv.zst": compress(csv_bytes[:40]) + compress(csv_bytes[40:])}
    write_tree(
        tmp_path,
        valid_files
        | {
            "cut.csv.zst": compress(csv_bytes) + compress(csv_bytes)[:-1],
            "page.zip": "<html>",
        },
    )
    actual = collect_tuples(
        read.read_zip_lines(spark, tmp_path), "member_no", "line_no", "line_text"
    )
    assert actual == [(2, 1, "h"), (2, 2, ""), (2, 3, "x")]
    assert collect_tuples(
        read.read_zst_positions(spark, tmp_path), "file_name", "lon"
    ) == [("day.csv", 0), ("day.csv", 1)]


def test_oversized_member_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", 8)
    monkeypatch.setattr(archives, "_SHARED_MEMBER_BYTES", 0)
    monkeypatch.setattr(lines, "BUNDLE_LINES", 1)
    write_tree(
        tmp_path,
        {
            "a.zip": make_zip(
                ("large.csv", make_track_csv(*range(60))),
                ("small.csv", make_track_csv(0)),
            )
        },
    )
    archives_df = archives.find_archives(spark, tmp_path)
    for df in (
        archives.read_data_lines(archives.inspect_archives(archives_df), ["member"]),
        one_pass.SinglePassScan(archives_df).lines,
    ):
        partition_sizes = collect_column(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
            "count",
        )
        assert sum(partition_sizes) == 61 and max(partition_sizes) < 20


def test_native_spark_reader_matches_python_decompression(spark, tmp_path):
    content = f"\ufeffName,{HEADER}".replace("LON", "LON,VesselName").encode()
    content += b"\r\n,1,2024-01-01T00:00:00,1,2,a\xff\xe2\x82\rbad\n,2,2024-01-01T00:01:00,3,4,\xc3\xa9\xed\xa0\x80"
    skippable_frame = b"\x50\x2a\x4d\x18\x01\0\0\0x"
    native_files = {
        "a b+c%20[1]é.csv.zst": compress(content),
        "_x/none.csv.zst": compress(b""),
    }
    native_files |= {
        f"{day}.csv.zst": compress(content[:70])
        + skippable_frame
        + compress(content[70:])
        for day in range(9)
    }
    large_window_compressor = ZstdCompressor(
        compression_params=ZstdCompressionParameters(window_log=28)
    ).compressobj()
    fallback_files = dict.fromkeys(
        ["_a.csv.zst", ".b.csv.zst", "c:d.csv.zst"], compress(content)
    )
    fallback_files |= {
        "wide.csv.zst": large_window_compressor.compress(content)
        + large_window_compressor.flush()
    }
    assert read.read_zst_positions(spark, tmp_path).isEmpty()
    assert "Arrow" not in get_executed_plan(
        read.read_zst_positions(spark, write_tree(tmp_path, native_files))
    )
    positions_df = read.read_zst_positions(spark, write_tree(tmp_path, fallback_files))
    rows = [(3, "a\ufffd\ufffd"), (5, "é\ufffd\ufffd\ufffd")]
    expected = [
        (name, *row)
        for name in sorted(native_files | fallback_files)
        if "none" not in name
        for row in rows
    ]
    assert collect_tuples(positions_df, "archive", "line_no", "vessel_name") == expected


@pytest.mark.parametrize(
    "job",
    [
        extract.extract_archives,
        partial(ingest.archives_to_table, years=(2024, 2024)),
        partial(ingest.archives_to_simplified_table, months=MonthRange()),
    ],
    ids=["extract", "ingest", "refine"],
)
def test_archives_are_read_once_and_corrupt_ones_leave_no_output(
    spark, tmp_path, monkeypatch, job
):
    def open_and_log(path):
        with open(tmp_path / "opened", "a") as log:
            print(path.rpartition("/")[2], file=log)
        return pa.OSFile(path.removeprefix("file:"))

    monkeypatch.setattr(storage, "open_file", open_and_log)
    monkeypatch.setattr(one_pass, "HELD_BACK_BYTES", 0)
    partly_corrupt_zip = make_zip(
        ("fine.csv", make_track_csv(7)), ("hit.txt", "content")
    ).replace(b"content", b"CONTENT")
    files = {
        "202401/a.zip": make_zip(
            ("a.csv", make_track_csv(0)), ("b.csv", make_track_csv(1))
        ),
        "202401/b.zip": partly_corrupt_zip,
    }
    files |= {
        "202402/c.csv.zst": compress(make_track_csv(2).encode()),
        "202403/d.zip": partly_corrupt_zip,
    }
    with suppress(JobFailed):
        job(spark, write_tree(tmp_path / "store", files), tmp_path / "out")
    assert sorted((tmp_path / "opened").read_text().split()) == [
        "a.zip",
        "b.zip",
        "c.csv.zst",
        "d.zip",
    ]
    output_files = read_tree(tmp_path / "out", hidden=True)
    assert not any("draft" in name or "202403" in name for name in output_files)
    if job is extract.extract_archives:
        assert list(output_files.values()) == [
            make_track_csv(0),
            make_track_csv(1),
            make_track_csv(2),
        ]
    else:
        assert collect_column(spark.read.parquet(str(tmp_path / "out")), "lon") == [
            0,
            1,
            2,
        ]


def test_ingest_rerun_overwrites_only_selected_partitions(spark, tmp_path):
    files = {
        "2024_AIS_2024_01_01.zip": make_zip(
            ("a.csv", make_track_csv(0, 1)), ("a.txt", make_track_csv(2))
        ),
        "202402/b.csv.zst": compress(make_track_csv(3).encode()),
        "202402/broken.zip": "no archive",
        "202301/earlier.zip": make_zip(("a.csv", make_track_csv(4))),
    }
    store = write_tree(tmp_path / "store", files)
    table_path = tmp_path / "table"
    for years in ((2023, 2024), (2024, 2024)):
        result = ingest.archives_to_table(spark, store, table_path, years)
    assert collect_tuples(result.positions, "yyyymm", "lon") == [
        ("202401", 0),
        ("202401", 1),
        ("202402", 3),
    ]
    assert collect_column(result.damaged, "file_name") == ["broken.zip"]
    assert spark.read.parquet(str(table_path)).count() == 4


def test_stage_row_counts_with_and_without_optional_stages(spark, tmp_path):
    members = [
        ("a.csv", make_track_csv(0, 1, 2)),
        ("b.csv", make_track_csv(2, 3)),
        ("far.csv", make_track_csv(4, lat=50)),
    ]
    store = write_tree(tmp_path / "store", {"202401/a.zip": make_zip(*members)})
    table_path = tmp_path / "table"
    stage_options = {"box": Box(0, 0, 9, 9), "simplifier": Simplifier()}
    result = ingest.archives_to_simplified_table(
        spark, store, table_path, MonthRange(), **stage_options
    )
    assert result.stage_rows == {
        "extract": 6,
        "filter": 5,
        "dedupe": 4,
        "simplify": 2,
        "load": 2,
    }
    assert collect_column(result.positions, "lon") == [0, 3]
    passthrough_result = ingest.archives_to_simplified_table(
        spark, store, table_path, MonthRange(), dedupe=False
    )
    assert passthrough_result.stage_rows == {"extract": 6, "load": 6}
    empty_result = ingest.archives_to_simplified_table(
        spark, store, table_path, MonthRange("202402"), **stage_options
    )
    assert set(empty_result.stage_rows.values()) == {0}


def mock_urlopen(monkeypatch, *side_effects):
    """Patch ``urlopen`` to replay ``side_effects`` in order, each an exception or a (body, Content-Length) pair."""
    pending = list(side_effects)

    def urlopen(url, timeout):
        if isinstance(side_effect := pending.pop(0), Exception):
            raise side_effect
        response = io.BytesIO(side_effect[0])
        response.headers = {"Content-Length": side_effect[1]}
        return response

    monkeypatch.setattr(download, "urlopen", urlopen)
    return pending


def make_http_error(status):
    return HTTPError("https://example.org/a.zip", status, "made up", {}, None)


@pytest.mark.parametrize(
    ("answers", "n_unused", "error"),
    [
        pytest.param(
            [make_http_error(503), make_http_error(429), (b"ab", 3), (b"abc", 3)],
            0,
            None,
            id="passing faults",
        ),
        pytest.param(
            [make_http_error(404), (b"abc", 3)], 1, "404", id="a lasting fault"
        ),
        pytest.param(
            [TimeoutError(), *[(b"ab", 3)] * 4],
            1,
            "got 2 of 3 bytes",
            id="always cut off",
        ),
    ],
)
def test_retries_only_transient_errors_up_to_limit(
    tmp_path, monkeypatch, answers, n_unused, error
):
    unused_responses = mock_urlopen(monkeypatch, *answers)

    def transfer():
        return storage.write_file(
            str(tmp_path / "a.zip"), download._download("https://example.org/a.zip")
        )

    result = download._transfer_with_retries(
        transfer, "size_bytes", retries=3, wait_seconds=0
    )
    assert len(unused_responses) == n_unused
    assert (
        error in result["error"][0]
        if error
        else result == {"size_bytes": [3], "error": [None]}
    )
    assert read_tree(tmp_path, hidden=True) == ({} if error else {"a.zip": "abc"})
