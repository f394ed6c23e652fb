"""Check that each streaming table matches a batch run over all input, despite late data and a replayed micro-batch."""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.naive import tracks as naive
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_positions_df,
    read_tree,
    make_reports,
    make_table_df,
    make_track,
    collect_tuples,
    make_random_track,
    write_tree,
    make_zip,
)
from wakeline import storage
from wakeline.jobs.organize import organize_store
from wakeline.operators.boxes import BOUNDS, Box
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.vessels import get_latest_fixes
from wakeline.streaming.files import ArchiveLoader, BoundingBoxLoader, LineDeduplicator
from wakeline.streaming.positions import BoundingBoxTraffic, LatestPositions
from wakeline.streaming.runner import FileListingStream, TriggerConfig
from wakeline.streaming.tracks import ReportingGaps, TimeSimplifiedTracks

SECONDS_PER_DAY = 86_400


def run_with_restart(job, input_dir, write_first_input, write_second_input):
    """Fail the job after it writes the second micro-batch but before Spark commits it, then restart it."""
    input_dir.mkdir(exist_ok=True)
    write_first_input()
    job.start(input_dir).awaitTermination()

    def write_and_fail(batch_df, batch_id):
        type(job).write_batch(job, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    write_second_input()
    job.write_batch = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.start(input_dir).awaitTermination()
    del job.write_batch
    job.start(input_dir).awaitTermination()
    return job.read()


@pytest.fixture(scope="module")
def reports():
    """Return two tracks that span midnight, a sparse track with one fix every 37 days, and some invalid rows."""
    sparse = [
        {
            "mmsi": 3,
            "lon": float(day),
            "lat": 0.0,
            "base_date_time": timestamp_at(day * SECONDS_PER_DAY),
        }
        for day in range(-150, 150, 37)
    ]
    invalid = [{"lon": 181.0, "lat": 91.0}, {"mmsi": None, "lon": 0.0, "lat": 0.0}, {}]
    return make_reports(
        make_random_track(150, seed=1)
        + make_random_track(150, seed=2, mmsi=2)
        + sparse
        + invalid
    )


@pytest.fixture
def feed(reports, tmp_path):
    shuffled = random.Random(0).sample(reports, len(reports))
    input_dir = tmp_path / "inbox"

    def make_writer(part):
        return lambda: pq.write_table(
            make_arrow_table("ais_positions", shuffled[part::2]),
            input_dir / f"{part}.parquet",
        )

    return lambda job: run_with_restart(job, input_dir, make_writer(0), make_writer(1))


@pytest.fixture(scope="module")
def tracks(reports):
    return naive.build_tracks(filter(naive.is_valid_fix, reports), "mmsi")


def test_latest_positions(spark, tmp_path, feed, tracks):
    assert_same_rows(
        feed(LatestPositions(spark, tmp_path)),
        [track[-1] | {"n_fixes": len(track)} for track in tracks],
    )


def test_time_simplified_tracks(spark, tmp_path, feed, tracks):
    expected = [fix for track in tracks for fix in naive.by_neighbours(track, 1e-3)]
    assert_same_rows(feed(TimeSimplifiedTracks(spark, tmp_path, 1e-3)), expected)


def test_reporting_gaps_in_long_tracks(spark, tmp_path, tiny_slices, feed, reports):
    assert_same_rows(feed(ReportingGaps(spark, tmp_path)), naive.find_gaps(reports))


def test_late_fix_rewrites_only_affected_vessel_bucket(spark, tmp_path):
    job = TimeSimplifiedTracks(spark, tmp_path, 1e-3)
    fleet = [make_track([(0, 0)], mmsi=mmsi)[0] for mmsi in range(20)]
    job.write_batch(make_positions_df(spark, fleet).select(*FIX_COLUMNS), 0)
    files_before = read_tree(tmp_path)
    job.write_batch(
        make_positions_df(spark, make_track([(1, 1)], mmsi=5)).select(*FIX_COLUMNS), 1
    )

    def get_buckets(paths):
        return {path.split("/")[1].rpartition("_")[2] for path in paths}

    assert (
        len(get_buckets(files_before)) > 4
        and len(get_buckets(files_before.keys() ^ read_tree(tmp_path).keys())) == 1
    )
    assert job.read().count() == 21


def test_latest_positions_writes_deltas_until_ring_buffer_wraps(spark, tmp_path):
    job = LatestPositions(spark, tmp_path, slots=2)
    rows = []
    written_mmsis = []
    for batch_id, mmsi in enumerate([1, 2, 3, 1]):
        rows += make_track([(batch_id, 0)], mmsi=mmsi)
        job.write_batch(
            get_latest_fixes(make_positions_df(spark, rows)).where(f"mmsi = {mmsi}"),
            batch_id,
        )
        written_mmsis.append(collect_column(job.table.read([batch_id % 2]), "mmsi"))
    assert written_mmsis == [[1], [2], [1, 2, 3], [1]]
    assert collect_tuples(job.read(), "mmsi", "lon", "n_fixes") == [
        (1, 3, 2),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_bounding_box_traffic(spark, tmp_path, feed, tracks):
    boxes_df = make_table_df(
        spark,
        "area_boxes",
        [{"box_id": 1, **dict(zip(BOUNDS, (-80, 30, -60, 50)))}, {"box_id": 2}],
    )
    fixes_in_box = [
        fix
        for track in tracks
        for fix in track
        if -80 <= fix["lon"] <= -60 and fix["lat"] >= 30
    ]
    by_hour = naive.group_rows(
        [
            fix | {"hour": fix["base_date_time"].replace(minute=0, second=0)}
            for fix in fixes_in_box
        ],
        "hour",
    )
    expected = [
        {
            "box_id": 1,
            "hour_start": hour,
            "n_fixes": len(fixes),
            "n_vessels": len({fix["mmsi"] for fix in fixes}),
            "mean_sog": sum(fix["sog"] for fix in fixes) / len(fixes),
        }
        for (hour,), fixes in by_hour.items()
    ]
    assert_same_rows(feed(BoundingBoxTraffic(spark, tmp_path, boxes_df)), expected)


@pytest.fixture
def feed_files(tmp_path):
    input_dir = tmp_path / "inbox"
    header = "MMSI,BaseDateTime,LAT,LON\n"
    timestamp = "2023-01-31T22:00:00"
    first_files = {
        "202301/a b.csv": f"{header}1,{timestamp},1,1\n2,{timestamp},5,5\n",
        "stray/c.csv": f"{header}3,{timestamp},1,1\n",
    }
    second_files = {
        "202301/d.csv": f"{header} 1,{timestamp},1,1\n\n",
        "201901/e.csv": f"{header}2,{timestamp},5,5\n4,{timestamp},0,0\n",
    }
    return lambda job: run_with_restart(
        job,
        input_dir,
        lambda: write_tree(input_dir, first_files),
        lambda: write_tree(input_dir, second_files),
    )


def test_bounding_box_loader(spark, tmp_path, feed_files):
    loaded_df = feed_files(BoundingBoxLoader(spark, tmp_path, Box(0, 0, 1, 1)))
    assert collect_tuples(loaded_df, "source_file", "mmsi") == [
        ("201901/e.csv", 4),
        ("202301/a b.csv", 1),
        ("202301/d.csv", 1),
    ]


def test_loads_files_with_hidden_or_special_character_names(spark, tmp_path):
    names = [
        "202301/.c.csv",
        "202301/_a.csv",
        "202301/_late/b.csv",
        "202301/ais_00:00 [1].csv",
    ]
    content = "MMSI,BaseDateTime,LAT,LON\n1,2023-01-31T22:00:00,1,1\n"
    input_dir = write_tree(
        tmp_path / "inbox", dict.fromkeys(names, content) | {"202301/empty.csv": ""}
    )
    job = BoundingBoxLoader(spark, tmp_path / "live", Box(0, 0, 1, 1))
    for _ in range(2):
        job.start(input_dir, TriggerConfig(files_per_batch=3)).awaitTermination()
    assert collect_tuples(job.read(), "source_file", "mmsi") == [
        (name, 1) for name in names
    ]


def test_deduplicates_lines(spark, tmp_path, feed_files):
    lines = collect_tuples(
        feed_files(LineDeduplicator(spark, tmp_path)), "yyyymm", "line_text"
    )
    assert [f"{month}/{line[0]}" for month, line in lines] == [
        "201901/2",
        "201901/4",
        "202301/1",
        "202301/2",
    ]


VALID_ARCHIVE = make_zip(
    ("a.csv", "MMSI,BaseDateTime\n1,2023-01-31T22:00:00\n\nx,y\n"),
    ("empty.csv", ""),
    ("a.txt", "text"),
)


def test_archive_loader(spark, tmp_path):
    store = tmp_path / "store"
    first_files = {"a.zip": VALID_ARCHIVE, "b.zip": "", "c.tmp": VALID_ARCHIVE}
    second_files = {"_d.zip": VALID_ARCHIVE}
    job = ArchiveLoader(
        spark,
        tmp_path,
        spark.createDataFrame(
            enumerate(first_files | second_files), ["archive_id", "archive"]
        ),
    )
    ledger_df = run_with_restart(
        job,
        store,
        lambda: write_tree(store, first_files),
        lambda: write_tree(store, second_files),
    )
    loaded = ("loaded", 2, 1, 2)
    failed = ("failed", 0, 0, 0)
    ignored = ("ignored", 0, 0, 0)
    outcomes = [loaded, failed, ignored, loaded]
    assert collect_tuples(ledger_df, *ledger_df.columns) == [
        (archive_id, *outcome) for archive_id, outcome in enumerate(outcomes)
    ]
    assert collect_tuples(job.positions.read(), "archive_id", "line_no") == [
        (0, 2),
        (3, 2),
    ]


def get_batch_sizes(table):
    return sorted(collect_column(table.read().groupBy("batch_id").count(), "count"))


def test_small_archives_are_batched_by_total_size(spark, tmp_path):
    store = write_tree(
        tmp_path / "store", {f"{i}.zip": VALID_ARCHIVE for i in range(1100)}
    )
    job = ArchiveLoader(spark, tmp_path / "live")
    job.start(store).awaitTermination()
    assert get_batch_sizes(job.ledger) == get_batch_sizes(job.positions) == [1100]
    assert (
        collect_tuples(job.read(), "status", "n_positions", "n_rejected")
        == [("loaded", 1, 2)] * 1100
    )


def test_small_csv_files_are_batched_by_total_size(spark, tmp_path):
    input_dir = write_tree(
        tmp_path / "inbox", {f"202301/{i}.csv": f"MMSI\n{i}\n" for i in range(1100)}
    )
    job = LineDeduplicator(spark, tmp_path / "live")
    job.start(input_dir).awaitTermination()
    assert get_batch_sizes(job.table) == [1100]


@pytest.mark.parametrize(
    "n_files, size_bytes, pace, expected",
    [
        (6000, 300_000, TriggerConfig(), [3000] * 2),
        (3000, 1 << 30, TriggerConfig(), [1000] * 3),
        (300_000, 0, TriggerConfig(), [150_000] * 2),
        (7, 1 << 30, TriggerConfig(files_per_batch=3), [1, 3, 3]),
    ],
)
def test_batch_sizes_depend_on_files_not_shuffle_partitions(
    spark, tmp_path, configure, n_files, size_bytes, pace, expected
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    listing_df = spark.range(n_files, numPartitions=1).withColumn(
        "size_bytes", lit(size_bytes)
    )
    batches = []
    stream = FileListingStream(spark, lambda: listing_df, ["id"])
    stream.start(
        lambda batch_df, _: batches.append(collect_column(batch_df, "id")),
        str(tmp_path),
        pace,
    ).awaitTermination()
    assert sorted(map(len, batches)) == expected
    assert sorted(sum(batches, [])) == list(range(n_files))


def test_valid_copy_of_corrupt_archive_is_loaded_exactly_once(spark, tmp_path):
    overwritten, corrupt_in_subdir, duplicated = (
        f"2023_AIS_2023_01_0{day}.zip" for day in (1, 2, 3)
    )
    corrupt_files = {
        overwritten: "",
        f"202301/{corrupt_in_subdir}": VALID_ARCHIVE[:-30],
    }
    valid_files = dict.fromkeys(
        [overwritten, corrupt_in_subdir, duplicated, f"202301/{duplicated}"],
        VALID_ARCHIVE,
    )
    store = tmp_path / "store"
    job = ArchiveLoader(spark, tmp_path / "live")
    run_with_restart(
        job,
        store,
        lambda: write_tree(store, corrupt_files),
        lambda: write_tree(store, valid_files),
    )
    organize_store(spark, store)
    job.start(store).awaitTermination()
    assert collect_tuples(job.read(), "status", "n_positions") == [("loaded", 1)] * 3
    assert collect_column(job.positions.read(), "archive_id") == collect_column(
        job.read(), "archive_id"
    )


def test_running_stream_does_not_reload_moved_archive(spark, tmp_path):
    name = "2023_AIS_2023_01_31.zip"
    job = ArchiveLoader(spark, tmp_path / "live")
    store = write_tree(tmp_path / "store", {})
    query = job.start(store, TriggerConfig(interval="1 second"))

    def get_statuses_after_two_triggers():
        initial_progress_count = len(query.recentProgress)
        while query.isActive and len(query.recentProgress) < initial_progress_count + 2:
            time.sleep(0.1)
        return collect_column(job.read(), "status")

    try:
        storage.write_file(str(store / name), [VALID_ARCHIVE], str(tmp_path))
        assert get_statuses_after_two_triggers() == ["loaded"]
        storage.move(str(store / name), str(store / "202301" / name))
        assert get_statuses_after_two_triggers() == ["loaded"] and query.isActive
    finally:
        query.stop()
