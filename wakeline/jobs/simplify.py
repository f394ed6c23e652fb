"""Simplify the vessel tracks in CSV files.

Positions are parsed once and shuffled once, range-partitioned by file and vessel. The task that simplifies a range
also writes it as one part of the sorted output. Only tracks too long for a single task need additional stages.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from wakeline.frames import for_each_row, repartition_for_tasks, union_all
from wakeline.functions.names import CSV_SUFFIX, add_filename_prefix
from wakeline.functions.text import join_fields, quote
from wakeline.operators import ranges, records
from wakeline.operators.measures import evaluate_tracks
from wakeline.operators.sequences import Sequences
from wakeline.operators.simplify import DEFAULT_THRESHOLD, Simplifier
from wakeline.operators.slicing import sample_rate
from wakeline.operators.tracks import filter_finite_fixes, tracks_of
from wakeline.problems import log_problems
from wakeline.schema import POSITION_COLUMNS, REPORT_KEY, STANDARD_HEADER
from wakeline.session import Location, checkpoint, materialize
from wakeline.settings import SLICE_ROWS
from wakeline.sinks.text_files import retire_stale_files, text_files, write_files
from wakeline.sources.csv_files import LINEAGE_COLUMNS, Files, FileScan, scan_files

# Column -> header name in a metrics file, in output order. A file has either exact or estimated distances.
METRIC_NAMES = {
    "sr": "SR",
    "llr": "LLR",
    "dtw": "DTW",
    "frechet": "Frechet",
    "dtw_estimate": "DTW_estimate",
    "frechet_estimate": "Frechet_estimate",
    "ased": "ASED",
    "mmsi": "mmsi",
    "length_origin": "length_origin",
    "point_origin": "point_origin",
    "ship_type": "ship_type",
}

_TRACK = ("dataset", "mmsi")
_TRACK_ORDER = ("base_date_time", *LINEAGE_COLUMNS)
_MIN_FIX_BYTES = len("1,2000-1-1 0:0:0,0,0")


@dataclass(frozen=True)
class SimplifyResult:
    """The retained positions, the per-track metrics (if requested), and the skipped files."""

    positions: DataFrame
    metrics: DataFrame | None
    skipped: DataFrame


def _output_name(prefix: str) -> Column:
    """Build the output file name. A merged month ``yyyymm=202301`` maps to the loadable ``202301/<prefix>202301.csv``."""
    stem = regexp_replace(
        regexp_replace("dataset", r"\Ayyyymm=([0-9]{6})\z", "$1/$1"), r"\.csv\z", ""
    )
    return add_filename_prefix(concat(stem, lit(CSV_SUFFIX)), prefix).alias("name")


def simplify_files(
    spark: SparkSession,
    paths: Files,
    destination: Location,
    algorithm: str = "vw",
    threshold: float = DEFAULT_THRESHOLD,
    with_metrics: bool = False,
    time_format: str = "text",
    exact_metrics: bool = True,
) -> SimplifyResult:
    """Simplify each vessel's track in each file and write ``<algorithm>_<name>``, sorted by vessel and time.

    Outputs have the 17 standard columns, with timestamps as ``text`` or ``epoch`` seconds. ``with_metrics`` also writes
    ``eval_<algorithm>_<name>`` with the metrics from :func:`wakeline.operators.measures.evaluate_tracks`.
    """
    simplifier = Simplifier(algorithm, threshold)
    position_line = records.format_position_line(time_format)
    scan = scan_files(spark, paths)
    skip_reason = coalesce(
        "error",
        when(
            isnull("header") | ~records.has_columns(*REPORT_KEY),
            "no MMSI or BaseDateTime column",
        ),
    )
    skipped_df = scan.files.select("source_file", skip_reason.alias("problem")).dropna()
    log_problems(skipped_df, "Not simplified")
    outputs_df = scan.files.groupBy("dataset").agg(
        F.sum(when(skip_reason.isNull(), col("size_bytes"))).alias("size")
    )
    outputs_df = checkpoint(outputs_df.withColumn("is_usable", isnotnull("size")))
    file_name = _output_name(f"{algorithm}_")
    max_bytes, n_collisions = outputs_df.agg(
        zeroifnull(F.max("size")), count("*") - count_distinct(file_name)
    ).first()
    if n_collisions:
        raise ValueError(
            "A merged month and a file would have the same output; simplify them to different places"
        )

    def finalize_file(file: dict) -> None:
        if file["is_usable"]:
            sink.join_pieces(file["name"], STANDARD_HEADER)
        else:
            sink.retire(file["name"])

    sorted_df = flag_sorted_fixes(
        build_file_tracks(scan, max_bytes), simplifier, only_kept=not with_metrics
    )
    with text_files(spark, destination) as sink:
        written_df = sink.adding_pieces(
            sorted_df,
            file_name,
            ranges.piece_number(),
            when(col("keep"), position_line),
        )
        flagged_df = materialize(
            written_df.select("dataset", *LINEAGE_COLUMNS, *POSITION_COLUMNS, "keep")
        )
        for_each_row(
            repartition_for_tasks(outputs_df.select(file_name, "is_usable"), "name"),
            finalize_file,
        )
    metrics_df = None
    if with_metrics:
        metrics_df = checkpoint(
            evaluate_tracks(tracks_of(flagged_df, _TRACK, _TRACK_ORDER), exact_metrics)
        )
        _write_metrics(
            metrics_df, outputs_df, destination, _output_name(f"eval_{algorithm}_")
        )
        metrics_df = metrics_df.withColumnRenamed("dataset", "source_file")
    return SimplifyResult(
        flagged_df.where("keep").drop("dataset", "keep"), metrics_df, skipped_df
    )


def build_file_tracks(scan: FileScan, max_dataset_bytes: int) -> Sequences:
    """Range-partition each dataset's tracks, sampling lines for the bounds unless the largest dataset fits one task."""
    spark = scan.files.sparkSession

    def parse_fixes(lines_df: DataFrame) -> DataFrame:
        return filter_finite_fixes(
            records.positions(lines_df, ["dataset", *LINEAGE_COLUMNS])
        )

    if (max_rows := max_dataset_bytes // _MIN_FIX_BYTES) <= 2 * SLICE_ROWS.of(spark):
        return ranges.partition_by_first_key(
            parse_fixes(scan.lines), _TRACK, _TRACK_ORDER, max_rows
        )
    sample_df = checkpoint(
        parse_fixes(scan.sample(sample_rate(spark))).select(*_TRACK, *_TRACK_ORDER)
    )
    return ranges.partition_by_range(
        parse_fixes(scan.lines), _TRACK, _TRACK_ORDER, sample_df
    )


def flag_sorted_fixes(
    tracks: Sequences, simplifier: Simplifier, only_kept: bool
) -> DataFrame:
    """Add the ``keep`` flag to range-partitioned tracks, with each output part sorted within a single partition."""
    if tracks.has_long_groups:
        # Short and long tracks are processed separately, and materializing is cheaper than parsing twice.
        tracks = replace(tracks.transform(materialize), are_long_groups_stored=True)
    parts = [
        ranges.sort_short_groups(tracks),
        *[tracks.long_groups()] * tracks.has_long_groups,
    ]
    return union_all(
        simplifier.flag(part).where(col("keep") | (not only_kept)).arranged().rows
        for part in parts
    )


def _write_metrics(
    metrics_df: DataFrame,
    outputs_df: DataFrame,
    destination: Location,
    file_name: Column,
) -> None:
    headers = {
        column: header
        for column, header in METRIC_NAMES.items()
        if column in metrics_df.columns
    }
    line = join_fields(
        quote(col(column)) if column == "ship_type" else col(column)
        for column in headers
    )
    retire_stale_files(
        outputs_df.where(~col("is_usable")).select(file_name), destination
    )
    files_df = outputs_df.where("is_usable").select(
        file_name, lit(",".join(headers.values())).alias("header")
    )
    write_files(
        metrics_df.select(file_name, "mmsi", line.alias("line_text")),
        files_df,
        destination,
        ["mmsi"],
    )
