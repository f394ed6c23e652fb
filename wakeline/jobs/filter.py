"""Jobs that filter files and tables by bounding box."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when, zeroifnull

from wakeline.frames import for_each_row, repartition_for_tasks
from wakeline.functions.names import add_filename_prefix
from wakeline.kernels.batches import iter_complete_groups
from wakeline.operators import records, reports
from wakeline.operators.boxes import (
    BOUNDS,
    Box,
    filter_counters,
    filter_flags,
    is_valid_box,
    match_boxes,
)
from wakeline.operators.legacy import flatten_points
from wakeline.operators.months import MonthRange, month_grid
from wakeline.operators.sequences import Sequences
from wakeline.problems import log_report, log_problems
from wakeline.session import Location, checkpoint, qualify_path
from wakeline.sinks.tables import write_table
from wakeline.sinks.text_files import TextFileWriter, text_files
from wakeline.sources.csv_files import (
    LINEAGE_COLUMNS,
    SPLIT_KEYS,
    CsvScan,
    Files,
    FileScan,
    find_files,
    scan_files,
)

_COUNTERS = ("rows_processed", "rows_kept", "rows_skipped")


@dataclass(frozen=True)
class Filtered:
    """Result of a filter job: the rows inside the bounding box, and the row counts for each input."""

    kept: DataFrame
    report: DataFrame

    def totals(self) -> dict[str, int]:
        return _sum_counters(self.report).first().asDict()


def _sum_counters(report: DataFrame) -> DataFrame:
    return report.agg(*[zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS])


def _parse_coordinates(lines: DataFrame) -> DataFrame:
    return records.with_typed_columns(records.split_lines(lines), ["lat", "lon"])


def preview_filter(scan: CsvScan | FileScan, box: Box) -> DataFrame:
    """Return the per-file report of :func:`filter_files` as a dry run, without writing anything."""
    return reports.build_filter_report(
        _parse_coordinates(scan.lines),
        scan.files.select("source_file", "yyyymm", "error"),
        box,
    )


def filter_files(
    spark: SparkSession,
    paths: Files,
    destination: Location,
    box: Box,
    prefix: str = "",
    lon_column: str = "LON",
    lat_column: str = "LAT",
) -> Filtered:
    """Copy each file's header and the records inside the box, unchanged and in order, to a file of the same name.

    A file with no matching records produces no output, and any stale output from an earlier run is removed from the
    destination. Files are read once and lines are never shuffled. The files are re-read only if the caller evaluates
    the result's ``kept`` rows.
    """
    root = qualify_path(spark, destination)
    scan = scan_files(spark, paths, {"lon": lon_column, "lat": lat_column})
    if (
        not prefix
        and scan.files.where(
            col("path") == concat(lit(f"{root}/"), "source_file")
        ).count()
    ):
        raise ValueError(
            "The outputs would replace their inputs; choose another destination or a prefix"
        )
    output_name = add_filename_prefix(col("source_file"), prefix).alias("name")

    def finalize_file(file: dict) -> None:
        if file["has_output"]:
            writer.join_pieces(file["name"], file["header"])
        else:
            writer.retire(file["name"])

    with text_files(spark, root) as writer:
        split_counts = _write_filtered_splits(
            _parse_coordinates(scan.lines_by_split()).select("*", output_name),
            box,
            writer,
        )
        counters = split_counts.columns[1:]
        files = scan.files.select("source_file", "yyyymm", "error", "header")
        file_counts = split_counts.groupBy("source_file").agg(
            *[F.sum(counter).alias(counter) for counter in counters]
        )
        report = files.join(file_counts, "source_file", "left").fillna(0, counters)
        report = checkpoint(
            report.select(
                *files.columns, (col("rows_kept") > 0).alias("has_output"), *counters
            )
        )
        for_each_row(
            repartition_for_tasks(
                report.select(output_name, "header", "has_output"), "name"
            ),
            finalize_file,
        )
    log_report(_sum_counters(report), f"Filtered {scan.n_files} files")
    filtered_df = _parse_coordinates(scan.lines).where(
        records.is_well_formed() & box.holds()
    )
    return Filtered(
        filtered_df.select(
            *LINEAGE_COLUMNS, "lat", "lon", "line_text", "fields", "layout"
        ),
        report.drop("header"),
    )


def _write_filtered_splits(
    parsed_df: DataFrame, box: Box, writer: TextFileWriter
) -> DataFrame:
    """Write each split's matching lines as one part of the file ``name``, without a shuffle. Returns split counts."""
    flags = filter_flags(box, counted=records.is_well_formed()) | {
        "rows_malformed": col("is_malformed")
    }
    matching_text = when(flags["rows_kept"], col("line_text").cast("binary")).alias(
        "kept"
    )
    counters = list(flags)

    def write_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_groups(batches, SPLIT_KEYS):
            splits = table.select(["name", *SPLIT_KEYS]).take(offsets[:-1])
            for split, (start, end) in zip(splits.to_pylist(), pairwise(offsets)):
                writer.add_piece(
                    split["name"], split["split_no"], table["kept"][start:end]
                )
            counts = {
                name: np.add.reduceat(
                    table[name].to_numpy(), offsets[:-1], dtype=np.int64
                )
                for name in counters
            }
            yield from pa.table(
                {"source_file": splits["source_file"], **counts}
            ).to_batches()

    flag_cols = [
        coalesce(flag, lit(False)).alias(counter) for counter, flag in flags.items()
    ]
    schema = ", ".join(
        ["source_file string", *[f"{counter} bigint" for counter in counters]]
    )
    return parsed_df.select("name", *SPLIT_KEYS, matching_text, *flag_cols).mapInArrow(
        write_splits, schema
    )


def filter_months(
    spark: SparkSession,
    source: Location,
    destination: Location,
    box: Box,
    years: tuple[int, int],
    months: tuple[int, int] = (1, 12),
    **options: str,
) -> Filtered:
    """Run :func:`filter_files` on the selected month folders of each year. A missing month only logs a warning."""
    return filter_files(
        spark,
        find_files(spark, source, month_grid(*years, *months)),
        destination,
        box,
        **options,
    )


def filter_points(broadcasts: DataFrame, box: Box, report_table: Location) -> Filtered:
    """Filter legacy broadcasts to the points inside the box, skipping other geometry types.

    The row counts for each geodatabase are written to ``report_table``, partitioned by ``has_output``.
    """
    points = flatten_points(broadcasts)
    counts_df = points.groupBy("gdb_name").agg(*filter_counters(box, "x", "y"))
    report = write_table(
        counts_df.withColumn("has_output", col("rows_kept") > 0),
        report_table,
        "has_output",
    )
    return Filtered(points.where(box.holds("x", "y")), report)


def select_positions(table: DataFrame, months: MonthRange, box: Box) -> DataFrame:
    """Filter a table partitioned by ``yyyymm`` by month and box, using partition pruning and predicate pushdown."""
    return table.where(months.holds("yyyymm") & box.holds())


def extract_boxes(
    positions: DataFrame, boxes: DataFrame, destination: Location
) -> DataFrame:
    """Write the rows of each box to ``box_id=<id>/yyyymm=<month>`` in a single pass and return per-box statistics.

    Invalid boxes are reported and match no rows.
    """
    validated_boxes = boxes.withColumn("is_valid", is_valid_box())
    log_problems(
        validated_boxes.where(~col("is_valid")).select("box_id", *BOUNDS), "Invalid box"
    )
    # A large box can match most rows, so write its months in slices to limit skew.
    extracts = Sequences.of(
        match_boxes(positions, boxes).drop(*BOUNDS), ["box_id", "yyyymm"], ["report_id"]
    )
    written_df = write_table(
        extracts.gathered().to_frame(), destination, *extracts.keys
    )
    totals = written_df.groupBy("box_id").agg(*reports.position_aggregates())
    return (
        validated_boxes.select("box_id", "is_valid")
        .join(totals, "box_id", "left")
        .fillna(0, ["n_rows", "n_vessels"])
    )
