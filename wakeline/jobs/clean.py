"""Jobs that merge, deduplicate and validate directory trees of CSV files."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    lpad,
    transform,
    unhex,
    when,
    zeroifnull,
)

from wakeline import storage
from wakeline.frames import expand_rows, for_each_row, repartition_for_tasks
from wakeline.functions.text import join_fields, quote
from wakeline.operators import records
from wakeline.operators.dedupe import distinct_lines
from wakeline.operators.sequences import Sequences
from wakeline.problems import log_report
from wakeline.schema import HEADER_NAMES, POSITION_COLUMNS
from wakeline.session import Location, checkpoint, materialize
from wakeline.sinks.tables import CsvDatasets, sort_for_write, write_table
from wakeline.sinks.text_files import TextFileWriter, text_files
from wakeline.sources.csv_files import (
    DATASET_MARKER,
    LINEAGE_COLUMNS,
    SPLIT_KEYS,
    FileScan,
    find_files,
    read_split,
    scan_files,
    scan_directory,
    decode_line_text,
)
from wakeline.sources.lines import split_lines


def merge_months(
    spark: SparkSession, source: Location, destination: Location
) -> DataFrame:
    """Merge the records of each month folder into one CSV dataset ``yyyymm=<month>`` with the standard header.

    Fields are matched by header name and otherwise unchanged; repeated headers are dropped. Returns the merged lines
    as ``yyyymm``, ``row_no`` and ``line_text``. A marker file tells other jobs to read each dataset as a single file.
    """
    lines = scan_directory(spark, source).lines.where(
        isnotnull("yyyymm") & ~col("repeats_header")
    )
    parsed_df = records.with_text_columns(
        records.split_lines(lines).where(records.is_well_formed())
    )
    merged_df = materialize(
        parsed_df.select("yyyymm", *LINEAGE_COLUMNS, *POSITION_COLUMNS)
    )
    sorted_df = (
        sort_for_write(merged_df, "yyyymm", *LINEAGE_COLUMNS)
        .drop(*LINEAGE_COLUMNS)
        .withColumnsRenamed(HEADER_NAMES)
    )
    datasets = CsvDatasets(spark, destination, sorted_df.schema, "yyyymm")
    datasets.replace(sorted_df)
    for folder in datasets.stored_values().values():
        storage.write_file(f"{datasets.path}/{folder}/{DATASET_MARKER}", [])
    csv_line = join_fields(quote(col(column)) for column in POSITION_COLUMNS)
    numbered = Sequences.of(
        merged_df.withColumn("line_text", csv_line), ["yyyymm"], LINEAGE_COLUMNS
    ).numbered("row_no")
    return numbered.rows.select("yyyymm", "row_no", "line_text")


@dataclass(frozen=True)
class Deduplicated:
    """Result of :func:`dedupe_files`.

    ``report`` has the counts of lines read, written and removed per file. ``lines`` has the retained lines, including
    headers, with their old and new line numbers.
    """

    report: DataFrame
    lines: DataFrame


def dedupe_files(
    spark: SparkSession, directory: Location, recursive: bool = True
) -> Deduplicated:
    """Remove blank and duplicate lines in place from each CSV file in a directory, and below it if ``recursive``.

    Files are deduplicated independently, except that the part files of a month from :func:`merge_months` count as one
    file. Headers, first occurrences and line order are preserved. A file is replaced only once its cleaned copy is
    complete, and is not rewritten if there is nothing to remove. The line text is shuffled once, for comparison; only
    line numbers are sent back to the tasks that rewrite the files.
    """
    scan = scan_files(spark, find_files(spark, directory, recursive=recursive))
    lines = scan.lines_by_split().select("dataset", *SPLIT_KEYS, "line_no", "line_text")
    retained_by_split = materialize(
        distinct_lines(lines, ["dataset"], [*SPLIT_KEYS, "line_no"])
        .groupBy(*SPLIT_KEYS)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            count_if(~col("is_blank")).alias("n_kept"),
            collect_list(when(~col("is_blank"), col("line_no"))).alias("kept"),
        )
    )
    dataset_window = Window.partitionBy("dataset")
    file_window = Window.partitionBy("dataset", "source_file").orderBy("split_no")
    rows_read, rows_written = (
        zeroifnull(F.sum(count_col).over(dataset_window))
        for count_col in ("n_copies", "n_kept")
    )
    totals = {
        "rows_read": rows_read,
        "rows_written": rows_written,
        "duplicates_removed": rows_read - rows_written,
    }
    splits = scan.numbered_splits().join(
        retained_by_split.drop("kept"), list(SPLIT_KEYS), "left"
    )
    splits = checkpoint(
        splits.withColumns(
            totals | {"kept_before": F.sum("n_kept").over(file_window) - col("n_kept")}
        )
    )

    first_splits = splits.where(col("split_no") == 0)
    with text_files(spark, directory) as writer:
        retained_lines = materialize(
            _write_deduplicated_splits(
                scan,
                splits.join(
                    retained_by_split.select(*SPLIT_KEYS, "kept"), list(SPLIT_KEYS)
                ),
                writer,
            )
        )
        changed_files = first_splits.where(col("duplicates_removed") > 0).select(
            col("source_file").alias("name"), "header"
        )
        for_each_row(
            repartition_for_tasks(changed_files, "name"),
            lambda file: writer.join_pieces(**file),
        )

    by_dataset = scan.files.join(
        first_splits.select("source_file", *totals), "source_file", "left"
    ).groupBy("dataset")
    report = by_dataset.agg(
        *[zeroifnull(F.max(name)).alias(name) for name in totals]
    ).toDF("source_file", *totals)
    log_report(report, "Deduplicated")
    return Deduplicated(
        report,
        retained_lines.union(
            first_splits.select("source_file", lit(1), lit(1), "header")
        ),
    )


def _write_deduplicated_splits(
    scan: FileScan, splits: DataFrame, writer: TextFileWriter
) -> DataFrame:
    """Re-read each split and renumber its ``kept`` lines, writing them as a part file if the source file changes."""

    def write_split(split: dict) -> Iterator[pa.RecordBatch]:
        line_numbers = np.sort(np.frombuffer(split["kept"], ">i8"))
        retained_lines = split_lines(read_split(split)).take(line_numbers - 1)
        if split["duplicates_removed"]:
            writer.add_piece(split["source_file"], split["split_no"], retained_lines)
        old_numbers = split["lines_before"] + line_numbers
        new_numbers = split["kept_before"] + 2 + np.arange(len(retained_lines))
        yield pa.record_batch(
            {
                "line_no": old_numbers,
                "new_line_no": new_numbers,
                "line_text": retained_lines,
            }
        )

    # Pack each split's line numbers into one binary value to avoid creating a Python object per number.
    hex_numbers = transform("kept", lambda line_no: lpad(F.hex(line_no), 16, "0"))
    splits = splits.withColumn("kept", unhex(array_join(hex_numbers, "")))
    added_ddl = "line_no bigint, new_line_no bigint, line_text binary"
    dropped_cols = splits.drop("source_file").columns
    return decode_line_text(
        expand_rows(scan.dealt(splits), write_split, added_ddl, dropped_cols)
    )


def quarantine_lines(
    spark: SparkSession,
    source: Location,
    accepted_path: Location,
    quarantine_path: Location,
) -> DataFrame:
    """Write valid data lines as typed positions, and quarantine the rest as raw text with a rejection ``reason``.

    Returns the quarantine table.
    """
    is_accepted = isnull("reason")
    validated_df = records.validate(scan_directory(spark, source).lines)
    position_cols = [
        when(is_accepted, col(column)).alias(column) for column in POSITION_COLUMNS
    ]
    rejected_text = when(~is_accepted, col("line_text")).alias("line_text")
    validated_df = materialize(
        validated_df.select(
            *LINEAGE_COLUMNS, "yyyymm", "reason", rejected_text, *position_cols
        )
    )
    write_table(
        validated_df.where(is_accepted).drop("reason", "line_text"),
        accepted_path,
        "yyyymm",
    )
    return write_table(
        validated_df.where(~is_accepted).select(
            *LINEAGE_COLUMNS, "reason", "line_text"
        ),
        quarantine_path,
        "reason",
    )
