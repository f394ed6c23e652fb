"""Scan CSV files with differing headers as numbered lines.

Spark's built-in readers bind the columns of all files by position, do not expose line numbers, and skip files whose
names start with ``_`` or ``.``. Instead, tasks read byte ranges (*splits*) of the files, and the lines are parsed with
the built-in expressions in :mod:`wakeline.operators.records`. Directory listing also runs on the executors; paths,
headers, splits and their line counts are all DataFrames.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    when,
    zeroifnull,
)

from wakeline import storage
from wakeline.frames import (
    expand_rows,
    create_local_df,
    get_parallelism,
    repartition_for_tasks,
)
from wakeline.functions.names import CSV_SUFFIX
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import lookup_join
from wakeline.operators.records import header_layout
from wakeline.problems import log, log_problems
from wakeline.session import Location, checkpoint, qualify_path
from wakeline.settings import SPLIT_BYTES
from wakeline.sources.lines import (
    LINE_BLOCK_SCHEMA,
    build_line_blocks,
    read_first_line,
    join_lines,
    read_line_range,
    split_lines,
    explode_line_blocks,
)
from wakeline.sources.listing import list_files

LINEAGE_COLUMNS = ("source_file", "line_no")
SPLIT_KEYS = ("source_file", "split_no")

# Input files: a DataFrame of ``source_file`` (relative name) and ``path`` (fully qualified), or an equivalent mapping.
Files = DataFrame | Mapping[str, str]

# Marker file indicating that the ``part-`` files in its directory form a single dataset.
DATASET_MARKER = "_dataset"

_HEADER_READ_BYTES = 64 << 10
_MIN_SPLIT_BYTES = 2 << 20
_SPLITS_PER_TASK = 4
_MONTH_FOLDER_PATTERN = r"\A(?:yyyymm=)?([0-9]{6})/"
_FILE_METADATA_COLUMNS = ("layout", "yyyymm", "dataset")


@dataclass(frozen=True)
class CsvScan:
    """File metadata and data lines from a CSV scan.

    ``files`` has one row per file: ``source_file``, ``header`` (null if the file is empty), ``error``, ``layout``,
    ``yyyymm`` (null outside month directories) and ``dataset``, which is the file itself unless its directory has a
    dataset marker. ``lines`` has the last three columns plus ``source_file``, ``line_no`` and ``line_text``.
    """

    files: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class FileScan:
    """Like :class:`CsvScan`, but backed by files in storage. Lines also have ``split_no`` and ``repeats_header``."""

    files: DataFrame
    n_files: int
    split_bytes: int
    n_tasks: int
    has_long_files: bool

    @property
    def lines(self) -> DataFrame:
        return self._lines_of(self.numbered_splits(), read_split)

    def lines_by_split(self) -> DataFrame:
        """Return the data lines with ``line_no`` restarting in each split, avoiding a line count of large files."""
        return self._lines_of(self._splits(), read_split)

    def sample(self, fraction: float) -> DataFrame:
        """Sample approximately ``fraction`` of the data lines before parsing. ``line_no`` is not meaningful."""

        def sample_split(split: dict) -> bytes:
            lines = split_lines(read_split(split))
            random_values = np.random.default_rng(
                [crc32(split["source_file"].encode()), split["start"]]
            ).random(len(lines))
            return join_lines(lines.filter(random_values < fraction)).to_pybytes()

        # Offset line numbers by one so the first sampled line of a split is not mistaken for a header.
        sampled_df = self._lines_of(
            self._splits().withColumn("lines_before", lit(1)), sample_split
        )
        return sampled_df.where(~col("repeats_header"))

    def numbered_splits(self) -> DataFrame:
        """Return the splits for :func:`read_split`, each with its line offset within the file in ``lines_before``."""
        if not self.has_long_files:
            return self._splits()
        line_counts_df = expand_rows(
            self.dealt(self._splits()), _count_lines, "n_lines bigint"
        )
        running_total = F.sum("n_lines").over(
            Window.partitionBy("source_file").orderBy("split_no")
        )
        return line_counts_df.withColumn(
            "lines_before", running_total - col("n_lines")
        ).drop("n_lines")

    def dealt(self, splits_df: DataFrame) -> DataFrame:
        """Repartition splits evenly across ``n_tasks`` tasks, a count derived from the input size."""
        return splits_df.repartition(self.n_tasks)

    def _splits(self) -> DataFrame:
        start_offsets = posexplode(
            sequence(lit(0), col("size_bytes") - 1, lit(self.split_bytes))
        )
        splits_df = self.files.where(isnotnull("header")).select(
            "*", start_offsets.alias("split_no", "start")
        )
        return splits_df.withColumns(
            {
                "end": col("start") + self.split_bytes,
                "lines_before": lit(0).cast("bigint"),
            }
        )

    def _lines_of(
        self, splits_df: DataFrame, read_fn: Callable[[dict], bytes]
    ) -> DataFrame:
        def read_blocks(split: dict) -> Iterator[pa.RecordBatch]:
            yield build_line_blocks(read_fn(split), split["lines_before"] + 1)[0]

        drop_cols = [
            name
            for name in splits_df.columns
            if name not in (*SPLIT_KEYS, *_FILE_METADATA_COLUMNS, "header")
        ]
        lines_df = explode_line_blocks(
            expand_rows(
                self.dealt(splits_df), read_blocks, LINE_BLOCK_SCHEMA, drop_cols
            )
        )
        data_lines_df = lines_df.where((col("split_no") > 0) | (col("line_no") > 1))
        return data_lines_df.withColumn(
            "repeats_header", col("line_text") == col("header")
        ).drop("header")


def find_files(
    spark: SparkSession,
    root: Location,
    months: Iterable[str] | None = None,
    recursive: bool = True,
) -> DataFrame:
    """List the ``.csv`` files under ``root``, optionally limited to the given months.

    The result has ``source_file``, ``path``, ``stamp`` and ``size_bytes``.
    """
    root = qualify_path(spark, root)
    storage.require_folder(root)
    folders = (
        None
        if months is None
        else [folder for month in months for folder in _month_folders(root, month)]
    )
    files_df = list_files(spark, root, folders, recursive).where(
        col("name").endswith(CSV_SUFFIX)
    )
    return files_df.select(
        col("name").alias("source_file"), "path", "stamp", "size_bytes"
    )


def as_file_table(spark: SparkSession, paths: Files) -> DataFrame:
    if isinstance(paths, Mapping):
        return create_local_df(spark, paths.items(), "source_file string, path string")
    return paths.select("source_file", "path")


def _month_folders(root: str, month: str) -> list[str]:
    folders = [
        folder
        for folder in (month, f"yyyymm={month}")
        if storage.is_folder(f"{root}/{folder}")
    ]
    if not folders:
        log.warning("No folder for month %s in %s", month, root)
    return folders


def scan_directory(
    spark: SparkSession, root: Location, months: Iterable[str] | None = None
) -> FileScan:
    """Scan all files returned by :func:`find_files`."""
    return scan_files(spark, find_files(spark, root, months))


def scan_files(
    spark: SparkSession,
    paths: Files,
    renamed: Mapping[str, str] | None = None,
    strict: bool = False,
) -> FileScan:
    """Scan files given as name -> qualified path. ``renamed`` maps columns to alternative header names.

    A missing or unreadable file yields no lines and is reported in ``files``, or raises ``OSError`` if ``strict``.
    """
    paths_df = repartition_for_tasks(as_file_table(spark, paths), "source_file")
    inspected_df = expand_rows(
        paths_df,
        _inspect_file,
        "header string, size_bytes bigint, dataset string, error string",
    )
    files_df = checkpoint(inspected_df.withColumns(_file_metadata_exprs(renamed)))
    first_error = F.min(
        when(isnotnull("error"), concat_ws(": ", "source_file", "error"))
    )
    size_aggs = [zeroifnull(agg_fn("size_bytes")) for agg_fn in (count, F.sum, F.max)]
    n_files, total_bytes, max_bytes, first_error = files_df.agg(
        *size_aggs, first_error
    ).first()
    if first_error and strict:
        raise OSError(f"Cannot read {first_error}")
    if first_error:
        log_problems(files_df.select("source_file", "error").dropna(), "Skipping")
    split_bytes = min(
        SPLIT_BYTES.of(spark),
        max(_MIN_SPLIT_BYTES, total_bytes // get_parallelism(spark)),
    )
    n_splits = max(1, n_files, ceil(total_bytes / split_bytes))
    n_tasks = max(
        min(n_splits, get_parallelism(spark)),
        total_bytes // (split_bytes * _SPLITS_PER_TASK),
    )
    return FileScan(
        files_df, n_files, split_bytes, n_tasks, has_long_files=max_bytes > split_bytes
    )


def scan_by_month(
    spark: SparkSession, root: Location, months: Iterable[str]
) -> dict[str, FileScan]:
    """Return a scan for each given month that has files, listing the files and reading their headers only once.

    Tasks are allocated to months in proportion to their size in bytes. An unreadable file raises ``OSError``.
    """
    full_scan = scan_files(
        spark, find_files(spark, root, sorted(set(months))), strict=True
    )
    month_stats = (
        full_scan.files.groupBy("yyyymm")
        .agg(count("*"), F.sum("size_bytes"), F.max("size_bytes"))
        .collect()
    )
    total_bytes = sum(month_bytes for _, _, month_bytes, _ in month_stats)
    scans = {}
    for month, n_files, month_bytes, max_bytes in month_stats:
        files_df = full_scan.files.where(col("yyyymm") == month)
        n_tasks = (
            ceil(full_scan.n_tasks * month_bytes / total_bytes) if month_bytes else 1
        )
        scans[month] = FileScan(
            files_df,
            n_files,
            full_scan.split_bytes,
            n_tasks,
            has_long_files=max_bytes > full_scan.split_bytes,
        )
    return scans


def scan_line_table(lines: DataFrame) -> CsvScan:
    """Scan the ``.csv`` files stored in a table of ``source_file``, ``line_no`` and ``line_text``."""
    lines = lines.where(col("source_file").endswith(CSV_SUFFIX)).select(
        *LINEAGE_COLUMNS, "line_text"
    )
    headers_df = deduplicate_by_key(lines, ["source_file"], ["line_no"]).toDF(
        "source_file", "header_no", "header"
    )
    headers_df = checkpoint(
        headers_df.withColumns(_file_metadata_exprs() | {"dataset": col("source_file")})
    )
    data_lines_df = lookup_join(lines, headers_df, ["source_file"]).where(
        col("line_no") > col("header_no")
    )
    files_df = headers_df.withColumn("error", lit(None).cast("string"))
    return CsvScan(files_df.drop("header_no"), data_lines_df.drop("header_no"))


def read_split(split: dict) -> bytes:
    """Read the raw bytes of the lines that start within a split. A file's first split includes the header."""
    with storage.open_file(split["path"]) as stream:
        if stream.size() != split["size_bytes"]:
            raise OSError(f"A file changed while it was being read: {split['path']}")
        return read_line_range(stream, split["start"], split["end"])


def decode_line_text(lines: DataFrame) -> DataFrame:
    """Decode a binary ``line_text`` column as UTF-8, replacing invalid bytes with U+FFFD."""
    return lines.withColumn(
        "line_text", make_valid_utf8(col("line_text").cast("string"))
    )


def extract_folder_month(name: Column) -> Column:
    """Extract the month from the first directory of a relative path, or null if it is not a month directory."""
    return nullif(regexp_extract(name, _MONTH_FOLDER_PATTERN, 1), lit(""))


def _file_metadata_exprs(renamed: Mapping[str, str] | None = None) -> dict[str, Column]:
    return {
        "layout": header_layout(col("header"), renamed),
        "yyyymm": extract_folder_month(col("source_file")),
    }


def _inspect_file(file: dict) -> Iterator[dict]:
    header = None
    size_bytes = 0
    dataset = file["source_file"]
    error = None
    folder, _, base_name = file["path"].rpartition("/")
    try:
        with storage.open_file(file["path"]) as stream:
            header, size_bytes = (
                read_first_line(storage.iter_chunks(stream, _HEADER_READ_BYTES)),
                stream.size(),
            )
        if base_name.startswith("part-") and storage.exists(
            f"{folder}/{DATASET_MARKER}"
        ):
            dataset = dataset.rpartition("/")[0] or folder.rpartition("/")[2]
    except OSError as exc:
        header, error = None, str(exc)
    yield {
        "header": [header],
        "size_bytes": [size_bytes],
        "dataset": [dataset],
        "error": [error],
    }


def _count_lines(split: dict) -> Iterator[dict]:
    # Skip counting a file's last split, since no later split needs it for a line offset.
    yield {
        "n_lines": [
            (
                len(split_lines(read_split(split)))
                if split["end"] < split["size_bytes"]
                else 0
            )
        ]
    }
