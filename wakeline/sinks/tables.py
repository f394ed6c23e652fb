"""Partitioned tables in shared storage that support idempotent writes.

Tables use Hive-style ``column=value`` directories that any tool can read. Writes use Spark's dynamic partition
overwrite, which replaces a partition only after the whole write succeeds and leaves other files untouched. Stale files
in partitions that receive no new rows are moved to a ``_retired`` directory next to the table rather than deleted.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    substr,
    substring,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wakeline import storage
from wakeline.frames import for_each_row, repartition_for_tasks
from wakeline.operators.joins import broadcast_if_small
from wakeline.session import (
    Location,
    escape_glob,
    materialize,
    qualify_path,
    temporary_settings,
)
from wakeline.sources.listing import list_files_under, list_top_level_entries

_PENDING_FILE = "_pending.json"
_MATCHED = "parts/is_matched=true"
_UNMATCHED = "parts/is_matched=false"
# Allowing more than two concurrent writers lets a task write both partitions without sorting its rows first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# File systems limit names to 255 bytes, and Spark's escaping can triple a value's length.
_MAX_PARTITION_VALUE_BYTES = 76
# Spark does not escape NUL, and writes empty strings to the null partition, whose name is reserved.
_RESERVED_VALUE_PATTERN = r"\x00|\A(__HIVE_DEFAULT_PARTITION__)?\z"
_HASH_SUFFIX_PATTERN = re.compile(r"-[0-9a-f]{32}\Z")


class Table:
    """A Parquet table partitioned by the ``partition_by`` columns."""

    file_format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType | str,
        *partition_by: str,
    ):
        if not partition_by:
            raise ValueError(
                "A table needs a partition column; without one, a write would clear its whole folder"
            )
        self.spark = spark
        self.path = qualify_path(spark, location)
        self.schema = schema
        self.partition_by = partition_by

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of the first partition column."""
        storage.make_folder(self.path)
        partition_paths = [
            escape_glob(f"{self.path}/{folder}") for folder in self._folders(values)
        ]
        reader = self.spark.read.format(self.file_format).options(
            **self.options, basePath=self.path
        )
        return reader.schema(self.schema).load(partition_paths)

    def stored_values(self) -> dict[str, str]:
        """Map each existing value of the first partition column to its directory name."""
        prefix = f"{self.partition_by[0]}="
        folders = [
            entry.name
            for entry in storage.list_folder(self.path)
            if entry.name.startswith(prefix)
        ]
        return {unquote(folder.removeprefix(prefix)): folder for folder in folders}

    def has_folder(self, pattern: re.Pattern) -> bool:
        """Return whether any partition directory name, at any depth, matches the pattern."""
        entries = storage.list_folder(self.path, recursive=len(self.partition_by) > 1)
        return any(
            not entry.is_file and "=" in entry.name and pattern.search(entry.name)
            for entry in entries
        )

    def put(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        writer = rows.write.format(self.file_format).options(
            **self.options, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy(*self.partition_by).mode("overwrite").save(self.path)

    def replace(
        self, rows: DataFrame, values: Collection | DataFrame | None = None
    ) -> None:
        """Overwrite the whole table, or only the given values of its first partition column.

        Pass ``values`` as a single-column DataFrame if their number grows with the data. In that case, and for a full
        overwrite, executors list the files before and after the write, and files in both listings are retired as stale.
        """
        self._publish_pending()
        if isinstance(values, Collection):
            self._replace(rows, values)
        elif storage.exists(self.path):
            previous_files_df = materialize(self._listed_files(values))
            root = self.path
            self.put(rows)
            stale_df = previous_files_df.join(
                self._listed_files(values), "name", "left_semi"
            )
            for_each_row(
                repartition_for_tasks(stale_df, "name"),
                lambda file: storage.retire(root, [file["name"]]),
            )
        else:
            self.put(rows)

    def replace_through_draft(
        self,
        rows: DataFrame,
        values: Collection,
        get_rejected_keys: Callable[[], DataFrame],
    ) -> None:
        """Like :meth:`replace`, but exclude rows whose keys are returned by ``get_rejected_keys()``.

        Those keys are known only after the rows have been computed, so the rows are written to a staging table first.
        New partitions with no rejected rows are moved into place without being rewritten.
        """
        with storage.ManagedFolder(self.path, "_draft") as staging_dir:
            staging_table = type(self)(
                self.spark, f"{staging_dir}/rows", self.schema, *self.partition_by
            )
            staging_table.put(rows)
            keys_df = broadcast_if_small(get_rejected_keys())
            affected_values = partition_values(
                staging_table.read().join(keys_df, keys_df.columns, "left_semi"),
                self.partition_by[0],
            )
            staged_dirs = staging_table.stored_values()
            rewrite_values = staged_dirs.keys() & {
                *map(str, affected_values),
                *self.stored_values(),
            }
            if rewrite_values or values:
                self.replace(
                    staging_table.read(rewrite_values)
                    .join(keys_df, keys_df.columns, "left_anti")
                    .select(rows.columns),
                    values,
                )
            for value in staged_dirs.keys() - rewrite_values:
                storage.move(
                    f"{staging_table.path}/{staged_dirs[value]}",
                    f"{self.path}/{staged_dirs[value]}",
                )

    def update(
        self,
        values: Collection,
        transform: Callable[[DataFrame], DataFrame],
        keys_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their current rows, with crash recovery.

        If ``keys_df`` (distinct keys) is given, ``transform`` receives only matching rows and the rest are unchanged.
        The result is fully staged first, and a marker file points to it until it is published. A write that finds the
        marker of an interrupted update completes that update first, so it never starts from a partially replaced table.
        """
        self._publish_pending()
        if not values:
            return
        staging_dir = storage.ManagedFolder(self.path, "_draft")
        try:
            current_df, subdir = self.read(values), "rows"
            if keys_df is not None:
                current_df, subdir = (
                    self._split_off(current_df, keys_df, staging_dir.path),
                    _UNMATCHED,
                )
            transform(current_df).write.mode("append").parquet(
                f"{staging_dir.path}/{subdir}"
            )
        except BaseException:
            staging_dir.remove()
            raise
        pending = {
            "draft": staging_dir.path.removeprefix(self.path),
            "folder": subdir,
            "values": list(map(str, values)),
        }
        storage.write_json(f"{self.path}/{_PENDING_FILE}", pending)
        self._publish_pending()
        staging_dir.remove()

    def _split_off(
        self, rows: DataFrame, keys_df: DataFrame, staging_path: str
    ) -> DataFrame:
        """Stage the rows in a single scan, partitioned by whether they match a key, and return the matched rows."""
        flagged_df = rows.join(
            keys_df.withColumn("is_matched", lit(True)), keys_df.columns, "left"
        ).fillna(False, "is_matched")
        with temporary_settings(self.spark, _UNSORTED_WRITE_CONF):
            flagged_df.write.partitionBy("is_matched").parquet(f"{staging_path}/parts")
        storage.make_folder(f"{staging_path}/{_MATCHED}")
        return self.spark.read.schema(self.schema).parquet(
            escape_glob(f"{staging_path}/{_MATCHED}")
        )

    def _replace(self, rows: DataFrame, values: Collection | None) -> None:
        previous_files = self._files(values)
        self.put(rows)
        if previous_files:
            storage.retire(self.path, previous_files & self._files(values))

    def _publish_pending(self) -> None:
        marker_path = f"{self.path}/{_PENDING_FILE}"
        if pending := storage.read_json(marker_path):
            staging_path = (
                f"{self.path}{pending['draft']}/{pending.get('folder', 'rows')}"
            )
            staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
            self._replace(
                cluster_by_partition(staged_df, *self.partition_by), pending["values"]
            )
            storage.write_json(marker_path, None)

    def _folders(self, values: Iterable | None) -> list[str]:
        dirs_by_value = self.stored_values()
        return [
            dirs_by_value[value]
            for value in sorted(
                dirs_by_value
                if values is None
                else dirs_by_value.keys() & map(str, values)
            )
        ]

    def _listed_files(self, values: DataFrame | None) -> DataFrame:
        prefix = f"{self.partition_by[0]}="
        name_col = col("name")
        partitions_df = list_top_level_entries(self.spark, self.path).where(
            name_col.startswith(prefix)
        )
        if values is not None:
            decoded_value = try_url_decode(
                F.replace(substr(name_col, lit(len(prefix) + 1)), lit("+"), lit("%2B"))
            )
            partitions_df = partitions_df.join(
                values.toDF("value"),
                decoded_value == col("value").cast("string"),
                "left_semi",
            )
        return list_files_under(self.path, partitions_df)

    def _files(self, values: Iterable | None) -> set[str]:
        return {
            f"{folder}/{entry.name}"
            for folder in self._folders(values)
            for entry in storage.list_folder(f"{self.path}/{folder}", recursive=True)
            if entry.is_file
        }


class CsvDatasets(Table):
    """A partitioned CSV table. Every part file includes the header, and strings are written verbatim."""

    file_format = "csv"
    options = {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "timeZone": "UTC",
        # Other jobs edit these files in place, so skip the checksum sidecar files on local file systems.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


class JsonLines(Table):
    """A partitioned JSON Lines table, with one JSON object per line."""

    file_format = "json"
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX", "timeZone": "UTC"}


def cluster_by_partition(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *columns)


def sort_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so they are ordered across numbered part files. Pass the partition column first."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def safe_partition_value(column: str) -> Column:
    """Sanitize a string column for partitioning. Values invalid in a directory name become a prefix plus a hash."""
    prefix = F.replace(substring(column, 1, _MAX_PARTITION_VALUE_BYTES // 2), lit("\0"))
    return when(
        is_invalid_partition_value(column), concat(prefix, lit("-"), md5(column))
    ).otherwise(col(column))


def is_invalid_partition_value(column: str) -> Column:
    return (octet_length(column) > _MAX_PARTITION_VALUE_BYTES) | col(column).rlike(
        _RESERVED_VALUE_PATTERN
    )


def write_table(rows: DataFrame, location: Location, *partition_by: str) -> DataFrame:
    """Overwrite a whole table and read it back, preserving column order and all values.

    A string that is invalid in a directory name is partitioned under its :func:`safe_partition_value`. The original
    value is then stored in ``exact_<column>``, which is null for all other rows.
    """
    string_cols = _string_columns(rows.schema, partition_by)
    output_df = rows.withColumns(
        {
            f"exact_{name}": when(is_invalid_partition_value(name), col(name))
            for name in string_cols
        }
    )
    table = Table(rows.sparkSession, location, output_df.schema, *partition_by)
    table.replace(
        output_df.withColumns(
            {name: safe_partition_value(name) for name in string_cols}
        )
    )
    return read_written_table(rows.sparkSession, location, rows.schema, *partition_by)


def read_written_table(
    spark: SparkSession, location: Location, schema: StructType, *partition_by: str
) -> DataFrame:
    """Read a table written by :func:`write_table`, given the schema of the original rows."""
    string_cols = _string_columns(schema, partition_by)
    stored_schema = StructType(
        [*schema, *[StructField(f"exact_{name}", StringType()) for name in string_cols]]
    )
    table = Table(spark, location, stored_schema, *partition_by)
    df = table.read()
    # Restoring the original values prevents partition pruning, so only do it if hashed partitions exist.
    if string_cols and table.has_folder(_HASH_SUFFIX_PATTERN):
        df = df.withColumns(
            {name: coalesce(f"exact_{name}", name) for name in string_cols}
        )
    return df.select(schema.names)


def _string_columns(schema: StructType, columns: Collection[str]) -> list[str]:
    return [name for name in columns if isinstance(schema[name].dataType, StringType)]


def partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as days or months."""
    return [row[0] for row in rows.select(column).distinct().collect()]
