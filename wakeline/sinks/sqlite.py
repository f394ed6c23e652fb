"""SQLite sink that loads one month at a time. It needs no server, only a filesystem mounted on all executors.

Each month is stored in a table ``<name>_<yyyymm>`` and the view ``<name>`` unions them, so replacing a month is a table
rename in one short transaction, regardless of row count. Timestamps are stored as Unix epoch seconds.
"""

import os
import sqlite3
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from wakeline.frames import expand_rows, create_local_df, run_for_side_effects
from wakeline.schema import LOADED_COLUMNS, LOADED_SCHEMA
from wakeline.session import Location
from wakeline.settings import SLICE_ROWS
from wakeline.sinks.sql_names import validate_month, validate_table_name

_STORED_SCHEMA = LOADED_SCHEMA.replace("timestamp", "bigint")
_STORED_TYPES = dict(map(str.split, _STORED_SCHEMA.split(",")))
_TABLE_DEFINITION = (
    f"{_STORED_SCHEMA.replace('string', 'text')}, UNIQUE (source_file, line_no)"
)
# SQLite allows only one writer at a time, so concurrent writers block on the lock.
_LOCK_TIMEOUT_SECONDS = 3600


@contextmanager
def _transaction(path: str, kind: str = "IMMEDIATE") -> Iterator[sqlite3.Connection]:
    with closing(
        sqlite3.connect(path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None)
    ) as connection:
        connection.execute(f"BEGIN {kind}")
        yield connection
        connection.execute("COMMIT")


def _to_bind_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values for parameter binding.

    Uses NumPy for bulk conversion, except for integer columns with nulls, which NumPy would cast to float.
    Nulls in float columns become NaN, which SQLite stores as NULL.
    """
    if pa.types.is_integer(column.type) and column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


class SqliteDatabase:
    """SQLite sink for :func:`wakeline.jobs.load.load_months`, intended for extracts queried on a single machine."""

    months_at_once = 4

    def __init__(self, spark: SparkSession, file: Location, name: str = "positions"):
        path = os.fspath(file).removeprefix("file:")
        if "://" in path:
            raise ValueError(f"SQLite needs a mounted disk, got {path}")
        self.spark = spark
        self.path = os.path.abspath(path)
        self.name = validate_table_name(name)
        os.makedirs(os.path.dirname(self.path), exist_ok=True)

    def replace_month(self, yyyymm: str, df: DataFrame) -> None:
        """Atomically overwrite the given month with ``df``."""
        table = f"{self.name}_{validate_month(yyyymm)}"
        staging_table = f"{self.name}_load_{uuid.uuid4().hex}"
        with _transaction(self.path) as connection:
            connection.execute(f"CREATE TABLE {staging_table} ({_TABLE_DEFINITION})")
        try:
            self._insert(df, staging_table)
            with _transaction(self.path) as connection:
                connection.execute(f"DROP VIEW IF EXISTS {self.name}")
                connection.execute(f"DROP TABLE IF EXISTS {table}")
                connection.execute(f"ALTER TABLE {staging_table} RENAME TO {table}")
                union_sql = " UNION ALL ".join(
                    f"SELECT * FROM {name}"
                    for name in self._month_tables(connection).values()
                )
                connection.execute(f"CREATE VIEW {self.name} AS {union_sql}")
        except BaseException:
            with _transaction(self.path) as connection:
                connection.execute(f"DROP TABLE IF EXISTS {staging_table}")
            raise

    def read(
        self, months: list[str], columns: Sequence[str] = LOADED_COLUMNS
    ) -> DataFrame:
        """Read the given months and columns in parallel, partitioned by rowid range."""
        path = self.path
        range_size = SLICE_ROWS.of(self.spark)
        schema = ", ".join(f"{column} {_STORED_TYPES[column]}" for column in columns)
        with _transaction(path, "DEFERRED") as connection:
            tables = [
                table
                for month, table in self._month_tables(connection).items()
                if month in months
            ]
            max_rowids = {
                table: connection.execute(f"SELECT max(rowid) FROM {table}").fetchone()[
                    0
                ]
                for table in tables
            }
        ranges = [
            (table, start)
            for table, max_rowid in max_rowids.items()
            for start in range(0, max_rowid or 0, range_size)
        ]

        def fetch_range(rowid_range: dict) -> Iterator[dict]:
            query = f"SELECT {', '.join(columns)} FROM {rowid_range['month_table']} WHERE rowid > ? AND rowid <= ?"
            with _transaction(path, "DEFERRED") as connection:
                rows = connection.execute(
                    query, (rowid_range["start"], rowid_range["start"] + range_size)
                ).fetchall()
            if rows:
                yield dict(zip(columns, zip(*rows)))

        ranges_df = create_local_df(
            self.spark, ranges, "month_table string, start bigint"
        )
        df = expand_rows(ranges_df, fetch_range, schema, dropped=ranges_df.columns)
        return df.withColumns(
            {
                name: timestamp_seconds(name)
                for name in columns
                if name == "base_date_time"
            }
        )

    def _month_tables(self, connection: sqlite3.Connection) -> dict[str, str]:
        query = "SELECT name FROM sqlite_master WHERE type = 'table' AND name GLOB ? ORDER BY name"
        return {
            name[-6:]: name
            for (name,) in connection.execute(query, [f"{self.name}_{'[0-9]' * 6}"])
        }

    def _insert(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors. The unique key (source_file, line_no) makes task retries idempotent."""
        path = self.path
        insert_sql = f"INSERT OR IGNORE INTO {table} VALUES ({', '.join('?' * len(LOADED_COLUMNS))})"

        def insert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = zip(*map(_to_bind_values, batch.columns))
                with _transaction(path) as connection:
                    connection.executemany(insert_sql, values)
            return iter(())

        output_df = df.withColumn(
            "base_date_time", unix_seconds("base_date_time")
        ).select(*LOADED_COLUMNS)
        run_for_side_effects(output_df.mapInArrow(insert_batches, "done boolean"))
