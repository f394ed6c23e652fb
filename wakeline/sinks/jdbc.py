"""JDBC sink that loads a table in a relational database, such as PostgreSQL, one month at a time."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import LOADED_COLUMNS
from wakeline.session import materialize, temporary_work
from wakeline.sinks.sql_names import validate_month, validate_table_name

URL_ENV_VAR = "WAKELINE_JDBC_URL"
DEFAULT_CONNECTIONS = 6

# These columns are compared in SQL. Other string columns use the database's unbounded type to avoid truncation.
_COLUMN_TYPE_OVERRIDES = "yyyymm VARCHAR(6), source_label VARCHAR(255)"
_BATCH_ROWS = 10_000


class JdbcDatabase:
    """JDBC sink for :func:`wakeline.jobs.load.load_months`.

    The URL, which may contain credentials, comes from ``url`` or the ``WAKELINE_JDBC_URL`` environment variable. The
    table is created if it does not exist; create it beforehand to configure indexes, partitioning or a hypertable.
    """

    # Load months sequentially to cap concurrent writers at ``connections`` and avoid lock contention on the table.
    months_at_once = 1

    def __init__(
        self,
        spark: SparkSession,
        url: str | None = None,
        table: str = "positions",
        connections: int = DEFAULT_CONNECTIONS,
        properties: Mapping[str, str] | None = None,
    ):
        self.url = url or os.environ.get(URL_ENV_VAR)
        if not self.url:
            raise ValueError(f"Pass a JDBC URL or set {URL_ENV_VAR}")
        self.spark = spark
        self.table = validate_table_name(table)
        self.connections = connections
        self.properties = dict(properties or {})

    def replace_month(self, yyyymm: str, df: DataFrame) -> None:
        """Atomically overwrite the given month with ``df``.

        Tasks insert in parallel, each in its own transaction, so they write to a staging table first. One transaction
        then replaces the month. It rolls back on a row count mismatch, such as when a task retry inserted duplicates.
        """
        month_predicate = self._is_month(yyyymm)
        columns = ", ".join(map(self._quoted, df.columns))
        with temporary_work(self.spark):
            df = materialize(df)
            expected_count = df.count()
            self._write(df.limit(0), self.table, "ignore")
            with self._staging_table(
                df
            ) as staging_table, self._transaction() as statement:
                statement.executeLargeUpdate(
                    f"DELETE FROM {self.table} WHERE {month_predicate}"
                )
                insert_sql = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
                if (
                    inserted_count := statement.executeLargeUpdate(insert_sql)
                ) != expected_count:
                    raise RuntimeError(
                        f"Month {yyyymm} has {expected_count} rows, but {inserted_count} reached the database"
                    )

    def read(
        self, months: list[str], columns: Sequence[str] = LOADED_COLUMNS
    ) -> DataFrame:
        """Read the given months and columns, using one JDBC connection per month."""
        predicates = list(map(self._is_month, months))
        df = self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self.properties
        )
        return df.select(*columns)

    def _is_month(self, yyyymm: str) -> str:
        return f"{self._quoted('yyyymm')} = '{validate_month(yyyymm)}'"

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.options(
            createTableColumnTypes=_COLUMN_TYPE_OVERRIDES,
            numPartitions=self.connections,
            batchsize=_BATCH_ROWS,
        ).jdbc(self.url, table, mode, self.properties)

    @contextmanager
    def _staging_table(self, df: DataFrame) -> Iterator[str]:
        name = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        try:
            self._write(df, name, "errorifexists")
            yield name
        finally:
            # The write may have failed before creating the table; don't let a failed DROP mask the original error.
            with suppress(Py4JJavaError), self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {name}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
