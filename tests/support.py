"""Helpers for building test inputs and comparing results."""

import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.frames import arrow_schema_from_ddl
from wakeline.sources.tables import SCHEMAS

START_TIME = datetime(2023, 1, 31, 22, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_reports(rows: Iterable[Mapping]) -> list[dict]:
    """Build position rows with sequential IDs, defaulting to one vessel reporting once a minute."""
    defaults = {"source_file": "day.csv", "yyyymm": "202301", "mmsi": 1}
    defaults |= dict.fromkeys(["lon", "lat", "sog", "vessel_type", "vessel_name"])
    indexed_rows = enumerate(rows)
    return [
        {"base_date_time": timestamp_at(60 * i), **defaults, **row, "report_id": i}
        for i, row in indexed_rows
    ]


def make_track(points: Iterable[tuple[float, float]], **columns) -> list[dict]:
    return [{"lon": float(lon), "lat": float(lat), **columns} for lon, lat in points]


def make_random_track(
    size: int, seed: int, stray_share: float = 0.02, **columns
) -> list[dict]:
    """Generate a realistic random track with stops, duplicate positions, tied timestamps, gaps and outliers."""
    rng, track = random.Random(seed), []
    lon = -70.0
    lat = 41.0
    course = 0.0
    seconds = 0
    is_stopped = False
    for _ in range(size):
        is_stopped ^= rng.random() < 0.06
        seconds += rng.choices([0, 60, 170, 4000], [2, 20, 8, 1])[0]
        course += rng.gauss(0, 0.4)
        if not is_stopped:
            lon = round(lon + 0.004 * math.sin(course), 3)
            lat = round(lat + 0.004 * math.cos(course), 3)
        position = (
            rng.choice([(0.0, 0.0), (lon + 1, lat)])
            if rng.random() < stray_share
            else (lon, lat)
        )
        motion = {"sog": 0.0 if is_stopped else 12.0, "cog": math.degrees(course) % 360}
        track.append(
            {
                "lon": position[0],
                "lat": position[1],
                "base_date_time": timestamp_at(seconds),
                **motion,
                **columns,
            }
        )
    return make_reports(track)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named standard schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), arrow_schema_from_ddl(SCHEMAS[name]))


def make_table_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_positions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_table_df(spark, "ais_positions", make_reports(rows))


@cache
def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    """Build a ZIP archive with uncompressed members, so tests can locate and corrupt their bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in members:
            zip_file.writestr(name, content)
    return buffer.getvalue()


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> Path:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return root


def read_tree(root: Path, hidden: bool = False) -> dict[str, str]:
    """Map each file's relative path to its text, skipping hidden paths (``_`` or ``.`` prefix) by default."""
    files = {
        path.relative_to(root): path
        for path in sorted(root.rglob("*"))
        if path.is_file()
    }
    return {
        str(name): path.read_bytes().decode(errors="replace")
        for name, path in files.items()
        if hidden or not any(part.startswith(("_", ".")) for part in name.parts)
    }


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[Mapping]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 2,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        are_both_nan = math.isnan(actual) and math.isnan(expected)
        return are_both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=1e-12
        )
    return actual == expected


def assert_same_rows(
    df: DataFrame, expected: DataFrame | pa.Table | Iterable[Mapping]
) -> None:
    """Assert that ``df`` matches ``expected`` on the columns of ``df``, in any row order, with a tolerance for doubles."""
    columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda column: column[1] == "double")
    ]

    def collect_sorted(rows: DataFrame | pa.Table | Iterable[Mapping]) -> list[list]:
        return sorted(
            ([row[column] for column in columns] for row in collect_rows(rows)),
            key=_sort_key,
        )

    actual_rows = collect_sorted(df)
    expected_rows = collect_sorted(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"{dict(zip(columns, got))} differs from {dict(zip(columns, want))}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
