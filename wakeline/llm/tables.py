"""Helpers for adding result columns to DataFrames of any schema and for materialising intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import DataType

from wakeline.frames import arrow_schema_from_ddl
from wakeline.llm.arrays import iter_chunks
from wakeline.operators.joins import broadcast_if_small
from wakeline.session import materialize, temporary_settings

# Maps a chunk of input values to one sequence per output column, each the same length as the input.
BatchTransform = Callable[[pa.Array], Iterable[Sequence]]

_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies in the JVM, plus one in the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable document key that tolerates null or duplicate ids. Its ``id`` field holds the original id."""
    doc_id = column(id_column)
    text_hash = xxhash64(column(text_column))
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    )


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    row_struct = F.struct(*map(column, rows.columns)).alias("row")
    return rows.select(
        row_struct, *[value.alias(name) for name, value in working_columns.items()]
    )


def join_by_document_key(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Apply :func:`wrap_rows`, then left join ``results`` where its ``document`` column equals ``key``."""
    return wrap_rows(rows, document=key).join(
        broadcast_if_small(results), "document", "left"
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`. Results replace columns of the same name or are appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns. Using a generator stops Spark from re-evaluating it for each filter."""
    replaced_names = {name.lower() for name in field_names}
    passthrough_columns = [
        column(name) for name in rows.columns if name.lower() not in replaced_names
    ]
    return rows.select(*passthrough_columns, inline(array(struct)))


def with_batch_results(
    rows: DataFrame,
    value: Column,
    transform_factory: Callable[[], BatchTransform],
    result_schema: str,
) -> DataFrame:
    """Add the ``result_schema`` columns. Each task creates one transform and applies it to ``value`` in bounded chunks."""
    fields = list(arrow_schema_from_ddl(result_schema))

    @arrow_udf(DataType.fromDDL(result_schema))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            _release_freed_memory()
            for chunk in iter_chunks(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(transform(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(rows, compute(value), [field.name for field in fields])


def _release_freed_memory() -> None:
    """Release unused memory. Python workers are reused across tasks, and their allocators retain peak allocations."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write an intermediate table to shared storage and clean up the shuffle files that are no longer needed."""
    with temporary_settings(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows, path)


def materialise_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialise`, but add a unique row id. Writing the ids keeps them stable for downstream tasks."""
    return materialise(rows.withColumn(name, monotonically_increasing_id()))
