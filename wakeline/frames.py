"""DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

_BATCH_ROWS = 10_000
_TASKS_PER_LOCAL_CORE = 3


def arrow_schema_from_ddl(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def build_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or file names via Arrow, so that scanning it needs no Python worker."""
    struct_type = DataType.fromDDL(schema)
    return spark.createDataFrame(
        build_arrow_table(rows, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but keep downstream filters from re-evaluating expensive expressions.

    Spark inlines a projected expression into every filter that references it, but never does so through a generator.
    """
    struct_col = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        inline(array(struct_col)),
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, including those that a cluster may still allocate."""
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.master.startswith("local"):
        partitions = min(partitions, _TASKS_PER_LOCAL_CORE * cores)
    return max(cores, partitions)


def repartition_for_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism regardless of data size, for rows that represent heavy work, such as files."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def repartition_round_robin(
    rows: DataFrame, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Distribute each key's numbered chunks round-robin, which causes less skew than hashing. Adds ``_task``."""
    num_partitions = get_parallelism(rows.sparkSession)
    partition_id = pmod(
        pmod(F.hash(*keys), num_partitions) + col(index_col), num_partitions
    ).cast("int")
    return rows.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def append_to_source_rows(
    rows: pa.RecordBatch, source_indices: Sequence[int], new_rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each new row with the columns of its source row prepended."""
    source_rows = rows.take(pa.array(source_indices, pa.int64()))
    return pa.record_batch(
        source_rows.columns + new_rows.columns,
        names=rows.schema.names + new_rows.schema.names,
    )


def expand_rows(
    rows: DataFrame,
    expand_fn: Callable[[dict], Iterable[dict[str, Sequence] | pa.RecordBatch]],
    added_ddl: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Flat-map rows with ``expand_fn(row)``, to run file I/O on executors.

    The function yields the columns in ``added_ddl``, as Arrow batches or dicts of lists. Each output row also gets
    the columns of its source row, except the ``dropped`` ones.
    """
    retained_fields = [field for field in rows.schema if field.name not in dropped]
    added_type = DataType.fromDDL(added_ddl)
    retained_names = [field.name for field in retained_fields]
    added_schema = to_arrow_schema(added_type)

    def iter_outputs(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[Sequence[int], pa.RecordBatch]]:
        """Yield output batches with each row's source index. Dict outputs are buffered into larger batches."""
        source_indices, columns = [], {name: [] for name in added_schema.names}
        for index, row in enumerate(batch.to_pylist()):
            for output in expand_fn(row):
                if isinstance(output, pa.RecordBatch):
                    yield np.full(len(output), index), output
                    continue
                for name, values in columns.items():
                    values.extend(output[name])
                source_indices += [index] * len(output[added_schema.names[0]])
                if len(source_indices) >= _BATCH_ROWS:
                    yield source_indices, pa.record_batch(columns, added_schema)
                    source_indices, columns = [], {name: [] for name in columns}
        if source_indices:
            yield source_indices, pa.record_batch(columns, added_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                append_to_source_rows(batch.select(retained_names), *output)
                for output in iter_outputs(batch)
            )

    return rows.mapInArrow(
        expand_batches, StructType(retained_fields + added_type.fields)
    )


def run_for_side_effects(rows: DataFrame) -> None:
    """Evaluate a DataFrame only for its side effects, such as writing files."""
    rows.write.format("noop").mode("overwrite").save()


def for_each_row(rows: DataFrame, action: Callable[[dict], object]) -> None:
    """Call ``action(row)`` on executors. Tasks may be retried, so the action must be idempotent."""

    def apply_action(row: dict) -> tuple:
        action(row)
        return ()

    run_for_side_effects(expand_rows(rows, apply_action, "done boolean"))
