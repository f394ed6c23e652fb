"""Size-aware broadcast joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wakeline.frames import create_local_df
from wakeline.session import checkpoint
from wakeline.settings import BROADCAST_BYTES, SLICE_ROWS

_CELL_BYTES = 16
_BYTES_PER_JSON_CHARACTER = 4
_SAMPLES_PER_TASK = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes. Nested values are estimated from their JSON length."""
    size = lit(_CELL_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += (
                zeroifnull(octet_length(to_json(field.name)))
                * _BYTES_PER_JSON_CHARACTER
            )
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast. A limit of 0 disables broadcasting."""
    limit = BROADCAST_BYTES.of(df.sparkSession)
    return (
        limit > 0
        and df.agg(zeroifnull(F.sum(estimate_row_bytes(df)))).first()[0] <= limit
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Otherwise the join shuffles and Spark splits skewed partitions."""
    return broadcast(df) if fits_broadcast(df) else df


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a lookup table of plain values with :func:`wakeline.frames.create_local_df`, broadcasting it if small."""
    size = sum(
        _CELL_BYTES + (len(cell.encode()) if isinstance(cell, str) else 0)
        for row in rows
        for cell in row
    )
    table = create_local_df(spark, rows, schema)
    return broadcast(table) if size <= BROADCAST_BYTES.of(spark) else table


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed facts to a lookup table with few rows per key, broadcasting if it fits and salting if not."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(
        facts, lookup, keys, how, rows_per_task=SLICE_ROWS.of(facts.sparkSession)
    )


def salted_join(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_task: int,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread each over several tasks.

    Each row of ``skewed`` gets one of its key's salt values, and each row of ``replicated`` is copied to all of them.
    """
    keys, hot_keys = list(keys), broadcast_if_small(
        _find_hot_keys(skewed, keys, rows_per_task)
    )
    n_salts = coalesce("_tasks", lit(1))
    # Unlike a random salt, a row hash is deterministic, so a row goes to the same task when a lost stage is recomputed.
    row_hash = xxhash64(*[name for name, dtype in skewed.dtypes if "map<" not in dtype])
    # Rows with a null key never match, so they can be spread across all tasks.
    has_null_key = greatest(lit(False), *map(isnull, keys))
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left = skewed.join(hot_keys, keys, "left").select(
        *skewed.columns, salt.alias("_salt")
    )
    right = replicated.join(hot_keys, keys, "left").select(
        *replicated.columns, all_salts.alias("_salt")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Detect hot keys by sampling and return the number of ``_tasks`` each needs. Other keys are joined as usual."""
    sample = df.select(*keys).sample(
        fraction=min(1.0, _SAMPLES_PER_TASK / rows_per_task), seed=1
    )
    tasks_per_key = sample.groupBy(*keys).agg(
        ceil(count("*") / _SAMPLES_PER_TASK).alias("_tasks")
    )
    return checkpoint(tasks_per_key.where(col("_tasks") > 1))
