"""A log of the rows in each micro-batch, used to recompute partitions of a live table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sinks.tables import Table, cluster_by_partition, partition_values


class PartitionedBatchLog:
    """Rows partitioned by a column (such as the day) and batch ID, so that a retried batch overwrites its own rows."""

    def __init__(self, spark: SparkSession, location: str, schema: str, column: str):
        self.table = Table(
            spark, location, f"{schema}, batch_id bigint", column, "batch_id"
        )
        self.column = column

    def add(self, df: DataFrame, batch_id: int) -> tuple[list, DataFrame]:
        """Write a batch and return the affected partition values and all logged rows in those partitions."""
        self.table.put(
            cluster_by_partition(df, self.column).withColumn("batch_id", lit(batch_id))
        )
        affected_partitions = partition_values(df, self.column)
        return affected_partitions, self.table.read(affected_partitions).drop(
            "batch_id"
        )
