"""Library-specific Spark config options. They affect execution plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer option, set like any other Spark config: ``--conf spark.wakeline.sliceRows=500000``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Rows per slice when splitting a large group (fewer for small tables). Groups of up to two slices are not split.
SLICE_ROWS = Setting("spark.wakeline.sliceRows", 125_000)

# Maximum measured size in bytes of a table to broadcast.
BROADCAST_BYTES = Setting("spark.wakeline.broadcastBytes", 64 << 20)

# Input split size in bytes for CSV files, reduced if it would leave cores idle.
SPLIT_BYTES = Setting("spark.wakeline.splitBytes", 32 << 20)

# Total bytes of small files to group into one micro-batch when streaming archives or CSV files.
BATCH_BYTES = Setting("spark.wakeline.batchBytes", 1 << 30)

# Maximum cells of a track's DTW/Frechet cost matrix per task. Larger matrices are tiled across tasks.
TASK_CELLS = Setting("spark.wakeline.taskCells", 1 << 30)

# Maximum fixes per track that a task holds in memory as raw coordinates to align them with the simplified track.
TASK_POINTS = Setting("spark.wakeline.taskPoints", 1_000_000)
