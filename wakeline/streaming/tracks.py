"""Streaming tables whose rows are derived from each fix and its two neighbours in the vessel's track.

A late fix changes the rows derived from its neighbours, which may be a year away. To keep a batch's work from growing
with history, each fix is resolved in the smallest period that contains both its neighbours: day, month, or all time.
Only a vessel's first and last fix in a period, its *boundary fixes*, are passed to the next larger period. All data is
partitioned by period and vessel hash bucket (the ``shelf`` column). A batch recomputes only the affected partitions:
days from their fixes, months from the daily boundary fixes, and all time from two fixes per vessel and month.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.frames import union_all
from wakeline.functions.geometry import synchronized_distance
from wakeline.functions.times import utc_day, utc_month
from wakeline.operators import movement
from wakeline.operators.simplify import Simplifier, passes_sed_threshold
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    TRACK_ORDER,
    current_fix,
    tracks_of,
    filter_valid_fixes,
    with_adjacent_fixes,
)
from wakeline.session import Location, qualify_path
from wakeline.sinks.tables import Table, cluster_by_partition
from wakeline.streaming.logs import PartitionedBatchLog
from wakeline.streaming.runner import TriggerConfig, read_position_stream, start

_FIX_SCHEMA = (
    "report_id bigint, mmsi bigint, base_date_time timestamp, lat double, lon double"
)
_NEIGHBOUR_TYPE = (
    "struct<base_date_time: timestamp, report_id: bigint, lon: double, lat: double>"
)
_LINKED_FIX_SCHEMA = f"{_FIX_SCHEMA}, previous {_NEIGHBOUR_TYPE}, following {_NEIGHBOUR_TYPE}, shelf string"
_ALL_TIME_PERIOD = "all"

DEFAULT_BUCKETS = 8


class _NeighbourTable(ABC):
    """Base class for streaming tables derived from each fix and its neighbours.

    Rows are stored in the partition where their fix was resolved, such as ``2024-01-31_5``, ``202401_5`` or ``all_5``.
    ``num_buckets`` must stay the same for the life of the table.
    """

    def __init__(
        self, spark: SparkSession, base_path: Location, schema: str, num_buckets: int
    ):
        self.spark = spark
        self.home = qualify_path(spark, base_path)
        self.buckets = num_buckets
        self.log = PartitionedBatchLog(
            spark, f"{self.home}/fixes", f"{_FIX_SCHEMA}, shelf string", "shelf"
        )
        self.rims = Table(spark, f"{self.home}/rims", _LINKED_FIX_SCHEMA, "shelf")
        self.table = Table(
            spark, f"{self.home}/rows", f"{schema}, shelf string", "shelf"
        )

    def start(
        self, input_path: Location, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        fixes = filter_valid_fixes(
            read_position_stream(self.spark, input_path, trigger)
        ).select(*FIX_COLUMNS)
        return start(fixes, self.write_batch, self.home, trigger)

    def read(self) -> DataFrame:
        return self.table.read().drop("shelf")

    def write_batch(self, fixes: DataFrame, batch_id: int) -> None:
        day_partitions, logged_fixes = self.log.add(
            self._shelved(fixes, utc_day("base_date_time")), batch_id
        )
        month_partitions = set(map(_to_month_partition, day_partitions))
        all_time_partitions = set(map(_to_all_time_partition, day_partitions))
        is_boundary = isnull("previous") | isnull("following")
        daily_df = (
            with_adjacent_fixes(tracks_of(logged_fixes, ["mmsi", "shelf"]))
            .to_frame()
            .persist()
        )
        try:
            self.rims.put(cluster_by_partition(daily_df.where(is_boundary), "shelf"))
            days_to_read = [
                day
                for day in self.rims.stored_values()
                if "-" in day and _to_month_partition(day) in month_partitions
            ]
            monthly_df = _fill_missing_neighbours(
                self._shelved(self.rims.read(days_to_read), utc_month("base_date_time"))
            )
            self.rims.put(cluster_by_partition(monthly_df.where(is_boundary), "shelf"))
            months_to_read = [
                month
                for month in self.rims.stored_values()
                if "-" not in month
                and _to_all_time_partition(month) in all_time_partitions
            ]
            all_time_df = _fill_missing_neighbours(
                self._shelved(self.rims.read(months_to_read), lit(_ALL_TIME_PERIOD))
            )

            resolved_df = union_all(
                [
                    daily_df.where(~is_boundary),
                    monthly_df.where(~is_boundary),
                    all_time_df,
                ]
            )
            self.table.replace(
                cluster_by_partition(self._derive(resolved_df), "shelf"),
                [*day_partitions, *month_partitions, *all_time_partitions],
            )
        finally:
            daily_df.unpersist()

    def _shelved(self, fixes: DataFrame, period: Column) -> DataFrame:
        return fixes.withColumn(
            "shelf", concat_ws("_", period, pmod(F.hash("mmsi"), self.buckets))
        )

    @abstractmethod
    def _derive(self, linked_fixes: DataFrame) -> DataFrame:
        """Derive the output rows from fixes with ``previous``, ``following`` and ``shelf`` columns."""


def _to_month_partition(day_shelf: str) -> str:
    day, bucket = day_shelf.split("_")
    return f"{day.replace('-', '')[:-2]}_{bucket}"


def _to_all_time_partition(shelf: str) -> str:
    return f"{_ALL_TIME_PERIOD}_{shelf.split('_')[1]}"


def _fill_missing_neighbours(boundary_fixes: DataFrame) -> DataFrame:
    """Fill in missing neighbours within a larger period.

    The window stays small: each vessel has at most two rows per day or month.
    """
    track_window = Window.partitionBy("mmsi", "shelf").orderBy(*TRACK_ORDER)
    fix = struct(*TRACK_ORDER, "lon", "lat")
    return boundary_fixes.withColumns(
        {
            "previous": coalesce("previous", lag(fix).over(track_window)),
            "following": coalesce("following", lead(fix).over(track_window)),
        }
    )


class TimeSimplifiedTracks(_NeighbourTable):
    """Streaming table of the fixes retained by ``tdtr``. A late fix may remove or restore its neighbours."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: Location,
        threshold: float,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        self.simplifier = Simplifier("tdtr", threshold)
        super().__init__(spark, base_path, _FIX_SCHEMA, num_buckets)

    def _derive(self, linked_fixes: DataFrame) -> DataFrame:
        with_sed = linked_fixes.withColumn(
            "sed",
            synchronized_distance(current_fix(), col("previous"), col("following")),
        )
        return with_sed.where(passes_sed_threshold(self.simplifier.threshold)).select(
            *FIX_COLUMNS, "shelf"
        )


class ReportingGaps(_NeighbourTable):
    """Streaming table of periods in which a vessel did not report. A late fix may shorten, split or remove a gap."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: Location,
        gap_threshold_s: int = 3600,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        schema = "mmsi bigint, silent_from timestamp, silent_to timestamp, duration_s bigint, distance_km double"
        super().__init__(spark, base_path, schema, num_buckets)
        self.longer_than = gap_threshold_s

    def _derive(self, linked_fixes: DataFrame) -> DataFrame:
        return movement.find_reporting_gaps(
            linked_fixes, self.longer_than, ["mmsi", "shelf"]
        )
