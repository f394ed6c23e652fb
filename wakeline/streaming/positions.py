"""Live tables over a stream of position reports. Each always matches a batch run over all reports received so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import floor_time, utc_day
from wakeline.operators import movement, vessels
from wakeline.operators.boxes import match_boxes
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.tracks import filter_valid_fixes
from wakeline.session import Location, materialize, qualify_path
from wakeline.sinks.tables import Table
from wakeline.streaming.logs import PartitionedBatchLog
from wakeline.streaming.runner import TriggerConfig, read_position_stream, start

DAY_COLUMN = "report_day"


class LatestPositions:
    """Maintains each vessel's last known position and fix count.

    Spark's state store holds one row per vessel. Each batch writes only the changed vessels to the next partition in a
    ring buffer of size ``slots``. On wraparound, a full snapshot is written to slot 0 so the other slots can be reused.
    """

    def __init__(self, spark: SparkSession, base_dir: Location, slots: int = 32):
        self.spark = spark
        self.home = qualify_path(spark, base_dir)
        self.slots = slots
        schema = (
            "mmsi bigint, report_id bigint, base_date_time timestamp, lat double, lon double, sog double, "
            "vessel_name string, n_fixes bigint, slot int"
        )
        self.table = Table(spark, f"{self.home}/latest", schema, "slot")

    def start(
        self, input_dir: Location, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        latest = vessels.get_latest_fixes(
            read_position_stream(self.spark, input_dir, trigger_config)
        )
        return start(latest, self.write_batch, self.home, trigger_config, mode="update")

    def read(self) -> DataFrame:
        return _get_latest_per_vessel(self.table.read().drop("slot"))

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        slot = batch_id % self.slots
        if slot:
            self.table.put(updates.withColumn("slot", lit(slot)))
        else:
            self.table.update(
                [0],
                lambda _: _get_latest_per_vessel(
                    self.read().unionByName(updates)
                ).withColumn("slot", lit(0)),
            )


def _get_latest_per_vessel(versions: DataFrame) -> DataFrame:
    """Return the row with the highest fix count for each vessel."""
    return deduplicate_by_key(
        versions.withColumn("age", -col("n_fixes")), ["mmsi"], ["age"]
    ).drop("age")


class BoundingBoxTraffic:
    """Maintains the fix count, distinct vessel count and mean speed per bounding box and UTC hour.

    Exact distinct counts are not additive, so each batch logs partial aggregates per vessel. Only the boxes and hours
    affected by a batch are re-aggregated.
    """

    def __init__(self, spark: SparkSession, base_dir: Location, boxes: DataFrame):
        self.spark = spark
        self.home = qualify_path(spark, base_dir)
        self.boxes = boxes
        key_fields = "box_id bigint, hour_start timestamp"
        per_vessel_schema = f"{key_fields}, mmsi bigint, n_fixes bigint, n_speeds bigint, sum_sog double"
        self.log = PartitionedBatchLog(
            spark,
            f"{self.home}/vessel_hours",
            f"{per_vessel_schema}, {DAY_COLUMN} date",
            DAY_COLUMN,
        )
        schema = f"{key_fields}, n_fixes bigint, n_vessels bigint, mean_sog double, {DAY_COLUMN} date"
        self.table = Table(spark, f"{self.home}/hours", schema, DAY_COLUMN)

    def start(
        self, input_dir: Location, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        return start(
            filter_valid_fixes(
                read_position_stream(self.spark, input_dir, trigger_config)
            ),
            self.write_batch,
            self.home,
            trigger_config,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(DAY_COLUMN)

    def write_batch(self, fixes: DataFrame, batch_id: int) -> None:
        group_keys = ["box_id", "hour_start", DAY_COLUMN]
        fixes_with_hour = fixes.withColumns(
            {
                "hour_start": floor_time("base_date_time", 3600),
                DAY_COLUMN: utc_day("base_date_time"),
            }
        )
        speed = when(movement.has_speed(), col("sog"))
        per_vessel = (
            match_boxes(fixes_with_hour, self.boxes)
            .groupBy(*group_keys, "mmsi")
            .agg(
                count("*").alias("n_fixes"),
                count(speed).alias("n_speeds"),
                F.sum(speed).alias("sum_sog"),
            )
        )
        per_vessel = materialize(per_vessel)
        affected_days, partial_aggregates = self.log.add(per_vessel, batch_id)
        affected_keys = broadcast_if_small(per_vessel.select(group_keys).distinct())
        hourly_stats = (
            partial_aggregates.join(affected_keys, group_keys, "left_semi")
            .groupBy(group_keys)
            .agg(
                F.sum("n_fixes").alias("n_fixes"),
                count_distinct("mmsi").alias("n_vessels"),
                try_divide(F.sum("sum_sog"), F.sum("n_speeds")).alias("mean_sog"),
            )
        )
        self.table.update(
            affected_days,
            lambda existing: existing.join(
                affected_keys, group_keys, "left_anti"
            ).unionByName(hourly_stats),
        )
