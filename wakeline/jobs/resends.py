"""Incrementally update stored tables when reports are resent.

Both tables are partitioned by UTC day, so an update rewrites only the partitions affected by its resends.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from wakeline.functions.times import utc_day, in_date_range
from wakeline.operators.dedupe import deduplicate_reports
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.resends import get_latest_versions, with_upsert_outcome
from wakeline.operators.simplify import Simplifier
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    has_report_key,
    filter_reports,
    tracks_of,
    filter_valid_fixes,
)
from wakeline.schema import POSITION_COLUMNS, POSITION_SCHEMA, REPORT_KEY
from wakeline.session import Location, checkpoint, materialize
from wakeline.sinks.tables import Table, cluster_by_partition, partition_values
from wakeline.sources.tables import SCHEMAS

DAY_COLUMN = "report_day"
_TRACK_KEYS = ["mmsi", DAY_COLUMN]


def _with_report_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_COLUMN, utc_day("base_date_time"))


def split_delivery_batches(resends: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split a backlog of resends into ``count`` batches covering equal intervals of delivery time."""
    sent_seconds = unix_seconds("sent_at")
    min_sent, max_sent = resends.agg(F.min(sent_seconds), F.max(sent_seconds)).first()
    if min_sent is not None:
        for batch_index in range(count):
            start, end = (
                min_sent + (max_sent + 1 - min_sent) * boundary // count
                for boundary in (batch_index, batch_index + 1)
            )
            yield resends.where((sent_seconds >= start) & (sent_seconds < end))


class LatestReportsTable:
    """A table that keeps the most recently delivered report for each vessel and second."""

    def __init__(self, spark: SparkSession, location: Location):
        schema = f"report_id bigint, {POSITION_SCHEMA}, resend_id bigint, sent_at timestamp, {DAY_COLUMN} date"
        self.table = Table(spark, f"{location}/reports", schema, DAY_COLUMN)
        self.keyless_positions = Table(
            spark, f"{location}/keyless_positions", SCHEMAS["ais_positions"], "yyyymm"
        )
        keyless_resends_schema = f"{SCHEMAS['ais_resends']}, batch string"
        self.keyless_resends = Table(
            spark, f"{location}/keyless_resends", keyless_resends_schema, "batch"
        )

    def load(self, positions: DataFrame) -> None:
        """Overwrite the table with the first report per key. Rows missing a vessel or timestamp are quarantined."""
        self.keyless_positions.replace(positions.where(~has_report_key()))
        deduplicated_df = deduplicate_reports(
            positions.select("report_id", *POSITION_COLUMNS)
        )
        null_resend_columns = {
            "resend_id": lit(None).cast("bigint"),
            "sent_at": lit(None).cast("timestamp"),
        }
        self.table.replace(
            cluster_by_partition(
                _with_report_day(deduplicated_df.withColumns(null_resend_columns)),
                DAY_COLUMN,
            )
        )

    def merge(self, resends: DataFrame, batch: str) -> None:
        """Upsert a named batch of resends. The merge is idempotent and independent of batch order."""
        self.keyless_resends.put(
            resends.where(~has_report_key()).withColumn("batch", lit(batch))
        )
        updates_df = _with_report_day(filter_reports(resends))
        update_keys = checkpoint(updates_df.select(*REPORT_KEY).distinct())
        days = partition_values(_with_report_day(update_keys), DAY_COLUMN)
        self.table.update(
            days,
            lambda existing_df: get_latest_versions(existing_df, updates_df),
            broadcast_if_small(update_keys),
        )

    def read(self) -> DataFrame:
        return with_upsert_outcome(self.table.read()).select(
            *POSITION_COLUMNS, "resend_id", "outcome"
        )


class DailyTracksTable:
    """A table of simplified tracks, one per vessel and UTC day."""

    def __init__(self, spark: SparkSession, location: Location, simplifier: Simplifier):
        schema = f"mmsi bigint, base_date_time timestamp, lat double, lon double, is_refreshed boolean, {DAY_COLUMN} date"
        self.table = Table(spark, location, schema, DAY_COLUMN)
        self.simplifier = simplifier

    def build(self, positions: DataFrame) -> None:
        """Rebuild all tracks from the first report for each vessel and second."""
        tracks = self._simplified(
            deduplicate_reports(positions.select(*FIX_COLUMNS)), is_refreshed=False
        )
        self.table.replace(cluster_by_partition(tracks, DAY_COLUMN))

    def refresh(
        self,
        positions: DataFrame,
        resends: DataFrame,
        new_resends: DataFrame | None = None,
    ) -> None:
        """Recompute only the tracks affected by ``new_resends`` (default: all), using all positions and resends."""
        updates_df = resends if new_resends is None else new_resends
        affected_keys = checkpoint(
            _with_report_day(filter_reports(updates_df)).select(_TRACK_KEYS).distinct()
        )
        days, affected_keys = partition_values(
            affected_keys, DAY_COLUMN
        ), broadcast_if_small(affected_keys)
        if not days:
            return

        def filter_affected_tracks(df: DataFrame, *version_columns: str) -> DataFrame:
            in_range_df = _with_report_day(
                df.where(in_date_range(col("base_date_time"), min(days), max(days)))
            )
            return in_range_df.join(affected_keys, _TRACK_KEYS, "left_semi").select(
                *version_columns, *REPORT_KEY, "lat", "lon"
            )

        versions = filter_affected_tracks(
            positions, "report_id"
        ), filter_affected_tracks(resends, "resend_id", "sent_at")
        recomputed_df = self._simplified(
            get_latest_versions(*versions), is_refreshed=True
        )
        self.table.update(
            days,
            lambda existing_df: existing_df.join(
                affected_keys, _TRACK_KEYS, "left_anti"
            ).unionByName(recomputed_df),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(DAY_COLUMN)

    def _simplified(self, reports: DataFrame, is_refreshed: bool) -> DataFrame:
        fixes = materialize(
            _with_report_day(
                filter_valid_fixes(reports).select(*REPORT_KEY, "lat", "lon")
            )
        )
        simplified_df = self.simplifier.apply(
            tracks_of(fixes, _TRACK_KEYS, ["base_date_time"])
        )
        return simplified_df.withColumn("is_refreshed", lit(is_refreshed))
