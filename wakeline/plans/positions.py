"""Queries that filter, validate and maintain the positions table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.geometry import nan_to_null
from wakeline.jobs import curate
from wakeline.jobs.filter import extract_boxes, select_positions
from wakeline.jobs.resends import (
    LatestReportsTable,
    DailyTracksTable,
    split_delivery_batches,
)
from wakeline.jobs.tiles import TiledStore
from wakeline.operators.months import MonthRange
from wakeline.operators.reports import build_quality_profile
from wakeline.operators.vessels import STATIC_COLUMNS, build_identity_history
from wakeline.plans.common import (
    BOX_CONTAINS_SQL,
    VW_SIMPLIFIER,
    DEDUPE_PER_SECOND_SQL,
    IN_STUDY_BOX_SQL,
    IS_VALID_BOX_SQL,
    REPORTS_SQL,
    STUDY_BOX,
    TRACK_WINDOW_SQL,
    UTC_TIME_SQL,
    read_positions,
)
from wakeline.schema import POSITION_COLUMNS, REPORT_KEY
from wakeline.session import new_temp_path
from wakeline.sinks.tables import write_table
from wakeline.sources.tables import read_table

_TOTALS_SQL = "count(DISTINCT mmsi) AS n_vessels, min(base_date_time) AS first_time, max(base_date_time) AS last_time"


def select_months_and_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a month-partitioned table to December 2022 through February 2023 and the study bounding box."""
    positions_df = read_positions(spark, data_dir).select(
        "report_id", "yyyymm", *REPORT_KEY, "lat", "lon"
    )
    partitioned_df = write_table(
        positions_df, new_temp_path(spark, "by-month"), "yyyymm"
    )
    return select_positions(partitioned_df, MonthRange("202212", "202302"), STUDY_BOX)


SELECT_MONTHS_AND_BOX_SQL = f"""
    SELECT report_id, yyyymm, mmsi, base_date_time, lat, lon FROM ais_positions
    WHERE regexp_full_match(yyyymm, '[0-9]{{6}}') AND yyyymm BETWEEN '202212' AND '202302' AND {IN_STUDY_BOX_SQL}
"""


def filter_many_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract for every bounding box in one run and return summary statistics for each."""
    boxes_df = read_table(spark, data_dir, "area_boxes")
    return extract_boxes(
        read_positions(spark, data_dir), boxes_df, new_temp_path(spark, "extracts")
    )


FILTER_MANY_BOXES_SQL = f"""
    SELECT box_id, coalesce({IS_VALID_BOX_SQL}, false) AS is_valid, count(report_id) AS n_rows, {_TOTALS_SQL}
    FROM area_boxes
    LEFT JOIN (SELECT box_id, p.* FROM area_boxes JOIN ais_positions p ON {BOX_CONTAINS_SQL}) USING (box_id)
    GROUP BY ALL
"""


def position_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range and out-of-order values per source file, as a data quality check before use."""
    return build_quality_profile(read_positions(spark, data_dir))


POSITION_QUALITY_PROFILE_SQL = """
    SELECT source_file, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels,
        count(*) - count(mmsi) AS no_mmsi, count(*) - count(base_date_time) AS no_time,
        count(*) - count(*) FILTER (isfinite(lat) AND isfinite(lon)) AS no_place,
        count(*) FILTER (isfinite(lat) AND isfinite(lon) AND (abs(lat) > 90 OR abs(lon) > 180)) AS out_of_range,
        count(*) - count(*) FILTER (sog BETWEEN 0 AND 102.2e0) AS no_speed,
        count(*) - count(*) FILTER (trim(vessel_name, ' ') <> '') AS no_name,
        count(*) FILTER (mmsi IS NOT NULL AND latest > base_date_time) AS out_of_order
    FROM (
        SELECT *, max(base_date_time) OVER (PARTITION BY source_file, mmsi ORDER BY report_id) AS latest
        FROM ais_positions
    )
    GROUP BY source_file
"""


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by vessel and second across all files, counting distinct coordinates to expose conflicts."""
    deduped_df = curate.write_deduplicated_reports(
        read_positions(spark, data_dir), new_temp_path(spark, "first-reports")
    )
    coord_cols = [nan_to_null(axis).alias(axis) for axis in ("lat", "lon")]
    return deduped_df.select(
        *REPORT_KEY,
        "report_id",
        "source_file",
        *coord_cols,
        "n_reports",
        "n_files",
        "n_places",
    )


DEDUPE_REPORTS_SQL = f"""
    SELECT mmsi, base_date_time, min(report_id) AS report_id, first(source_file ORDER BY report_id) AS source_file,
        first(if(isnan(lat), NULL, lat) ORDER BY report_id) AS lat,
        first(if(isnan(lon), NULL, lon) ORDER BY report_id) AS lon,
        count(*) AS n_reports, count(DISTINCT source_file) AS n_files,
        count(DISTINCT (lat, lon)) FILTER (isfinite(lat) AND isfinite(lon)) AS n_places
    FROM ({REPORTS_SQL}) GROUP BY mmsi, base_date_time
"""


def refile_by_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition reports by event-time month instead of source file month, and count the rows that moved."""
    return curate.repartition_by_report_month(
        read_positions(spark, data_dir), new_temp_path(spark, "by-report-month")
    )


REFILE_BY_REPORT_MONTH_SQL = f"""
    SELECT yyyymm, coalesce(strftime({UTC_TIME_SQL}, '%Y%m'), 'unknown') AS report_month,
        yyyymm <> report_month AS is_moved, count(*) AS n_rows, {_TOTALS_SQL}
    FROM ais_positions GROUP BY yyyymm, report_month
"""


def upsert_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving reports into the positions table, keeping the latest delivery per key."""
    target_table = LatestReportsTable(spark, new_temp_path(spark, "current"))
    target_table.load(read_positions(spark, data_dir))
    for batch_id, batch_df in enumerate(
        split_delivery_batches(read_table(spark, data_dir, "ais_resends"), count=2)
    ):
        target_table.merge(batch_df, f"backlog-{batch_id}")
    return target_table.read()


UPSERT_RESENDS_SQL = f"""
    WITH originals AS ({REPORTS_SQL} {DEDUPE_PER_SECOND_SQL}), winners AS (
        FROM ais_resends WHERE mmsi IS NOT NULL AND base_date_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY sent_at DESC, resend_id DESC) = 1
    )
    SELECT {", ".join(POSITION_COLUMNS)}, NULL::BIGINT AS resend_id, 'kept' AS outcome
    FROM originals ANTI JOIN winners USING (mmsi, base_date_time)
    UNION ALL BY NAME
    SELECT winners.* EXCLUDE (sent_at), if(report_id IS NULL, 'inserted', 'updated') AS outcome
    FROM winners LEFT JOIN originals USING (mmsi, base_date_time)
"""


def refresh_simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build simplified daily tracks, then incrementally refresh only the vessel-days affected by resends."""
    positions_df = read_positions(spark, data_dir)
    table = DailyTracksTable(spark, new_temp_path(spark, "daily-tracks"), VW_SIMPLIFIER)
    table.build(positions_df)
    table.refresh(positions_df, read_table(spark, data_dir, "ais_resends"))
    return table.read()


def vessel_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vessel dimension table from the latest non-empty value of each static attribute."""
    return curate.write_vessel_registry(
        read_positions(spark, data_dir), new_temp_path(spark, "registry")
    )


_LATEST_NON_EMPTY_SQL = "last(trim({0}, ' ') ORDER BY base_date_time, report_id) FILTER (trim({0}, ' ') <> '') AS {0}"
VESSEL_REGISTRY_SQL = f"""
    SELECT mmsi, {", ".join(map(_LATEST_NON_EMPTY_SQL.format, STATIC_COLUMNS))},
        count(*) AS n_reports, min(base_date_time) AS first_seen, max(base_date_time) AS last_seen
    FROM ({REPORTS_SQL}) GROUP BY mmsi
"""


def vessel_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's name, call sign and IMO number."""
    return build_identity_history(read_positions(spark, data_dir))


VESSEL_DETAIL_HISTORY_SQL = f"""
    WITH named AS (
        SELECT mmsi, base_date_time, report_id,
            [trim(coalesce(detail, ''), ' ') FOR detail IN [vessel_name, imo, call_sign]] AS details
        FROM ({REPORTS_SQL}) WHERE trim(vessel_name, ' ') <> ''
    ), versions AS (
        SELECT *, sum(is_new::INT) OVER {TRACK_WINDOW_SQL}::BIGINT AS version_no
        FROM (SELECT *, details IS DISTINCT FROM lag(details) OVER {TRACK_WINDOW_SQL} AS is_new FROM named)
    )
    SELECT mmsi, version_no, details[1] AS vessel_name, details[2] AS imo, details[3] AS call_sign,
        min(base_date_time) AS valid_from, lead(valid_from) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to,
        count(*) AS n_reports
    FROM versions GROUP BY mmsi, version_no, details
"""


def tile_position_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all rows by month and map tile, with smaller tiles where traffic is dense, and return the index."""
    store = TiledStore(spark, new_temp_path(spark, "tiled"))
    store.replace(read_positions(spark, data_dir))
    return store.index()
