"""Queries for vessel movement and traffic density analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.jobs import map_lines
from wakeline.jobs.curate import write_vessel_sketches
from wakeline.jobs.routes import route_to_ports
from wakeline.operators import movement, traffic
from wakeline.operators.encounters import find_encounters
from wakeline.operators.speed_limits import audit_speeds
from wakeline.operators.strands import separate_strands
from wakeline.operators.tracks import filter_reports, tracks_of, filter_valid_fixes
from wakeline.operators.transits import count_transits
from wakeline.plans.common import (
    BOX_CONTAINS_SQL,
    DEDUPE_PER_SECOND_SQL,
    IN_STUDY_BOX_SQL,
    IS_VALID_BOX_SQL,
    REPORTS_SQL,
    STUDY_BOX,
    TRACK_WINDOW_SQL,
    UTC_TIME_SQL,
    VALID_FIXES_SQL,
    distance_km_sql,
    adjacent_fixes_sql,
    read_positions,
    read_valid_tracks,
)
from wakeline.session import new_temp_path
from wakeline.sources.tables import read_table

_ADJACENT_FIXES_SQL = adjacent_fixes_sql(VALID_FIXES_SQL)


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier fixes with implied inbound and outbound speeds over 60 knots, which every simplifier would keep."""
    return movement.find_spikes(read_valid_tracks(spark, data_dir))


POSITION_SPIKES_SQL = f"""
    SELECT report_id, mmsi, base_date_time, lat, lon,
        {distance_km_sql("a")} / 1.852 * 3600 / greatest(t - a_t, 10) AS knots_in,
        {distance_km_sql("c")} / 1.852 * 3600 / greatest(c_t - t, 10) AS knots_out
    FROM ({_ADJACENT_FIXES_SQL}) WHERE knots_in > 60 AND knots_out > 60
"""


def shared_vessel_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position jumps per track to detect MMSIs shared by several vessels, whose tracks cannot be simplified."""
    return movement.compute_jump_rates(read_valid_tracks(spark, data_dir))


SHARED_VESSEL_NUMBERS_SQL = f"""
    SELECT mmsi, count(a_t) AS n_steps,
        count(*) FILTER ({distance_km_sql("a")} / 1.852 * 3600 / greatest(t - a_t, 10) > 60) AS n_jumps,
        n_jumps >= greatest(20, 5e-2 * n_steps) AS is_shared
    FROM ({_ADJACENT_FIXES_SQL}) GROUP BY mmsi
"""


def separate_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each MMSI's fixes into sub-tracks (strands) that are physically plausible for a single vessel."""
    return separate_strands(read_valid_tracks(spark, data_dir))


def count_cell_transits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track transits per 0.01-degree grid cell, including cells crossed between consecutive fixes."""
    return count_transits(read_valid_tracks(spark, data_dir))


def audit_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time, total distance and distance traveled above 10 knots per vessel and bounding box."""
    return audit_speeds(
        read_positions(spark, data_dir), read_table(spark, data_dir, "area_boxes")
    )


AUDIT_SPEED_LIMITS_SQL = f"""
    WITH steps AS (
        SELECT *, {distance_km_sql("a")} AS km, lag(sog) OVER {TRACK_WINDOW_SQL} AS speed
        FROM ({adjacent_fixes_sql(f"{VALID_FIXES_SQL} {DEDUPE_PER_SECOND_SQL}")})
        QUALIFY t - a_t <= 1800 AND abs(lon - a_lon) <= 180 AND km / 1.852 * 3600 / greatest(t - a_t, 10) <= 60
    ),
    clipped AS (
        SELECT box_id, mmsi, t - a_t AS seconds, km, CASE WHEN speed BETWEEN 0 AND 102.2e0 THEN speed END AS knots,
            (min_lon - a_lon) / nullif(lon - a_lon, 0) AS w, (max_lon - a_lon) / nullif(lon - a_lon, 0) AS e,
            (min_lat - a_lat) / nullif(lat - a_lat, 0) AS s, (max_lat - a_lat) / nullif(lat - a_lat, 0) AS n,
            least(1, greatest(w, e), greatest(s, n)) - greatest(0, least(w, e), least(s, n)) AS inside
        FROM steps JOIN area_boxes ON {IS_VALID_BOX_SQL}
            AND least(lon, a_lon) <= max_lon AND greatest(lon, a_lon) >= min_lon
            AND least(lat, a_lat) <= max_lat AND greatest(lat, a_lat) >= min_lat
    )
    SELECT box_id, mmsi, sum(inside * seconds) AS seconds_inside, sum(inside * km) AS distance_km,
        coalesce(sum(inside * km) FILTER (knots > 10), 0) AS fast_km,
        coalesce(sum(inside * km) FILTER (knots IS NULL), 0) AS unknown_km
    FROM clipped WHERE inside >= 1e-6 GROUP BY box_id, mmsi
"""


def quickest_routes_to_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time and next hop from each visited cell to each port, on the graph of all tracks."""
    ports_df = read_table(spark, data_dir, "area_boxes").where(
        col("box_kind") == "port"
    )
    return route_to_ports(
        read_positions(spark, data_dir), ports_df, new_temp_path(spark, "links")
    ).routes


def export_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export simplified trips as a map layer of GeoJSON lines, with duplicates and spikes removed."""
    return map_lines.export_trip_lines(
        read_positions(spark, data_dir), new_temp_path(spark, "trip-lines")
    ).lines


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned five-minute intervals, interpolating between fixes."""
    return movement.resample(read_valid_tracks(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""
    WITH linked AS ({adjacent_fixes_sql(f"{VALID_FIXES_SQL} {DEDUPE_PER_SECOND_SQL}")})
    SELECT mmsi, base_date_time AS tick, lat, lon, false AS is_interpolated FROM linked WHERE t % 300 = 0
    UNION ALL
    SELECT mmsi, to_timestamp(tick), lat + (c_lat - lat) * (tick - t) / (c_t - t),
        lon + (c_lon - lon) * (tick - t) / (c_t - t), true
    FROM (
        SELECT *, unnest(range(t - t % 300 + 300, c_t, 300)) AS tick FROM linked
        WHERE c_t - t <= 1800 AND abs(c_lon - lon) <= 180
    )
"""


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's track into trips at gaps over 30 minutes, with start time, end time and distance."""
    return movement.find_trips(read_valid_tracks(spark, data_dir))


SPLIT_TRIPS_SQL = f"""
    SELECT mmsi, trip_no, min(base_date_time) AS start_time, max(base_date_time) AS end_time, count(*) AS n_fixes,
        coalesce(sum({distance_km_sql("a")}) FILTER (t - a_t <= 1800), 0) AS distance_km
    FROM (SELECT *, 1 + count(*) FILTER (t - a_t > 1800) OVER {TRACK_WINDOW_SQL} AS trip_no FROM ({_ADJACENT_FIXES_SQL}))
    GROUP BY mmsi, trip_no
"""


def detect_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each stop where a vessel was stationary for at least 20 minutes."""
    return movement.find_stops(read_valid_tracks(spark, data_dir, "sog"))


DETECT_STOPS_SQL = f"""
    SELECT mmsi, min(base_date_time) AS start_time, max(base_date_time) AS end_time, max(t) - min(t) AS duration_s,
        count(*) AS n_fixes, arg_min(lat, point_no) AS lat, arg_min(lon, point_no) AS lon
    FROM (
        SELECT *, point_no - row_number() OVER track + count(*) FILTER (t - a_t > 1800) OVER track AS run
        FROM ({_ADJACENT_FIXES_SQL}) WHERE sog BETWEEN 0 AND 0.5 WINDOW track AS {TRACK_WINDOW_SQL}
    )
    GROUP BY mmsi, run HAVING duration_s >= 1200
"""


def box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and exit times of each vessel's visits to each bounding box."""
    return movement.find_visits(
        read_valid_tracks(spark, data_dir), read_table(spark, data_dir, "area_boxes")
    )


BOX_VISITS_SQL = f"""
    SELECT box_id, arg_min(report_id, point_no) AS first_report_id, mmsi, min(base_date_time) AS entered_at,
        max(base_date_time) AS left_at, count(*) AS n_fixes
    FROM (
        SELECT *, point_no - row_number() OVER inside + count(*) FILTER (t - a_t > 1800) OVER inside AS run
        FROM ({_ADJACENT_FIXES_SQL}) JOIN area_boxes ON {BOX_CONTAINS_SQL}
        WINDOW inside AS (PARTITION BY box_id, mmsi ORDER BY point_no)
    )
    GROUP BY box_id, mmsi, run
"""


def port_to_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passage counts, distinct vessels and travel times by origin and destination port."""
    ports_df = read_table(spark, data_dir, "area_boxes").where(
        col("box_kind") == "port"
    )
    return traffic.aggregate_port_flows(
        movement.find_passages(
            filter_valid_fixes(read_positions(spark, data_dir)), ports_df
        )
    )


PORT_TO_PORT_FLOWS_SQL = f"""
    WITH calls AS (
        SELECT report_id, mmsi, base_date_time, min(box_id) AS to_box_id
        FROM ({VALID_FIXES_SQL}) JOIN area_boxes ON box_kind = 'port' AND {BOX_CONTAINS_SQL} GROUP BY ALL
    )
    SELECT from_box_id, to_box_id, count(*) AS n_passages, count(DISTINCT mmsi) AS n_vessels,
        min(seconds)::BIGINT AS min_seconds, avg(seconds) AS mean_seconds
    FROM (
        SELECT *, lag(to_box_id) OVER track AS from_box_id,
            epoch(base_date_time) - lag(epoch(base_date_time)) OVER track AS seconds
        FROM calls WINDOW track AS {TRACK_WINDOW_SQL}
    )
    WHERE from_box_id <> to_box_id GROUP BY ALL
"""


def daily_traffic_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vessels, fixes, observed time and distance by day and vessel type within the study bounding box."""
    return traffic.aggregate_daily_traffic(
        tracks_of(
            filter_reports(read_positions(spark, data_dir)).where(STUDY_BOX.holds())
        )
    )


DAILY_TRAFFIC_BY_TYPE_SQL = f"""
    SELECT {UTC_TIME_SQL}::DATE AS report_day, coalesce(vessel_type, '') AS vessel_type, count(*) AS n_fixes,
        count(DISTINCT mmsi) AS n_vessels, coalesce(sum(t - a_t) FILTER (t - a_t <= 1800), 0)::BIGINT AS step_seconds,
        coalesce(sum({distance_km_sql("a")}) FILTER (t - a_t <= 1800), 0) AS distance_km
    FROM ({adjacent_fixes_sql(f"{REPORTS_SQL} AND {IN_STUDY_BOX_SQL} {DEDUPE_PER_SECOND_SQL}")}) GROUP BY ALL
"""


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fixes, distinct vessels and dwell time by month and 0.01-degree grid cell."""
    return traffic.build_density_grid(
        read_valid_tracks(spark, data_dir), cells_per_degree=100
    )


TRAFFIC_DENSITY_GRID_SQL = f"""
    SELECT strftime({UTC_TIME_SQL}, '%Y%m') AS report_month, floor(lon * 100)::INT AS cell_x,
        floor(lat * 100)::INT AS cell_y, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
        coalesce(sum(c_t - t) FILTER (c_t - t <= 1800), 0)::BIGINT AS vessel_seconds
    FROM ({_ADJACENT_FIXES_SQL}) GROUP BY ALL
"""


def vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that came within 500 meters of each other."""
    return find_encounters(
        filter_valid_fixes(read_positions(spark, data_dir)), radius_m=500.0
    )


VESSEL_ENCOUNTERS_SQL = f"""
    WITH sightings AS (
        SELECT mmsi, lon, lat, to_timestamp(floor(epoch(base_date_time) / 60) * 60) AS seen
        FROM ({VALID_FIXES_SQL}) WHERE sog BETWEEN 2 AND 102.2e0
        QUALIFY row_number() OVER (PARTITION BY mmsi, seen ORDER BY base_date_time, report_id) = 1
    )
    SELECT mmsi AS mmsi_a, mmsi_b, count(*) AS n_minutes, min(seen) AS first_minute, max(seen) AS last_minute,
        min({distance_km_sql("b")} * 1000) AS min_distance_m
    FROM sightings JOIN sightings other(mmsi_b, b_lon, b_lat, seen) USING (seen)
    WHERE mmsi < mmsi_b AND {distance_km_sql("b")} <= 0.5 GROUP BY ALL
"""


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect berths and anchorages as connected components of grid cells with a high density of stationary fixes."""
    return traffic.find_anchorages(filter_valid_fixes(read_positions(spark, data_dir)))


ANCHORAGE_CLUSTERS_SQL = f"""
    WITH RECURSIVE still AS (
        SELECT mmsi, floor(lon * 200)::INT AS cell_x, floor(lat * 200)::INT AS cell_y
        FROM ({VALID_FIXES_SQL}) WHERE sog BETWEEN 0 AND 0.5
    ), dense AS (
        SELECT cell_x, cell_y, count(*) AS n_fixes FROM still GROUP BY ALL HAVING n_fixes >= 5
    ), reached(cell_x, cell_y, x, y) AS (
        SELECT cell_x, cell_y, cell_x, cell_y FROM dense
        UNION
        SELECT reached.cell_x, reached.cell_y, dense.cell_x, dense.cell_y
        FROM reached JOIN dense ON dense.cell_x BETWEEN x - 1 AND x + 1 AND dense.cell_y BETWEEN y - 1 AND y + 1
    )
    SELECT cell_x, cell_y, n_fixes, first(x ORDER BY x, y) AS cluster_x, first(y ORDER BY x, y) AS cluster_y,
        count(DISTINCT (x, y)) AS cluster_cells, count(DISTINCT mmsi) AS cluster_vessels
    FROM dense JOIN reached USING (cell_x, cell_y) JOIN (SELECT DISTINCT * FROM still) calls(mmsi, x, y) USING (x, y)
    GROUP BY ALL
"""


def approx_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per 0.1-degree grid cell, by month and overall, from persisted sketches."""
    sketches_df = write_vessel_sketches(
        read_positions(spark, data_dir), new_temp_path(spark, "sketches")
    )
    return traffic.estimate_vessel_counts(sketches_df)
