"""Build a GeoJSON map layer of trips from raw position reports in one run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from wakeline.functions.times import utc_month
from wakeline.operators import movement
from wakeline.operators.simplify import DEFAULT_THRESHOLD, Simplifier
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    current_fix,
    tracks_of,
    filter_valid_fixes,
)
from wakeline.problems import log
from wakeline.session import Location, materialize
from wakeline.sinks.tables import JsonLines

_TRIP_KEYS = ["mmsi", "trip_no"]


@dataclass(frozen=True)
class TripLinesResult:
    """The trip lines, one per row, and the number of fixes remaining after each stage."""

    lines: DataFrame
    stage_fixes: dict[str, int]


def export_trip_lines(
    positions: DataFrame,
    destination: Location,
    algorithm: str = "vw",
    threshold: float = DEFAULT_THRESHOLD,
) -> TripLinesResult:
    """Remove duplicates and spikes, segment tracks into trips, and write each simplified trip as a GeoJSON LineString.

    Each trip is simplified as a whole, and stationary trips are dropped. Features are written as JSON Lines,
    partitioned by trip start month, and overwrite any previous output. Only the fixes that remain after simplification
    are collected into a single row.
    """
    simplifier = Simplifier(algorithm, threshold)
    valid_df = filter_valid_fixes(positions).select(*FIX_COLUMNS)
    deduplicated_tracks = (
        movement.drop_consecutive_duplicates(tracks_of(valid_df), "base_date_time")
        .select(*FIX_COLUMNS)
        .transform(materialize)
    )
    segmented_tracks = movement.with_line_breaks(
        movement.remove_spikes(deduplicated_tracks)
    )
    segmented_tracks = segmented_tracks.with_running_sums(
        trip_no=col("starts_line").cast("int")
    )
    trips = materialize(segmented_tracks.rows.select(*FIX_COLUMNS, "trip_no"))
    simplified_by_trip = simplifier.apply(tracks_of(trips, _TRIP_KEYS)).groupBy(
        _TRIP_KEYS
    )
    trip_points_df = materialize(
        simplified_by_trip.agg(sort_array(collect_list(current_fix())).alias("points"))
    )

    times, lons, lats = (
        col("points")[name] for name in ("base_date_time", "lon", "lat")
    )
    has_movement = (array_min(lons) < array_max(lons)) | (
        array_min(lats) < array_max(lats)
    )
    moving_trips_df = trip_points_df.where(has_movement).join(
        trips.groupBy(_TRIP_KEYS).agg(count("*").alias("n_fixes")), _TRIP_KEYS
    )
    time_range = array_min(times).alias("start_time"), array_max(times).alias(
        "end_time"
    )
    lines = moving_trips_df.select(
        "mmsi", *time_range, "n_fixes", lons.alias("lons"), lats.alias("lats")
    )
    features = _to_geojson_features(lines)
    JsonLines(lines.sparkSession, destination, features.schema, "yyyymm").replace(
        features
    )

    n_simplified_fixes = trip_points_df.agg(zeroifnull(F.sum(size("points")))).first()[
        0
    ]
    stage_counts = {
        "valid": valid_df.count(),
        "dedupe": deduplicated_tracks.rows.count(),
        "spikes": trips.count(),
        "simplify": n_simplified_fixes,
    }
    log.info("Fixes left after each stage: %s", stage_counts)
    return TripLinesResult(lines, stage_counts)


def _to_geojson_features(lines: DataFrame) -> DataFrame:
    coordinates = zip_with("lons", "lats", lambda lon, lat: array(lon, lat)).alias(
        "coordinates"
    )
    return lines.select(
        lit("Feature").alias("type"),
        struct(lit("LineString").alias("type"), coordinates).alias("geometry"),
        struct("mmsi", "start_time", "end_time", "n_fixes").alias("properties"),
        utc_month("start_time").alias("yyyymm"),
    )
