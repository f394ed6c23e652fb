"""Find common shipping routes by clustering trips by shape.

Clustering needs no pairwise comparisons and no preset number of routes. Each trip is hashed into one bucket in each of
several shifted grids, based on its length and its start, middle and end points (locality-sensitive hashing). Similar
trips share a bucket in at least one grid, so routes are found by hill climbing to the densest neighbouring bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    cos,
    count,
    equal_null,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    lit,
    log2,
    radians,
    rint,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wakeline.functions.geometry import EARTH_RADIUS_KM, apply_offset_km, offset_km
from wakeline.operators import movement
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import FIX_COLUMNS, current_fix
from wakeline.session import checkpoint, materialize

N_WAYPOINTS = 9

_TRIP_KEYS = ["mmsi", "trip_no"]
_MILLIMETRES_PER_KM = 1_000_000
_N_GRIDS = 8


def compute_trip_shapes(tracks: Sequences) -> DataFrame:
    """Split tracks into trips at stops or reporting gaps, and resample each trip to equidistant ``waypoints``.

    Resampling by distance makes a shape independent of speed and reporting rate. Each waypoint is interpolated from the
    step that contains it, so a trip's fixes are never collected into a single row.
    """
    # Integer millimetres sum to the same total in any order, so every waypoint belongs to exactly one step.
    step_mm = floor(col("step_km") * _MILLIMETRES_PER_KM).alias("step")
    trips = movement.with_trips(
        movement.remove_spikes(tracks), ends_at=movement.is_stationary()
    )
    trips = (
        trips.select(*FIX_COLUMNS, "trip_no", "previous", step_mm)
        .where(col("step") > 0)
        .transform(materialize)
    )
    totals = trips.rows.groupBy(_TRIP_KEYS).agg(
        F.min("previous.base_date_time").alias("start_time"),
        F.sum("step").alias("length"),
    )
    totals = checkpoint(
        totals.withColumn("distance_km", col("length") / _MILLIMETRES_PER_KM)
    )
    steps = (
        Sequences.of(trips.to_frame(), _TRIP_KEYS, trips.order)
        .with_running_sums(sailed=col("step"))
        .to_frame()
    )
    steps = lookup_join(steps, totals, _TRIP_KEYS)

    step_start, step_end = (
        expr(f"({distance_sql}) / length") * (N_WAYPOINTS - 1)
        for distance_sql in ("sailed - step", "sailed")
    )
    first = when(step_start == 0, 0).otherwise(floor(step_start) + 1)
    last = floor(step_end)
    waypoints = steps.withColumn(
        "waypoint_no", explode(when(first <= last, sequence(first, last)))
    )
    fraction = (col("waypoint_no") - step_start) / (step_end - step_start)
    position = apply_offset_km(
        col("previous"),
        *[km * fraction for km in offset_km(col("previous"), current_fix())],
    )
    sorted_waypoints = sort_array(
        collect_list(struct("waypoint_no", position.alias("place")))
    )
    return waypoints.groupBy(*_TRIP_KEYS, "start_time", "distance_km").agg(
        sorted_waypoints["place"].alias("waypoints")
    )


def assign_routes(
    shapes: DataFrame, min_trips: int = 3, tolerance: float = 0.15, min_km: float = 2.0
) -> DataFrame:
    """Assign a ``route_id`` to each trip from :func:`compute_trip_shapes`, or null if it matches no route.

    A trip matches a route if ``offset_km``, the RMS distance of its waypoints from the route's centroid, is at most
    ``tolerance`` times its length. A route needs at least ``min_trips`` such trips. ``is_typical`` flags the trip
    nearest the centroid, whose ``lons`` and ``lats`` represent the route. Trips shorter than ``min_km`` get no route.
    """
    shapes = checkpoint(
        shapes.withColumn("points", transform("waypoints", _to_cartesian))
    )
    eligible_trips = shapes.where(col("distance_km") >= min_km)
    trips = shapes.join(
        _assign_densest_buckets(eligible_trips, cell_share=2 * tolerance),
        _TRIP_KEYS,
        "left",
    )
    trips = _with_route_offsets(
        checkpoint(trips.withColumn("coordinates", flatten("points")))
    )
    is_on_route = col("offset_km") <= tolerance * col("distance_km")
    trips = trips.withColumn("bucket", when(is_on_route, col("bucket")))

    sort_key = struct("offset_km", *_TRIP_KEYS)
    routes = trips.groupBy("bucket").agg(
        count("*").alias("route_trips"), F.min(sort_key).alias("typical")
    )
    has_route = isnotnull("route_trips")
    return lookup_join(
        trips, checkpoint(routes.where(col("route_trips") >= min_trips)), ["bucket"]
    ).select(
        *_TRIP_KEYS,
        "start_time",
        "distance_km",
        when(has_route, col("bucket")).alias("route_id"),
        "route_trips",
        when(has_route, col("offset_km")).alias("offset_km"),
        equal_null("typical", sort_key).alias("is_typical"),
        col("waypoints.lon").alias("lons"),
        col("waypoints.lat").alias("lats"),
    )


def _to_cartesian(place: Column) -> Column:
    """Convert a position to x, y and z in whole metres, avoiding special cases at the antimeridian and the poles."""
    lon = radians(place["lon"])
    lat = radians(place["lat"])
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return array(
        *[rint(1000 * EARTH_RADIUS_KM * component) for component in unit_vector]
    )


def _assign_densest_buckets(shapes: DataFrame, cell_share: float) -> DataFrame:
    """Assign each trip to the densest ``bucket`` that shares a trip with its own densest bucket."""
    shift = col("grid") / _N_GRIDS
    length_bin = floor(log2("distance_km") + shift)
    cell_metres = 1000 * cell_share * F.pow(2.0, length_bin - shift + 0.5)
    anchor_coords = [
        col("points")[index][axis]
        for index in (0, N_WAYPOINTS // 2, N_WAYPOINTS - 1)
        for axis in range(3)
    ]
    bucket = xxhash64(
        "grid",
        length_bin,
        *[floor(value / cell_metres + shift) for value in anchor_coords],
    )
    trip_buckets = shapes.withColumn(
        "grid", explode(lit(list(range(_N_GRIDS))))
    ).select(*_TRIP_KEYS, bucket.alias("bucket"))

    with_counts = lookup_join(
        trip_buckets, checkpoint(trip_buckets.groupBy("bucket").count()), ["bucket"]
    )
    with_densest = checkpoint(
        with_counts.withColumn(
            "own", F.max(struct("count", "bucket")).over(Window.partitionBy(_TRIP_KEYS))
        )
    )
    densest_neighbours = checkpoint(
        with_densest.groupBy("bucket").agg(F.max("own").alias("nearby"))
    )
    assignments = lookup_join(
        with_densest.where(col("bucket") == col("own.bucket")),
        densest_neighbours,
        ["bucket"],
    )
    return assignments.select(*_TRIP_KEYS, "nearby.bucket")


def _with_route_offsets(trips: DataFrame) -> DataFrame:
    centroid = array(
        *[avg(col("coordinates")[index]) for index in range(3 * N_WAYPOINTS)]
    )
    with_centroids = lookup_join(
        trips,
        checkpoint(trips.groupBy("bucket").agg(centroid.alias("mean"))),
        ["bucket"],
    )
    squared_diffs = zip_with(
        "coordinates", "mean", lambda value, mean: (value - mean) ** 2
    )
    sum_of_squares = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return with_centroids.withColumn(
        "offset_km", sqrt(sum_of_squares / N_WAYPOINTS) / 1000
    )
