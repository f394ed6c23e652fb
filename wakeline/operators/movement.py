"""Detect spikes, trips, stops, reporting gaps, visits and passages in vessel tracks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.geometry import (
    KM_PER_NAUTICAL_MILE,
    great_circle_km,
    interpolate,
    time_fraction,
)
from wakeline.functions.times import seconds_between
from wakeline.operators.boxes import bounds_contain, match_boxes
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    TRACK_ORDER,
    VESSEL_KEYS,
    current_fix,
    tracks_of,
    with_adjacent_fixes,
)
from wakeline.session import materialize

MAX_GAP_SECONDS = 1800

# Speeds over ground in knots. 102.3 is the code for "not available".
STATIONARY_KNOTS = 0.5
MOVING_KNOTS = 2.0
MAX_KNOTS = 102.2
SPIKE_KNOTS = 60.0

# Timestamps have one-second resolution and positions jitter, so shorter intervals would yield spurious speeds.
MIN_STEP_SECONDS = 10
_MIN_JUMPS_FOR_SHARED_MMSI = 20


def has_speed() -> Column:
    return coalesce(col("sog").between(0.0, MAX_KNOTS), lit(False))


def is_stationary() -> Column:
    return coalesce(col("sog").between(0.0, STATIONARY_KNOTS), lit(False))


def is_moving() -> Column:
    return col("sog").between(MOVING_KNOTS, MAX_KNOTS)


def seconds_since_previous() -> Column:
    return seconds_between("previous.base_date_time", "base_date_time")


def seconds_until_next() -> Column:
    return seconds_between("base_date_time", "following.base_date_time")


def _is_not_true(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~coalesce(condition, lit(False))


def drop_consecutive_duplicates(tracks: Sequences, column: str) -> Sequences:
    """Keep the first of consecutive rows with the same ``column`` value. Shares its shuffle with later windows."""
    return tracks.with_neighbours(column).where(
        _is_not_true(col("previous")[column] == col(column))
    )


def _flag_spikes(
    tracks: Sequences, max_knots: float, carried: Sequence[str] = ()
) -> Sequences:
    def implied_knots(neighbour: str, seconds: Column) -> Column:
        nautical_miles = (
            great_circle_km(col(neighbour), current_fix()) / KM_PER_NAUTICAL_MILE
        )
        return nautical_miles / (greatest(seconds, lit(MIN_STEP_SECONDS)) / 3600)

    speeds = with_adjacent_fixes(tracks, *carried).with_columns(
        knots_in=implied_knots("previous", seconds_since_previous()),
        knots_out=implied_knots("following", seconds_until_next()),
    )
    return speeds.with_columns(
        is_spike=(col("knots_in") > max_knots) & (col("knots_out") > max_knots)
    )


def find_spikes(tracks: Sequences, max_knots: float = SPIKE_KNOTS) -> DataFrame:
    """Return the fixes whose implied speeds, ``knots_in`` and ``knots_out``, both exceed ``max_knots``."""
    spikes = _flag_spikes(tracks, max_knots).rows.where("is_spike")
    return spikes.select(*tracks.to_frame().columns, "knots_in", "knots_out")


def remove_spikes(tracks: Sequences, max_knots: float = SPIKE_KNOTS) -> Sequences:
    """Remove the fixes identified by :func:`find_spikes`."""
    despiked = _flag_spikes(tracks, max_knots).where(_is_not_true(col("is_spike")))
    return despiked.select(*tracks.to_frame().columns)


def with_line_breaks(
    tracks: Sequences,
    max_gap: int = MAX_GAP_SECONDS,
    max_knots: float = SPIKE_KNOTS,
    carried: Sequence[str] = (),
) -> Sequences:
    """Add ``starts_line``: whether a reporting gap, a jump or the antimeridian separates a fix from ``previous``.

    The ``previous`` struct also includes the ``carried`` columns.
    """
    is_reachable = (F.abs(col("lon") - col("previous.lon")) <= 180) & (
        col("knots_in") <= max_knots
    )
    is_continuous = is_reachable & (seconds_since_previous() <= max_gap)
    return _flag_spikes(tracks, max_knots, carried).with_columns(
        starts_line=_is_not_true(is_continuous)
    )


def compute_jump_rates(
    tracks: Sequences, max_knots: float = SPIKE_KNOTS, min_jump_rate: float = 0.05
) -> DataFrame:
    """Count each track's steps and jumps (steps faster than ``max_knots``), and flag whether its MMSI ``is_shared``.

    A single vessel jumps only at an occasional bad fix. Vessels sharing an MMSI jump whenever their reports alternate.
    """
    steps = _flag_spikes(tracks, max_knots).rows.groupBy(*tracks.keys)
    is_jump = col("knots_in") > max_knots
    counts = steps.agg(
        count("knots_in").alias("n_steps"), count_if(is_jump).alias("n_jumps")
    )
    jump_threshold = greatest(
        lit(_MIN_JUMPS_FOR_SHARED_MMSI), min_jump_rate * col("n_steps")
    )
    return counts.withColumn("is_shared", col("n_jumps") >= jump_threshold)


def resample(
    tracks: Sequences, tick_seconds: int = 300, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Resample tracks onto a common time grid, without interpolating across reporting gaps or the antimeridian."""
    epoch_seconds = unix_seconds("base_date_time")
    next_fix = col("following")
    can_interpolate = (seconds_until_next() <= max_gap) & (
        F.abs(next_fix["lon"] - col("lon")) <= 180
    )
    covered_until = when(
        can_interpolate, epoch_seconds + seconds_until_next() - 1
    ).otherwise(epoch_seconds)
    first_tick = ceil(epoch_seconds / tick_seconds)
    last_tick = floor(covered_until / tick_seconds)
    ticks = (
        with_adjacent_fixes(drop_consecutive_duplicates(tracks, "base_date_time"))
        .rows.withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("tick", timestamp_seconds(col("tick") * tick_seconds))
    )
    is_interpolated = col("tick") != col("base_date_time")
    interpolated = interpolate(
        current_fix(), next_fix, time_fraction(col("tick"), current_fix(), next_fix)
    )
    position = [
        when(is_interpolated, interpolated[axis]).otherwise(col(axis)).alias(axis)
        for axis in ("lat", "lon")
    ]
    return ticks.select(
        *tracks.keys, "tick", *position, is_interpolated.alias("is_interpolated")
    )


def with_trips(
    tracks: Sequences, max_gap: int = MAX_GAP_SECONDS, ends_at: Column | bool = False
) -> Sequences:
    """Add ``trip_no`` and ``step_km``, the distance from the previous fix of the same trip.

    A trip ends before every reporting gap, and at every fix where ``ends_at`` is true.
    """
    adjacent_fixes = with_adjacent_fixes(
        tracks.with_columns(ends_trip=lit(ends_at)), "ends_trip"
    )
    starts_trip = _is_not_true(
        (seconds_since_previous() <= max_gap) & ~col("previous.ends_trip")
    )
    step_km = when(starts_trip, 0.0).otherwise(
        great_circle_km(col("previous"), current_fix())
    )
    return adjacent_fixes.with_running_sums(
        trip_no=starts_trip.cast("int")
    ).with_columns(step_km=step_km)


def trip_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize the fixes of a trip."""
    return [
        F.min("base_date_time").alias("start_time"),
        F.max("base_date_time").alias("end_time"),
        count("*").alias("n_fixes"),
        F.sum("step_km").alias("distance_km"),
    ]


def find_trips(tracks: Sequences, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per trip, with its start and end times, fix count and distance."""
    return (
        with_trips(tracks, max_gap)
        .rows.groupBy(*tracks.keys, "trip_no")
        .agg(*trip_aggregates())
    )


def find_stops(
    tracks: Sequences, min_seconds: int = 1200, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per contiguous run of stationary fixes lasting at least ``min_seconds``, at its first position."""
    flagged = tracks.with_columns(is_still=is_stationary()).with_neighbours("is_still")
    starts_run = _is_not_true(
        col("previous.is_still") & (seconds_since_previous() <= max_gap)
    )
    stationary_fixes = flagged.with_running_sums(
        run_no=starts_run.cast("int")
    ).rows.where("is_still")
    start = F.min("base_date_time")
    end = F.max("base_date_time")
    runs = stationary_fixes.groupBy(*tracks.keys, "run_no").agg(
        start.alias("start_time"),
        end.alias("end_time"),
        seconds_between(start, end).alias("duration_s"),
        count("*").alias("n_fixes"),
        *[F.max(when(starts_run, col(axis))).alias(axis) for axis in ("lat", "lon")],
    )
    return runs.where(col("duration_s") >= min_seconds).drop("run_no")


def find_reporting_gaps(
    adjacent_fixes: DataFrame, max_gap: int = 3600, columns: Sequence[str] = VESSEL_KEYS
) -> DataFrame:
    """Return one row, including ``columns``, per fix whose ``following`` fix is more than ``max_gap`` seconds later."""
    return adjacent_fixes.where(seconds_until_next() > max_gap).select(
        *columns,
        col("base_date_time").alias("silent_from"),
        col("following.base_date_time").alias("silent_to"),
        seconds_until_next().alias("duration_s"),
        great_circle_km(current_fix(), col("following")).alias("distance_km"),
    )


def find_visits(
    tracks: Sequences, boxes: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per box and contiguous run of a track's fixes inside it.

    Entry and exit fixes can be identified from their neighbours alone, so only those fixes are paired up, regardless
    of how many boxes contain the fixes in between.
    """
    matched_fixes = match_boxes(
        with_adjacent_fixes(tracks).numbered("point_no").rows, boxes
    )
    is_entry = _is_not_true(
        bounds_contain(col("previous")) & (seconds_since_previous() <= max_gap)
    )
    is_exit = _is_not_true(
        bounds_contain(col("following")) & (seconds_until_next() <= max_gap)
    )
    endpoints = matched_fixes.where(is_entry | is_exit).select(
        "box_id",
        *tracks.keys,
        "point_no",
        *TRACK_ORDER,
        is_entry.alias("opens"),
        is_exit.alias("closes"),
    )
    paired = Sequences.of(
        materialize(endpoints), ["box_id", *tracks.keys], ["point_no"]
    ).with_neighbours("base_date_time")
    exit_fix = when(col("closes"), struct("point_no", "base_date_time")).otherwise(
        col("following")
    )
    return paired.rows.where("opens").select(
        "box_id",
        col("report_id").alias("first_report_id"),
        *tracks.keys,
        col("base_date_time").alias("entered_at"),
        exit_fix["base_date_time"].alias("left_at"),
        (exit_fix["point_no"] - col("point_no") + 1).alias("n_fixes"),
    )


def find_passages(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return one row per vessel move from one port to another. Where ports overlap, the lowest ``box_id`` is used."""
    port_matches = match_boxes(fixes.select(*FIX_COLUMNS), ports)
    port_fixes = drop_consecutive_duplicates(
        tracks_of(port_matches, order=(*TRACK_ORDER, "box_id")), "report_id"
    ).with_neighbours()
    return port_fixes.rows.where(col("previous.box_id") != col("box_id")).select(
        "mmsi",
        col("previous.box_id").alias("from_box_id"),
        col("box_id").alias("to_box_id"),
        seconds_since_previous().alias("seconds"),
    )
