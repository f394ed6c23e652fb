"""Rank trips by how anomalous they are relative to other vessels of the same category in the same area.

The baseline is a frequency table: the number of distinct vessels per category seen in each grid cell, and in each
*state* within it (a speed band and, when under way, a compass sector). Counting vessels rather than fixes stops one
frequently reporting vessel from dominating the baseline. Scoring is leave-one-out: a vessel's own contribution is
excluded, so it cannot mask its own anomalies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    floor,
    grouping,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    max_by,
    struct,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import grid_cell
from wakeline.models.vessel_type import type_code_to_category
from wakeline.operators import movement
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequences import Sequences
from wakeline.session import checkpoint, materialize

_TRIP_KEYS = ["mmsi", "trip_no"]
_AREA_KEYS = ["category", "cell_x", "cell_y"]
_SPEED_EDGES_KNOTS = (movement.STATIONARY_KNOTS, 5.0, 10.0, 15.0, 22.0, 35.0)
_N_SECTORS = 8
_N_STATES = 1 + len(_SPEED_EDGES_KNOTS) * _N_SECTORS
# Weight of the category-wide prior, in observations, when smoothing a cell's state distribution.
_PRIOR_PSEUDOCOUNT = 4.0


def _motion_state() -> Column:
    """Encode speed band and compass sector as an integer: 0 if stationary, else null if speed or course is missing."""
    band = sum((col("sog") > edge).cast("int") for edge in _SPEED_EDGES_KNOTS[1:])
    sector = when(
        (col("cog") >= 0) & (col("cog") < 360), floor(col("cog") * _N_SECTORS / 360)
    )
    return when(movement.is_stationary(), 0).when(
        movement.has_speed(), 1 + band * _N_SECTORS + sector
    )


def count_trip_states(tracks: Sequences, cells_per_degree: int) -> DataFrame:
    """Count each trip's fixes by area and motion state."""
    category = coalesce(type_code_to_category(col("vessel_type")), lit("other")).alias(
        "category"
    )
    group_columns = (
        category,
        *grid_cell(cells_per_degree),
        _motion_state().alias("state"),
    )
    return (
        movement.with_trips(tracks)
        .rows.groupBy(*_TRIP_KEYS, *group_columns)
        .agg(*movement.trip_aggregates())
    )


def fit_baselines(trip_states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-area and per-category baselines, each with a distinct vessel count and a state-to-count map."""

    def build_baseline(keys: list[str], name: str) -> DataFrame:
        vessel_counts = trip_states.groupingSets(
            [keys, [*keys, "state"]], *keys, "state"
        ).agg(
            count_distinct("mmsi").alias("vessels"),
            (grouping("state") == 1).alias("is_total"),
        )
        has_state = isnotnull("state")
        summary = struct(
            F.max(when(col("is_total"), col("vessels"))).alias("vessels"),
            zeroifnull(F.sum(when(has_state, col("vessels")))).alias("votes"),
            map_from_entries(
                collect_list(when(has_state, struct("state", "vessels")))
            ).alias("states"),
        )
        return vessel_counts.groupBy(keys).agg(summary.alias(name))

    return build_baseline(_AREA_KEYS, "here"), build_baseline(["category"], "overall")


def score_trips(tracks: Sequences, cells_per_degree: int = 10) -> DataFrame:
    """Rank all trips by anomaly ``score``, the mean surprisal of their fixes in bits.

    The score has two components: ``place_score`` for being in cells that few vessels of the category visit, and
    ``motion_score`` for a speed and course that are rare in those cells.
    """
    trip_states = materialize(count_trip_states(tracks, cells_per_degree))
    with_baselines = trip_states
    for baseline, keys in zip(fit_baselines(trip_states), (_AREA_KEYS, ["category"])):
        with_baselines = lookup_join(with_baselines, checkpoint(baseline), keys)

    def count_other_vessels(baseline_column: str) -> Column:
        return col(baseline_column)["states"][col("state")] - 1

    prior_prob = (count_other_vessels("overall") + 1) / (
        col("overall.votes") - 1 + _N_STATES
    )
    state_prob = (count_other_vessels("here") + _PRIOR_PSEUDOCOUNT * prior_prob) / (
        col("here.votes") - 1 + _PRIOR_PSEUDOCOUNT
    )
    visit_prob = (col("here.vessels") - 0.5) / (col("overall.vessels") - 0.5)

    def mean_surprisal(probability: Column) -> Column:
        weight = when(probability.isNotNull(), col("n_fixes"))
        return zeroifnull(F.sum(-log2(probability) * weight) / F.sum(weight))

    trips = with_baselines.groupBy(_TRIP_KEYS).agg(
        max_by("category", struct("n_fixes", "category")).alias("category"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_fixes").alias("n_fixes"),
        mean_surprisal(visit_prob).alias("place_score"),
        mean_surprisal(state_prob).alias("motion_score"),
    )
    # Scores based on only a few fixes are noisy, so shrink those of very short trips towards zero.
    score = (
        (col("place_score") + col("motion_score"))
        * col("n_fixes")
        / (col("n_fixes") + 2)
    )
    trips = checkpoint(trips.withColumn("score", score))
    ranking = Sequences.of(
        trips.withColumn("descending", -col("score")), [], ["descending", *_TRIP_KEYS]
    )
    return ranking.numbered("rank_no").rows.select("rank_no", *trips.columns)
