"""Traffic aggregations by day, grid cell, port pair and anchorage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from wakeline.functions.geometry import great_circle_km, grid_cell
from wakeline.functions.times import utc_day, utc_month
from wakeline.operators import movement
from wakeline.operators.components import label_connected_cells
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import current_fix, with_adjacent_fixes
from wakeline.session import checkpoint, materialize

CELL_KEYS = ["cell_x", "cell_y"]
_CLUSTER_KEYS = ["cluster_x", "cluster_y"]

# 2**13 registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13


def aggregate_daily_traffic(
    tracks: Sequences, max_gap: int = movement.MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate fix count, distinct vessels, and step duration and distance per UTC day and vessel type.

    Fixes are first deduplicated to one per vessel and second.
    """
    steps = with_adjacent_fixes(
        movement.drop_consecutive_duplicates(tracks, "base_date_time")
    ).rows
    step_seconds = movement.seconds_since_previous()
    is_within_gap = step_seconds <= max_gap
    day = utc_day("base_date_time")
    vessel_type = coalesce("vessel_type", lit(""))
    return steps.groupBy(day.alias("report_day"), vessel_type.alias("vessel_type")).agg(
        count("*").alias("n_fixes"),
        count_distinct("mmsi").alias("n_vessels"),
        F.sum(when(is_within_gap, step_seconds).otherwise(0)).alias("step_seconds"),
        F.sum(
            when(
                is_within_gap, great_circle_km(col("previous"), current_fix())
            ).otherwise(0.0)
        ).alias("distance_km"),
    )


def build_density_grid(
    tracks: Sequences, cells_per_degree: int, max_gap: int = movement.MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate fix count, distinct vessels and dwell time (seconds until the next fix) per UTC month and cell."""
    dwell_seconds = movement.seconds_until_next()
    month = utc_month("base_date_time").alias("report_month")
    return (
        tracks.with_neighbours()
        .rows.groupBy(month, *grid_cell(cells_per_degree))
        .agg(
            count("*").alias("n_fixes"),
            count_distinct("mmsi").alias("n_vessels"),
            F.sum(when(dwell_seconds <= max_gap, dwell_seconds).otherwise(0)).alias(
                "vessel_seconds"
            ),
        )
    )


def aggregate_port_flows(passages: DataFrame) -> DataFrame:
    """Aggregate passage count, distinct vessels and travel times per origin-destination port pair."""
    return passages.groupBy("from_box_id", "to_box_id").agg(
        count("*").alias("n_passages"),
        count_distinct("mmsi").alias("n_vessels"),
        F.min("seconds").alias("min_seconds"),
        avg("seconds").alias("mean_seconds"),
    )


def build_vessel_sketches(fixes: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the fix count and a HyperLogLog ``sketch`` of MMSIs per cell and UTC month."""
    return fixes.groupBy(
        *grid_cell(cells_per_degree), utc_month("base_date_time").alias("report_month")
    ).agg(
        count("*").alias("n_fixes"),
        hll_sketch_agg("mmsi", _SKETCH_BITS).alias("sketch"),
    )


def estimate_vessel_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct vessels per cell, for each month and for an 'all' rollup."""
    period = explode(array("report_month", lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("report_month", period)
        .groupBy(*CELL_KEYS, "report_month")
        .agg(F.sum("n_fixes").alias("n_fixes"), estimate.alias("vessels_estimate"))
    )


def find_anchorages(
    fixes: DataFrame, cells_per_degree: int = 200, min_fixes: int = 5
) -> DataFrame:
    """Return each cell with at least ``min_fixes`` stationary fixes, labelled with its connected component."""
    stationary_counts = materialize(
        fixes.where(movement.is_stationary())
        .groupBy(*grid_cell(cells_per_degree), "mmsi")
        .count()
    )
    dense_cells = (
        stationary_counts.groupBy(CELL_KEYS)
        .agg(F.sum("count").alias("n_fixes"))
        .where(col("n_fixes") >= min_fixes)
    )
    cells = checkpoint(label_connected_cells(dense_cells))
    cluster_members = lookup_join(stationary_counts, cells, CELL_KEYS).where(
        col("n_fixes").isNotNull()
    )
    cluster_stats = cluster_members.groupBy(_CLUSTER_KEYS).agg(
        count_distinct(*CELL_KEYS).alias("cluster_cells"),
        count_distinct("mmsi").alias("cluster_vessels"),
    )
    return lookup_join(cells, checkpoint(cluster_stats), _CLUSTER_KEYS).select(
        *cells.columns, "cluster_cells", "cluster_vessels"
    )
