"""Queries for track simplification, quality metrics and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log10, rint

from wakeline.kernels.coupling import DTW, FRECHET
from wakeline.operators import couplings, measures, tuning
from wakeline.operators.simplify import (
    DEFAULT_THRESHOLD,
    Simplifier,
    reduce_to_budget,
    passes_sed_threshold,
)
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    VESSEL_FILE_KEYS,
    VESSEL_MONTH_KEYS,
    filter_reports,
    tracks_of,
    with_sync_distances,
)
from wakeline.plans.common import (
    VW_SIMPLIFIER,
    RDP_SIMPLIFIER,
    TDTR_SIMPLIFIER,
    FIXES_SQL,
    IN_STUDY_BOX_SQL,
    REPORTS_SQL,
    STUDY_BOX,
    read_finite_tracks,
    adjacent_fixes_sql,
    read_positions,
    read_valid_tracks,
)
from wakeline.schema import POSITION_COLUMNS
from wakeline.session import materialize

_PASSES_SED_THRESHOLD_SQL = f"coalesce(sed >= {TDTR_SIMPLIFIER.threshold}e0, true)"


def box_simplification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TD-TR simplification rate and length loss rate for each vessel in the study bounding box."""
    in_box_df = filter_reports(read_positions(spark, data_dir)).where(STUDY_BOX.holds())
    scored_tracks = with_sync_distances(
        tracks_of(in_box_df.select(*FIX_COLUMNS, "vessel_type"))
    )
    rates_df = measures.reduction_rates(
        scored_tracks.with_columns(keep=passes_sed_threshold(TDTR_SIMPLIFIER.threshold))
    )
    return rates_df.select(
        "mmsi", "n_points", "n_kept", "sr", "length_origin", "length_kept", "llr"
    )


_IN_BOX_SQL = adjacent_fixes_sql(f"{REPORTS_SQL} AND {IN_STUDY_BOX_SQL}")
_KEPT_IN_BOX_SQL = f"SELECT report_id, mmsi, base_date_time, lon, lat FROM ({_IN_BOX_SQL}) WHERE {_PASSES_SED_THRESHOLD_SQL}"
BOX_SIMPLIFICATION_RATE_SQL = f"""
    SELECT mmsi, n_points, n_kept, 1 - n_kept / n_points AS sr, length_origin, length_kept,
        if(length_origin = 0, 0, (length_origin - length_kept) / length_origin) AS llr
    FROM (SELECT mmsi, count(*) AS n_points, coalesce(sum(step), 0) AS length_origin FROM ({_IN_BOX_SQL}) GROUP BY mmsi)
    JOIN (
        SELECT mmsi, count(*) AS n_kept, coalesce(sum(step), 0) AS length_kept
        FROM ({adjacent_fixes_sql(_KEPT_IN_BOX_SQL)}) GROUP BY mmsi
    ) USING (mmsi)
"""


def simplify_merged_vw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify merged monthly tracks with Visvalingam-Whyatt at a threshold of 1e-6 square degrees."""
    return VW_SIMPLIFIER.apply(
        read_finite_tracks(spark, data_dir, keys=VESSEL_MONTH_KEYS)
    )


def simplify_merged_rdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vessel's full track with Douglas-Peucker at a threshold of 0.001 degrees."""
    return RDP_SIMPLIFIER.apply(read_finite_tracks(spark, data_dir))


def simplify_merged_tdtr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vessel's full track by dropping fixes whose SED from their neighbors is below 0.0001 degrees."""
    return TDTR_SIMPLIFIER.apply(read_finite_tracks(spark, data_dir, *POSITION_COLUMNS))


SIMPLIFY_MERGED_TDTR_SQL = f"""
    SELECT report_id, {", ".join(POSITION_COLUMNS)} FROM ({adjacent_fixes_sql(FIXES_SQL)}) WHERE {_PASSES_SED_THRESHOLD_SQL}
"""


def simplify_error_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vessel's full track so that time interpolation recovers every dropped fix within 0.001 degrees."""
    return Simplifier("bounded", 1e-3).apply(read_valid_tracks(spark, data_dir))


def simplify_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each daily track to its 32 most significant points, for overview maps."""
    return reduce_to_budget(
        read_valid_tracks(spark, data_dir, keys=VESSEL_FILE_KEYS), max_points=32
    )


def dtw_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact DTW distance between each daily track and its Douglas-Peucker simplification."""
    daily_tracks = read_finite_tracks(spark, data_dir, keys=VESSEL_FILE_KEYS)
    return couplings.coupling_distances(RDP_SIMPLIFIER.flag(daily_tracks), [DTW])


def frechet_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Frechet distance between each daily track and its TD-TR simplification.

    The simplification threshold does not bound this distance.
    """
    daily_tracks = read_finite_tracks(spark, data_dir, keys=VESSEL_FILE_KEYS)
    return couplings.coupling_distances(TDTR_SIMPLIFIER.flag(daily_tracks), [FRECHET])


def approx_dtw_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the DTW distance under Douglas-Peucker for full vessel tracks, which are too long for exact DTW."""
    return couplings.estimate_distances(
        RDP_SIMPLIFIER.flag(read_finite_tracks(spark, data_dir)), [DTW]
    )


def evaluate_merged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five quality metrics for Visvalingam-Whyatt on monthly tracks. DTW and Frechet are upper bounds."""
    flagged_tracks = VW_SIMPLIFIER.flag(
        read_finite_tracks(spark, data_dir, "vessel_type", keys=VESSEL_MONTH_KEYS)
    )
    return measures.evaluate_tracks(flagged_tracks.transform(materialize), exact=False)


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position error when fixes dropped by Douglas-Peucker are reconstructed by time interpolation."""
    return measures.reconstruction_errors(
        RDP_SIMPLIFIER.flag(read_valid_tracks(spark, data_dir, keys=VESSEL_FILE_KEYS))
    )


def compare_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points and length retained by the three algorithms at the default threshold, per ship type."""
    daily_tracks = read_valid_tracks(
        spark, data_dir, "vessel_type", keys=VESSEL_FILE_KEYS
    )
    comparison_df = tuning.sweep_thresholds(
        daily_tracks, [DEFAULT_THRESHOLD], by=["ship_type"]
    )
    metric_cols = (
        "n_tracks",
        "n_points",
        "n_kept",
        "sr",
        "length_origin",
        "length_kept",
    )
    return comparison_df.select("algorithm", "ship_type", *metric_cols)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points and length retained by each algorithm at thresholds from 1e-7 to 1e-3, for tuning."""
    daily_tracks = read_valid_tracks(
        spark, data_dir, "vessel_type", keys=VESSEL_FILE_KEYS
    )
    exponent = rint(log10("threshold")).cast("int").alias("threshold_exponent")
    sweep_df = tuning.sweep_thresholds(daily_tracks, [1e-7, 1e-6, 1e-5, 1e-4, 1e-3])
    return sweep_df.select("algorithm", exponent, "n_points", "n_kept", "length_kept")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's smallest Douglas-Peucker threshold, in steps of 0.00001 degrees, that gives 5x compression."""
    daily_tracks = read_valid_tracks(spark, data_dir, keys=VESSEL_FILE_KEYS)
    return tuning.find_min_thresholds(
        daily_tracks,
        by="source_file",
        shrink=5,
        steps_per_degree=100_000,
        max_steps=10_000,
    )


def approx_sed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SED quantiles per transceiver class, i.e. the TD-TR thresholds that drop a given fraction of fixes."""
    tracks = read_valid_tracks(spark, data_dir, "transceiver_class")
    return tuning.sync_distance_quantiles(
        tracks, by="transceiver_class", percents=[25, 50, 75, 90, 99]
    )
