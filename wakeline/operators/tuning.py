"""Tune the simplification algorithm and threshold. Each operator ranks the fixes once to evaluate all settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    struct,
    when,
    zeroifnull,
)

from wakeline.operators.measures import share_lost, track_summaries
from wakeline.operators.sequences import Sequences
from wakeline.operators.simplify import (
    rank_by_area,
    rank_by_distance,
    passes_sed_threshold,
    with_levels,
)
from wakeline.operators.tracks import with_sync_distances

COMPARED_ALGORITHMS = ("vw", "rdp", "tdtr")


def sweep_thresholds(
    tracks: Sequences, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the fix count and track length that each algorithm retains at each threshold.

    Totals are grouped ``by`` track keys or ``ship_type``. Without grouping, every setting has a row even on empty input.
    """
    ranked = with_levels(
        tracks, vw=rank_by_area(max(thresholds)), rdp=rank_by_distance(min(thresholds))
    )
    settings = {
        f"{algorithm}_{index}": (algorithm, threshold)
        for algorithm in COMPARED_ALGORITHMS
        for index, threshold in enumerate(thresholds)
    }
    keep_conditions = {
        name: (
            passes_sed_threshold(threshold)
            if algorithm == "tdtr"
            else col(algorithm) > threshold
        )
        for name, (algorithm, threshold) in settings.items()
    }
    setting_totals = [
        struct(
            lit(algorithm).alias("algorithm"),
            lit(threshold).alias("threshold"),
            *[
                zeroifnull(F.sum(f"{name}.{metric}")).alias(metric)
                for metric in ("n_kept", "length_kept")
            ],
        )
        for name, (algorithm, threshold) in settings.items()
    ]
    input_totals = [
        zeroifnull(F.sum(metric)).alias(metric)
        for metric in ("n_points", "length_origin")
    ]
    return (
        track_summaries(ranked, keep_conditions)
        .groupBy(*by)
        .agg(
            count("*").alias("n_tracks"),
            *input_totals,
            array(*setting_totals).alias("outcomes"),
        )
        .select(*by, "n_tracks", "n_points", "length_origin", inline("outcomes"))
        .withColumn("sr", share_lost("n_points", "n_kept"))
    )


def find_min_thresholds(
    tracks: Sequences, by: str, shrink: int, steps_per_degree: int, max_steps: int
) -> DataFrame:
    """Find the smallest Douglas-Peucker threshold per ``by`` group that retains at most ``1 / shrink`` of the fixes.

    Candidates are ``threshold_steps / steps_per_degree`` for 0 to ``max_steps`` steps. If none meets the target,
    ``is_reached`` is false and the row describes the largest candidate.
    """
    overflow_bin = max_steps + 1
    level = least("level", lit(overflow_bin / steps_per_degree))
    # Floating-point error can push the product across a step boundary, so compare against the candidate threshold itself.
    nearest_step = rint(level * steps_per_degree)
    drop_step = (
        nearest_step + (level > nearest_step / steps_per_degree).cast("int")
    ).cast("int")
    histogram = (
        with_levels(tracks, level=rank_by_distance(0.0))
        .rows.groupBy(by, drop_step.alias("threshold_steps"))
        .count()
    )

    # Window partitions stay small: each group has at most one histogram row per candidate.
    window = Window.partitionBy(by)
    n_points = F.sum("count").over(window)
    retention_curve = histogram.withColumns(
        {
            "n_points": n_points,
            "n_kept": n_points - F.sum("count").over(window.orderBy("threshold_steps")),
        }
    )
    meets_target = (col("threshold_steps") < overflow_bin) & (
        col("n_kept") * shrink <= col("n_points")
    )
    min_steps = F.min(when(meets_target, col("threshold_steps")))
    n_never_dropped = F.sum(when(col("threshold_steps") == overflow_bin, col("count")))
    return retention_curve.groupBy(by, "n_points").agg(
        coalesce(min_steps, lit(max_steps)).alias("threshold_steps"),
        min_steps.isNotNull().alias("is_reached"),
        coalesce(F.max(when(meets_target, col("n_kept"))), n_never_dropped).alias(
            "n_kept"
        ),
    )


def sync_distance_quantiles(
    tracks: Sequences, by: str, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate ``sed`` percentiles, grouped by the string column ``by``.

    Each is the ``tdtr`` threshold that would drop that percentage of the fixes with a non-null ``sed``.
    Mergeable sketches give a rank error of at most ``1 / accuracy``.
    """
    distances = with_sync_distances(tracks).rows.where(col("sed").isNotNull())
    estimates = percentile_approx(
        "sed", [percent / 100 for percent in percents], accuracy
    )
    aggregated = distances.groupBy(coalesce(by, lit("")).alias(by)).agg(
        count("*").alias("n_values"),
        lit(list(percents)).alias("pct"),
        estimates.alias("sed_estimate"),
    )
    quantiles = aggregated.select(
        by, "n_values", inline(arrays_zip("pct", "sed_estimate"))
    )
    return quantiles.select(by, "pct", "n_values", "sed_estimate")
