"""Predict a moving vessel's position several minutes ahead, to fill gaps in reception.

The model blends two dead-reckoning estimates: one from the reported speed and course, and one from the last observed
step. Ridge regression is fitted to the residuals of plain dead reckoning, so with few training examples the model
stays close to that baseline. It is fitted twice, the second time excluding examples with large residuals under the
first fit, since position jumps and course reversals would otherwise dominate the squared error.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    cos,
    explode,
    expr,
    hypot,
    lit,
    percentile_approx,
    radians,
    sin,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from wakeline.functions.geometry import (
    KM_PER_NAUTICAL_MILE,
    great_circle_km,
    apply_offset_km,
    offset_km,
)
from wakeline.functions.times import seconds_between
from wakeline.operators import movement
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import FIX_COLUMNS, VESSEL_KEYS, current_fix
from wakeline.problems import log
from wakeline.session import materialize

_AXES = ("east", "north")
_KM_PER_KNOT_SECOND = KM_PER_NAUTICAL_MILE / 3600
# Feature order: reported velocity, last-step minus reported velocity, last-step velocity if no course is reported.
_DEAD_RECKONING_WEIGHTS = (1.0, 0.0, 1.0)
# Outlier cutoff for each fit: the maximum residual as a fraction of the distance expected at the reported speed.
_RESIDUAL_THRESHOLDS = (1.0, 0.3)
# L2 penalty towards the dead-reckoning weights, in square kilometres; roughly the weight of one training example.
_RIDGE_PENALTY = 10.0


def build_examples(fixes: DataFrame, horizon: tuple[int, int]) -> DataFrame:
    """Pair each moving fix with its ``previous`` fix and its ``target``, the first fix within ``horizon`` (seconds).

    This as-of join is implemented by sorting instead of joining. Each fix is duplicated as a candidate, keyed by the
    latest time for which it could be a target. Each example then takes the next candidate in sort order.
    """
    min_horizon_s, max_horizon_s = horizon
    is_candidate = col("is_candidate")
    exploded = fixes.select(
        *FIX_COLUMNS, "sog", "cog", explode(lit([False, True])).alias("is_candidate")
    )
    exploded = exploded.withColumn(
        "filed_at",
        unix_seconds("base_date_time") - when(is_candidate, min_horizon_s).otherwise(0),
    )
    matched = Sequences.of(
        exploded, VESSEL_KEYS, ["filed_at", "is_candidate", "report_id"]
    ).with_nearest(
        before={"previous": when(~is_candidate, current_fix())},
        after={"target": when(is_candidate, current_fix())},
    )
    examples = matched.rows.withColumn(
        "horizon_s", seconds_between("base_date_time", "target.base_date_time")
    )
    examples = examples.where(
        ~is_candidate & movement.is_moving() & (col("horizon_s") <= max_horizon_s)
    )
    return examples.select(
        *FIX_COLUMNS, "sog", "cog", "previous", "target", "horizon_s"
    )


def _build_features() -> dict[str, list[Column]]:
    """Build the feature columns for each axis, as displacements in kilometres over the horizon."""
    speed = col("sog") * _KM_PER_KNOT_SECOND
    horizon = col("horizon_s")
    course = radians("cog")
    has_course = coalesce((col("cog") >= 0) & (col("cog") < 360), lit(False))
    step = offset_km(col("previous"), current_fix())
    step_seconds = movement.seconds_since_previous()
    has_valid_step = step_seconds.between(1, movement.MAX_GAP_SECONDS) & (
        hypot(*step) <= 2 * speed * step_seconds
    )
    features = {}
    for axis, component, step_km in zip(_AXES, (sin, cos), step):
        reported = when(has_course, speed * component(course) * horizon)
        observed = when(has_valid_step, try_divide(step_km, step_seconds) * horizon)
        axis_features = reported, observed - reported, when(~has_course, observed)
        features[axis] = list(map(zeroifnull, axis_features))
    return features


def _predicted_km(axis: str, weights: tuple[float, ...]) -> Column:
    return sum(col(axis)[index] * weight for index, weight in enumerate(weights))


def fit_weights(examples: DataFrame) -> tuple[float, ...]:
    """Fit the model weights on any number of examples with ``east`` and ``north`` feature columns."""
    weights, actual = _DEAD_RECKONING_WEIGHTS, dict(
        zip(_AXES, offset_km(current_fix(), col("target")))
    )
    expected_km = col("sog") * _KM_PER_KNOT_SECOND * col("horizon_s")
    n_features = len(_DEAD_RECKONING_WEIGHTS)
    # Treat each axis as a separate sample with shared weights, so the model has no directional bias.
    samples = [
        array_append(axis, actual[axis] - _predicted_km(axis, _DEAD_RECKONING_WEIGHTS))
        for axis in _AXES
    ]
    products = [
        zeroifnull(F.sum(expr(f"terms[{a}] * terms[{b}]")))
        for a in range(n_features)
        for b in range(n_features + 1)
    ]
    for threshold in _RESIDUAL_THRESHOLDS:
        residual_km = hypot(
            *[_predicted_km(axis, weights) - actual[axis] for axis in _AXES]
        )
        inliers = examples.where(residual_km <= threshold * expected_km).select(
            explode(array(*samples)).alias("terms")
        )
        moments = np.reshape(
            tuple(inliers.agg(*products).first()), (n_features, n_features + 1)
        )
        correction = np.linalg.solve(
            moments[:, :n_features] + _RIDGE_PENALTY * np.eye(n_features),
            moments[:, n_features],
        )
        weights = tuple((_DEAD_RECKONING_WEIGHTS + correction).tolist())
    return weights


@dataclass(frozen=True)
class Forecast:
    """Test-period predictions, with the median errors of the model and of a no-movement baseline."""

    predictions: DataFrame
    weights: tuple[float, ...]
    median_error_km: float | None
    median_standstill_error_km: float | None


def forecast_positions(
    fixes: DataFrame, test_from: datetime, horizon: tuple[int, int] = (600, 900)
) -> Forecast:
    """Train on examples whose target is before ``test_from``, and predict those that start at or after it."""
    features = {axis: array(*values) for axis, values in _build_features().items()}
    examples = materialize(
        build_examples(fixes, horizon).withColumns(features).drop("previous")
    )
    weights = fit_weights(examples.where(col("target.base_date_time") < test_from))
    predicted = apply_offset_km(
        current_fix(), *[_predicted_km(axis, weights) for axis in _AXES]
    )
    test_examples = examples.where(col("base_date_time") >= test_from).withColumn(
        "predicted", predicted
    )

    errors_km = [
        great_circle_km(position, col("target"))
        for position in (col("predicted"), current_fix())
    ]
    median_errors = test_examples.agg(
        *[percentile_approx(error, 0.5) for error in errors_km]
    ).first()
    log.info("Median error: %s km; assuming no movement: %s km", *median_errors)
    position_columns = [
        col(source)[axis].alias(f"{name}_{axis}")
        for name, source in (("actual", "target"), ("predicted", "predicted"))
        for axis in ("lat", "lon")
    ]
    return Forecast(
        test_examples.select("report_id", "mmsi", "horizon_s", *position_columns),
        weights,
        *median_errors,
    )
