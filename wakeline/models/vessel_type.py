"""Classify vessels by their movement features, to impute missing types and flag suspect ones."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log1p,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from wakeline.frames import union_all
from wakeline.functions.geometry import wrap_degrees
from wakeline.operators import movement
from wakeline.operators.sequences import Sequences
from wakeline.operators.vessels import latest_non_empty
from wakeline.problems import log
from wakeline.session import checkpoint

# Category -> AIS ship type codes.
CATEGORY_CODES = {
    "fishing": [30],
    "tug": [31, 32, 52],
    "pleasure": [36, 37],
    "passenger": range(60, 70),
    "cargo": range(70, 80),
    "tanker": range(80, 90),
}
CATEGORIES = list(CATEGORY_CODES)

_SPEED_THRESHOLDS_KNOTS = (5.0, 9.0, 13.0, 17.0)
_SHARP_TURN_DEGREES = 20
_MISSING_VALUE = -1.0


def type_code_to_category(vessel_type: Column) -> Column:
    """Map an AIS type code to its category by exact string match, or to null if there is no match."""
    return coalesce(
        *[
            when(vessel_type.isin(*map(str, codes)), name)
            for name, codes in CATEGORY_CODES.items()
        ]
    )


def movement_features(tracks: Sequences) -> DataFrame:
    """Return each vessel's ``n_fixes``, ``label`` (from its latest reported type) and movement ``features``."""
    is_moving = movement.is_moving()
    sog = col("sog")
    gap = movement.seconds_since_previous()
    in_trip = gap <= movement.MAX_GAP_SECONDS
    moving_sog = when(is_moving, sog)
    has_courses = col("cog").between(0, 359.9) & col("previous.cog").between(0, 359.9)
    turn_degrees = when(
        is_moving & in_trip & has_courses,
        F.abs(wrap_degrees(col("cog") - col("previous.cog"))),
    )
    is_still_moving = (
        is_moving
        & in_trip
        & col("previous.sog").between(movement.MOVING_KNOTS, movement.MAX_KNOTS)
    )
    log_interval = when(in_trip, log1p(gap))
    features = [
        avg(moving_sog),
        stddev_pop(moving_sog),
        *[avg((moving_sog >= knots).cast("int")) for knots in _SPEED_THRESHOLDS_KNOTS],
        avg(movement.is_stationary().cast("int")),
        avg(turn_degrees),
        avg((turn_degrees > _SHARP_TURN_DEGREES).cast("int")),
        avg(when(is_still_moving, F.abs(sog - col("previous.sog")))),
        avg(when(is_moving, log_interval)),
        avg(when(movement.is_stationary(), log_interval)),
    ]
    return (
        tracks.with_neighbours("sog", "cog")
        .rows.groupBy(*tracks.keys)
        .agg(
            count("*").alias("n_fixes"),
            type_code_to_category(latest_non_empty(col("vessel_type"))).alias("label"),
            array(
                *[coalesce(feature, lit(_MISSING_VALUE)) for feature in features]
            ).alias("features"),
        )
    )


@dataclass(frozen=True)
class ClassificationResult:
    """Each vessel's ``label`` and ``predicted`` category, with the held-out accuracy and majority-class baseline.

    Both metrics are None if no vessel is labelled.
    """

    vessels: DataFrame
    held_out_accuracy: float | None
    commonest_share: float | None


def classify_vessels(
    tracks: Sequences, min_fixes: int = 20, folds: int = 5
) -> ClassificationResult:
    """Predict each vessel's category out of fold, using a random forest trained only on the other folds."""
    vessel_features = movement_features(tracks).where(col("n_fixes") >= min_fixes)
    target = array_position(lit(CATEGORIES), col("label")) - 1.0
    fold = pmod(xxhash64(*tracks.keys), folds)
    features = array_to_vector("features")
    vessels = checkpoint(
        vessel_features.withColumns(
            {"features": features, "target": target, "fold": fold}
        )
    )
    labelled_folds = {
        row["fold"]
        for row in vessels.dropna(subset="target").select("fold").distinct().collect()
    }

    @inheritable_thread_target(vessels.sparkSession)
    def predict_fold(fold_index: int) -> DataFrame:
        held_out = vessels.where(col("fold") == fold_index)
        if not labelled_folds - {fold_index}:
            # Without training data, fall back to cargo, the most common vessel category at sea.
            return held_out.withColumn(
                "prediction", lit(float(CATEGORIES.index("cargo")))
            )
        classifier = RandomForestClassifier(
            labelCol="target", numTrees=48, maxDepth=7, seed=fold_index
        )
        model = classifier.fit(
            vessels.where(col("fold") != fold_index).dropna(subset="target")
        )
        # Copying drops the training summary, which references the session and can break task serialization.
        return model.copy().transform(held_out).select(*vessels.columns, "prediction")

    with ThreadPoolExecutor(folds) as pool:
        scored = union_all(pool.map(predict_fold, range(folds)))
    predicted = get(lit(CATEGORIES), col("prediction").cast("int")).alias("predicted")
    return _evaluate_predictions(
        checkpoint(scored.select(*tracks.keys, "n_fixes", "label", predicted))
    )


def _evaluate_predictions(vessels: DataFrame) -> ClassificationResult:
    n_correct = count_if(col("label") == col("predicted"))
    per_label = (
        vessels.dropna(subset="label")
        .groupBy("label")
        .agg(count("*").alias("size"), n_correct.alias("hits"))
    )
    accuracy, baseline = per_label.agg(
        F.sum("hits") / F.sum("size"), F.max("size") / F.sum("size")
    ).first()
    log.info(
        "Accuracy on held-out vessels: %s; always guessing the commonest label: %s",
        accuracy,
        baseline,
    )
    return ClassificationResult(vessels, accuracy, baseline)
