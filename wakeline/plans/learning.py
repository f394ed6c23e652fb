"""Machine learning queries on vessel movement."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models.next_position import forecast_positions
from wakeline.models.routes import assign_routes, compute_trip_shapes
from wakeline.models.unusual import score_trips
from wakeline.models.vessel_type import classify_vessels
from wakeline.operators.tracks import filter_valid_fixes
from wakeline.plans.common import read_positions, read_valid_tracks

TEST_PERIOD_START = datetime(2023, 2, 20, tzinfo=UTC)


def classify_vessel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's reported category and the one predicted from its movement, training on other vessels."""
    return classify_vessels(
        read_valid_tracks(spark, data_dir, "sog", "cog", "vessel_type")
    ).vessels


def predict_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each moving vessel's position 10 to 15 minutes ahead from 20 February 2023 on, training on earlier data."""
    return forecast_positions(
        filter_valid_fixes(read_positions(spark, data_dir)), TEST_PERIOD_START
    ).predictions


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trips to nine waypoints and cluster them into routes, each with a representative trip."""
    return assign_routes(compute_trip_shapes(read_valid_tracks(spark, data_dir, "sog")))


def score_unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by anomaly score relative to normal movement for their area and vessel category."""
    return score_trips(read_valid_tracks(spark, data_dir, "sog", "cog", "vessel_type"))
