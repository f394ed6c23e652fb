"""Jobs that build curated tables from the loaded positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wakeline.functions.times import utc_month
from wakeline.operators import traffic, vessels
from wakeline.operators.dedupe import deduplicate_reports_with_conflicts
from wakeline.operators.reports import position_aggregates
from wakeline.operators.tracks import filter_valid_fixes
from wakeline.session import Location
from wakeline.sinks.tables import write_table


def write_deduplicated_reports(
    positions: DataFrame, destination: Location
) -> DataFrame:
    """Write and return one report per vessel and second, with counts of its copies, source files and locations."""
    return write_table(
        deduplicate_reports_with_conflicts(positions), destination, "yyyymm"
    )


def repartition_by_report_month(
    positions: DataFrame, destination: Location
) -> DataFrame:
    """Write all rows partitioned by UTC event month, or 'unknown', and return counts per file month and event month."""
    report_month = coalesce(utc_month("base_date_time"), lit("unknown"))
    written_df = write_table(
        positions.withColumn("report_month", report_month), destination, "report_month"
    )
    is_moved = col("yyyymm") != col("report_month")
    return written_df.groupBy("yyyymm", "report_month").agg(
        is_moved.alias("is_moved"), *position_aggregates()
    )


def write_vessel_registry(positions: DataFrame, destination: Location) -> DataFrame:
    """Write and return the static attributes of every vessel, partitioned by the month in which it was last seen."""
    registry = vessels.build_vessel_registry(positions).withColumn(
        "last_month", utc_month("last_seen")
    )
    return write_table(registry, destination, "last_month").drop("last_month")


def write_vessel_sketches(
    positions: DataFrame, destination: Location, cells_per_degree: int = 10
) -> DataFrame:
    """Write and return a distinct-vessel sketch per cell and month, for ``traffic.estimate_vessel_counts``."""
    return write_table(
        traffic.build_vessel_sketches(filter_valid_fixes(positions), cells_per_degree),
        destination,
        "report_month",
    )
