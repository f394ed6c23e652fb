"""Route downloaded archives into month folders based on their file names."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline import storage
from wakeline.frames import expand_rows, repartition_for_tasks
from wakeline.operators.catalog import route_archives
from wakeline.problems import log, log_problems
from wakeline.session import Location, checkpoint, qualify_path
from wakeline.sinks.tables import write_table
from wakeline.sources.store import list_store


def _log_routing_summary(routes: DataFrame) -> None:
    status_counts = dict(routes.groupBy("status").count().collect())
    log.info(
        "%d archives routed, %d unmatched",
        status_counts.get("routed", 0),
        status_counts.get("unmatched", 0),
    )
    if "unmatched" in status_counts:
        log_problems(
            routes.where(col("status") == "unmatched").select("file_name"),
            "Name fits no scheme",
        )


def plan_routes(
    spark: SparkSession, listing: Location, destination: Location
) -> DataFrame:
    """Write and return the routing plan for a directory listing, a Parquet table with ``folder`` and ``file_name``."""
    listing = qualify_path(spark, listing)
    if not storage.exists(listing):
        raise FileNotFoundError(f"No such listing: {listing}")
    routes = write_table(
        route_archives(spark.read.parquet(listing)), destination, "status"
    )
    _log_routing_summary(routes)
    return routes


def organize_store(
    spark: SparkSession, store: Location, listing: DataFrame | None = None
) -> DataFrame:
    """Move a store's top-level archives into their month folders, and return the routes with each current ``path``.

    An archive whose destination already exists is left in place, so that neither file is lost.
    """
    root = qualify_path(spark, store)

    def move_archive(route: dict) -> Iterator[dict]:
        path = route["path"]
        if route["destination"]:
            target_path = f"{root}/{route['tree']}{route['destination']}"
            if not storage.exists(target_path):
                storage.move(path, target_path)
            # Check storage so the path is also correct on a task retry, when an earlier attempt already moved the file.
            path = path if storage.exists(path) else target_path
        yield {"path": [path]}

    planned_routes = route_archives(
        list_store(spark, root) if listing is None else listing
    )
    routes = checkpoint(
        expand_rows(
            repartition_for_tasks(planned_routes, "path"),
            move_archive,
            "path string",
            dropped=["path"],
        )
    )
    _log_routing_summary(routes)
    return routes
