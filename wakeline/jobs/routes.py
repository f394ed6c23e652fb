"""Build a sailing network from position reports and find the fastest routes to every port, for arrival estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.operators import network
from wakeline.operators.tracks import FIX_COLUMNS, tracks_of, filter_valid_fixes
from wakeline.session import Location
from wakeline.sinks.tables import cluster_by_partition, write_table


@dataclass(frozen=True)
class RoutingResult:
    """The stored network links with their costs, and the fastest route from each cell to every reachable port."""

    links: DataFrame
    routes: DataFrame


def route_to_ports(
    positions: DataFrame,
    ports: DataFrame,
    link_table: Location,
    tile_cells: int = network.TILE_CELLS,
) -> RoutingResult:
    """Overwrite ``link_table`` with the network of all tracks, partitioned by longitude band, and find routes on it."""
    links = network.build_sailing_links(
        tracks_of(filter_valid_fixes(positions).select(*FIX_COLUMNS))
    )
    stored_links = write_table(
        cluster_by_partition(links.withColumns(network.tile_columns("to")), "tile_x"),
        link_table,
        "tile_x",
    )
    return RoutingResult(
        stored_links, network.find_fastest_routes(stored_links, ports, tile_cells)
    )
