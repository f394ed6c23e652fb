"""Distributed connected components for graphs of any size and shape with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from wakeline.kernels.graph import label_connected_components
from wakeline.llm.tables import materialise
from wakeline.operators.joins import lookup_join
from wakeline.settings import Setting

# Number of edges that one task processes in memory at a time.
EDGES_PER_TASK = Setting("spark.wakeline.llm.taskLinks", 1_000_000)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each pass attaches every node to its smallest neighbour and contracts the resulting trees. Every two passes at
    least halve the number of nodes that still have edges, so long chains need only a logarithmic number of passes.
    """
    max_edges = EDGES_PER_TASK.of(edges.sparkSession)
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialise(edges.where(col("node") != col("root")))
    if edges.count() <= max_edges:
        return materialise(_contract_to_stars(edges.coalesce(1), max_edges))
    edges = materialise(_contract_to_stars(edges, max_edges))
    forest = _compress_paths(
        materialise(edges.groupBy("node").agg(F.min("root").alias("root")))
    )
    merged_roots = find_component_roots(
        replace_with_roots(replace_with_roots(edges, "node", forest), "root", forest)
    )
    return materialise(
        replace_with_roots(forest, "root", merged_roots).unionByName(merged_roots)
    )


def replace_with_roots(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_column`` with its root."""
    joined = lookup_join(
        df,
        roots.select(col("node").alias(node_column), col("root").alias("_root")),
        [node_column],
    )
    return joined.withColumn(node_column, coalesce("_root", node_column)).select(
        *df.columns
    )


def include_root_nodes(roots: DataFrame) -> DataFrame:
    """Add a row mapping each ``root`` to itself, so that the result covers every node with an edge."""
    return roots.unionByName(roots.select(col("root").alias("node"), "root").distinct())


def min_by_component(
    nodes: DataFrame, value_column: str, roots: DataFrame
) -> DataFrame:
    """For each ``node`` with an edge, return the minimum of ``value_column`` over its component as ``least``."""
    members = materialise(
        include_root_nodes(roots).join(nodes.select("node", value_column), "node")
    )
    return lookup_join(
        members,
        members.groupBy("root").agg(F.min(value_column).alias("least")),
        ["root"],
    ).select("node", "least")


def _contract_to_stars(edges: DataFrame, max_edges: int) -> DataFrame:
    """Replace each chunk of about ``max_edges`` edges with one edge from each node to its root within the chunk."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = label_connected_components(
            *[
                endpoints.to_numpy()
                for endpoints in pa.Table.from_batches(chunk).columns
            ]
        )
        non_root_indices = np.flatnonzero(nodes != roots)
        return pa.record_batch(
            {"node": nodes[non_root_indices], "root": roots[non_root_indices]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) > max_edges:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, "node long, root long")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its tree's root using pointer jumping, which halves the depth in each pass."""
    while not forest.join(
        forest.select(col("root").alias("node")).distinct(), "node", "left_semi"
    ).isEmpty():
        forest = materialise(replace_with_roots(forest, "root", forest))
    return forest
