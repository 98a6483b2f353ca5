"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    posexplode,
    when,
)

from wishlake.scratch import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum node id in its component.

    ``input_edges`` has two columns of node ids. Each step aggregates only a minimum per node, so even a node with a
    third of all edges never has them collected in one task, and long chains shrink geometrically.
    """
    src, dst = input_edges.columns
    oriented = input_edges.select(
        greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = workspace.stash(oriented.where("node != root").distinct(), "edges")
    while not _has_converged(edges):
        for step in (_large_star, _small_star):
            # Materialize the aggregate, because Spark splits a skewed join only if neither side is an aggregate.
            min_neighbours = workspace.stash(
                edges.groupBy("node").agg(F.min("root").alias("least")), "least"
            )
            edges = workspace.stash(step(edges, min_neighbours), "edges")
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(least.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(least, "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
