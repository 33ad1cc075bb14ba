"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge list never grows, and a chain of n nodes converges in about log n iterations. Each step is an
aggregation and a join, so a node with millions of neighbours is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.functions.joins import skew_join
from dealtrail.sources.scratch import materialize


def find_linked_groups(
    links: DataFrame, node_column: str, link_column: str
) -> DataFrame:
    """Group nodes connected by a shared ``link_column`` value, directly or transitively.

    Returns ``node_column`` and ``group_id``, the minimum node ID in the group. The minimum node
    itself and isolated nodes are omitted.
    """
    link_stats = links.groupBy(link_column).agg(
        F.min(node_column).alias("low"), F.count("*").alias("sharers")
    )
    linked_nodes = skew_join(
        links,
        link_stats.filter("sharers > 1"),
        link_column,
        "inner",
        f"{node_column} <> low",
    )
    edges = linked_nodes.select(F.col(node_column).alias("high"), "low")
    return connected_components(edges).toDF(node_column, "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node. Edges must satisfy ``high > low``."""
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = skew_join(edges, _find_min_neighbours(edges, "low"), "low")
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = skew_join(
        edges, _find_min_neighbours(edges, "high"), "high", "inner"
    )
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
