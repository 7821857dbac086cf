"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slopewise.llm.steps import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, labelling components by their smallest node id.

    ``edge_list`` has two node id columns. No step increases the edge count or collects adjacency lists:
    each computes a minimum, partially aggregated before the shuffle, and joins it back. Even a path
    graph converges in a polylogarithmic number of steps.
    """
    pairs = edge_list.toDF("one", "other").where("one <> other")
    edges = pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    steps = cycle((_small_star, _large_star))
    while True:
        edges = materialize(edges.distinct())
        nodes = materialize(_summarize_nodes(edges))
        if not nodes.where("tangled").count():
            return nodes.selectExpr("node", "lowest AS component")
        edges = next(steps)(edges, nodes)


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Compute ``lowest``, the minimum id among each node and its neighbours.

    ``tangled`` flags nodes that have not converged to the centre or a leaf of a star.
    """
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        expr("min(low) AS lowest"), expr("min(low) < node AND count(*) > 1 AS tangled")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(nodes.selectExpr("node AS high", "lowest"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes.selectExpr("node AS low", "lowest"), "low").selectExpr(
        "high", "lowest AS low"
    )
