"""Distributed connected components using alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a long chain shrinks by a constant factor in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.session import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller, dropping self-loops and duplicates."""
    endpoint_columns = edges.columns
    oriented = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    return materialize(oriented.filter("node != root").distinct(), "edges")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Every step is materialized, so losing an executor causes at
    most one step to be recomputed.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = skew_aware_left_join(edges, root_neighbours, "root").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        edges = _canonicalize_edges(large_star)
        edges_with_min = skew_aware_left_join(edges, _min_neighbours(edges), "node")
        edges = _canonicalize_edges(
            edges_with_min.selectExpr("IF(root = lowest, node, root) AS node", "lowest")
        )
    return edges
