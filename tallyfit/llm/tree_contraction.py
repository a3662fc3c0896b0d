"""Compute subtree totals in a forest of any size and depth by tree contraction (Miller and Reif 1985).

Each round rakes the leaves into their parents and then compresses chains: a node with one child is
spliced out unless a neighbour has a higher random priority. Together these steps remove a constant
fraction of the nodes, so the number of rounds is logarithmic in the depth and each round is smaller
than the last. Spliced nodes are then restored in reverse order, each deriving its total from its
child.

For every value, a remaining node tracks ``own``, the sum over itself and the nodes raked into it,
and ``edge``, the sum over the nodes spliced out between it and its current parent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tallyfit.session import materialize

_EXPANSIONS_PER_PLAN = 6


def with_child_counts(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` to a materialized table of ``node`` and ``parent``."""
    counts = nodes.groupBy(col("parent").alias("node")).agg(
        expr("count(*) AS n_children")
    )
    return nodes.join(counts, "node", "left").fillna(0, "n_children")


def _each(template: str, n_values: int) -> list[str]:
    """Expand a SQL template once per value, replacing ``#`` with the value's index."""
    return [template.replace("#", str(index)) for index in range(n_values)]


def _rake(alive: DataFrame, n_values: int) -> DataFrame:
    """Merge leaves into their parents and return the internal nodes with their remaining children."""
    child_stats = alive.groupBy(col("parent").alias("node")).agg(
        expr("count_if(NOT is_leaf) AS n_children"),
        expr("max(IF(is_leaf, NULL, node)) AS child"),
        *map(expr, _each("sum(IF(is_leaf, own# + edge#, 0)) AS raked#", n_values)),
    )
    return (
        alive.filter("NOT is_leaf")
        .join(child_stats, "node")
        .selectExpr(
            *("node", "parent", "n_children", "child"),
            *_each("own# + raked# AS own#", n_values),
            *_each("edge#", n_values),
        )
    )


def _compress_chains(internal_nodes: DataFrame, n_values: int, seed: int) -> DataFrame:
    """Splice out chain nodes. Each one's child records it as ``spliced``, along with its ``lead``."""
    priority, *neighbour_priorities = (
        f"xxhash64({name}, {seed})" for name in ("node", "parent", "child")
    )
    should_splice = f"n_children = 1 AND parent IS NOT NULL AND {priority} > greatest({', '.join(neighbour_priorities)})"
    spliced_parents = internal_nodes.filter(should_splice).select(
        struct("*").alias("above"), col("child").alias("node")
    )
    return (
        internal_nodes.filter(f"NOT ({should_splice})")
        .join(spliced_parents, "node", "left")
        .selectExpr(
            "node",
            "coalesce(above.parent, parent) AS parent",
            "n_children = 0 AS is_leaf",
            "above.node AS spliced",
            *_each("own#", n_values),
            *_each("above.own# + edge# AS lead#", n_values),
            *_each("edge# + coalesce(above.own# + above.edge#, 0) AS edge#", n_values),
        )
    )


def _expand_totals(totals: DataFrame, alive: DataFrame, n_values: int) -> DataFrame:
    """Return the totals of a round's nodes and of the parents spliced out in that round."""
    splices = alive.dropna(subset="spliced").select(
        "node", "spliced", *_each("lead#", n_values)
    )
    node_totals, parent_totals = (
        ", ".join(_each(sql, n_values)) for sql in ("own#", "own# + lead#")
    )
    stack_expr = f"stack(2, node, {node_totals}, spliced, {parent_totals}) AS (node, {node_totals})"
    return (
        totals.join(splices, "node", "left")
        .selectExpr(stack_expr)
        .dropna(subset="node")
    )


def _contract_forest(nodes: DataFrame, values: Mapping[str, Column]) -> list[DataFrame]:
    """Contract the forest until only roots remain, returning its initial state and each round's result."""
    initial = nodes.select(
        *("node", "parent", expr("n_children = 0 AS is_leaf")),
        *(
            value.cast("bigint").alias(f"own{i}")
            for i, value in enumerate(values.values())
        ),
        *map(expr, _each("0L AS edge#", len(values))),
    )
    rounds = [initial]
    while True:
        n_leaves, n_nodes = (
            rounds[-1].selectExpr("count_if(is_leaf)", "count(*)").first()
        )
        if n_leaves == n_nodes:
            return rounds
        if n_leaves == 0:
            raise ValueError("the parents form a cycle")
        contracted = _compress_chains(
            _rake(rounds[-1], len(values)), len(values), seed=len(rounds)
        )
        rounds.append(materialize(contracted, "contraction"))


def compute_subtree_totals(nodes: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Sum the integer ``values`` over each ``node`` and all its descendants.

    ``nodes`` is a materialized result of ``with_child_counts``, in which roots have a NULL parent.
    Children are aggregated before the shuffle and all joins are one-to-one, so a node may have any
    number of children. Every round is materialized, so losing an executor recomputes at most one.
    """
    rounds = _contract_forest(nodes, values)
    n_values = len(values)
    leaves = [
        forest.filter("is_leaf").select("node", *_each("own#", n_values))
        for forest in rounds
    ]
    totals = leaves[-1]
    for round_index in range(len(rounds) - 1, 0, -1):
        totals = _expand_totals(totals, rounds[round_index], n_values).union(
            leaves[round_index - 1]
        )
        if round_index % _EXPANSIONS_PER_PLAN == 0:
            totals = materialize(totals, "expansion")
    return totals.toDF("node", *values)
