"""Link similar sets within overlapping neighbourhoods of any size, using bounded-size tiles.

A neighbourhood member is a row of ``leader``, ``set_id`` and ``n_shingles``. Its ``reach`` is the
size of the largest set it could still match in that neighbourhood. In any linked pair, the smaller
set has a reach of at least its own size. Such members are called central, and two non-central
members never need to be compared.

A large neighbourhood is first linked as a chain of overlapping tiles. Only the members left outside
its main component are then compared with every candidate within reach. The cost for a large group
of near-duplicates, or of pages built from one template, is therefore linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, greatest

from tallyfit.llm.support.components import connected_components
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.session import materialize

SLICE_SHINGLES = 2**18
IS_CENTRAL_SQL = "(reach >= n_shingles)"
EDGES_SCHEMA = "set_id bigint, root bigint"
# Add a fixed per-set overhead to the shingle count to bound the number of sets in a tile.
_WEIGHT_SQL = "n_shingles + 256"
# Chain slices are smaller than grid slices by this factor, which makes them faster to link. An
# empty slice would break the chain, however, so each set's weight is capped, and slices of long
# texts may instead be larger by up to this factor.
_CHAIN_SLACK = 4
_CHAIN_SET_WEIGHT = 2_048
# Each set joins the chain of one large neighbourhood, plus one in this many others as a bridge.
_BRIDGE_SPACING = 16


def reach_sql(max_overlap: str, threshold: Fraction) -> str:
    """Return SQL for the ``reach`` of a member sharing at most ``max_overlap`` shingles with any other."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"bigint({max_overlap}) * {numerator + denominator} DIV {numerator} - n_shingles"


def union_components(roots: np.ndarray, member: int, matches: np.ndarray) -> None:
    """Merge the components of ``member`` and its ``matches`` in place, under their smallest root."""
    if (roots[matches] != roots[member]).any():
        roots_to_merge = np.append(roots[matches], roots[member])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()


def _n_slices(
    condition: str, slice_shingles: float, weight: str = _WEIGHT_SQL
) -> Column:
    total_weight = f"sum(IF({condition}, {weight}, 0))"
    return expr(
        f"least(ceil({total_weight} / {slice_shingles}D), count_if({condition}))"
    )


class TileLinker:
    """Links materialized sets, keyed by ``set_id``, by applying ``link_fn`` to each tile.

    ``link_fn`` receives the member and set columns, each member's current ``root``, and the
    ``is_probe`` and ``is_target`` flags. It returns a table matching ``schema``.
    """

    def __init__(
        self,
        sets: DataFrame,
        link_fn: Callable[[pa.Table], pa.Table],
        slice_shingles: int = SLICE_SHINGLES,
        schema: str = EDGES_SCHEMA,
    ) -> None:
        self._sets = sets
        self._link = link_fn
        self._schema = schema
        self._slice_shingles = slice_shingles

    def _linked(self, assignments: DataFrame) -> DataFrame:
        """Explode each member's ``tiles`` and apply the link function per ``grid`` and tile."""
        rows = assignments.join(self._sets, "set_id").selectExpr(
            "* EXCEPT (tiles)", "inline(tiles)"
        )
        link_fn = self._link
        linked = rows.groupBy("grid", "tile").applyInArrow(
            lambda tile: link_fn(tile), self._schema
        )
        return materialize(linked, "tiles")

    def _sliced(self, members: DataFrame) -> DataFrame:
        """Drop singleton neighbourhoods and add ``n_slices``, the slice count of each one's chain."""
        capped_weight = f"least({_WEIGHT_SQL}, {_CHAIN_SET_WEIGHT})"
        n_slices = greatest(
            _n_slices("true", self._slice_shingles / _CHAIN_SLACK, capped_weight),
            _n_slices("true", self._slice_shingles * _CHAIN_SLACK),
        )
        slice_counts = members.groupBy("leader").agg(
            n_slices.alias("n_slices"), expr("count(*) AS n")
        )
        slice_counts = materialize(slice_counts.filter("n > 1").drop("n"), "slices")
        return skew_aware_left_join(members, slice_counts, "leader").dropna(
            subset="n_slices"
        )

    def _chained(self, members: DataFrame) -> DataFrame:
        """Link adjacent slices. With one or two slices, this covers the whole neighbourhood."""
        primary_leader = expr("min(IF(n_slices > 2, leader, NULL))").over(
            Window.partitionBy("set_id")
        )
        is_bridge = f"pmod(xxhash64(leader, set_id), {_BRIDGE_SPACING}) = 0"
        is_in_chain = f"n_slices <= 2 OR leader = home OR {is_bridge}"
        chain_members = (
            members.withColumn("home", primary_leader)
            .filter(is_in_chain)
            .drop("n_slices")
        )
        chain_members = self._sliced(materialize(chain_members, "chain"))
        slice_id = "pmod(xxhash64(set_id), n_slices)"
        tile_ids = f"sequence(greatest({slice_id} - 1, 0), least({slice_id}, greatest(n_slices - 2, 0)))"
        tile_struct = "named_struct('tile', tile, 'is_probe', true, 'is_target', true)"
        tiles = f"transform({tile_ids}, tile -> {tile_struct}) AS tiles"
        return self._linked(
            chain_members.selectExpr(
                "leader AS grid", "set_id", "n_shingles", "set_id AS root", tiles
            )
        )

    def crosswise(
        self, members: DataFrame, *role_conditions: tuple[str, str]
    ) -> DataFrame:
        """Link each neighbourhood's probes to its targets, for each (probe, target) condition pair."""
        grids = ", ".join(
            f"struct(leader * {len(role_conditions)} + {i} AS grid, {probe} AS probes, {target} AS targets)"
            for i, (probe, target) in enumerate(role_conditions)
        )
        grid_members = members.selectExpr("*", f"inline(array({grids}))").filter(
            "probes OR targets"
        )
        grid_members = materialize(grid_members, "grids")
        shapes = grid_members.groupBy("grid").agg(
            _n_slices("probes", self._slice_shingles).alias("height"),
            _n_slices("targets", self._slice_shingles).alias("width"),
        )
        shapes = materialize(shapes.filter("height > 0 AND width > 0"), "grid-shapes")
        row_start = "pmod(xxhash64(set_id), height) * width"
        column = "pmod(xxhash64(set_id), width)"
        probe_tiles = (
            f"IF(probes, sequence({row_start}, {row_start} + width - 1), array())"
        )
        target_tiles = (
            f"IF(targets, sequence({column}, height * width - 1, width), array())"
        )
        tile_struct = f"""named_struct(
            'tile', tile,
            'is_probe', probes AND tile - tile % width = {row_start},
            'is_target', targets AND tile % width = {column})"""
        tiles = expr(
            f"transform(array_union({probe_tiles}, {target_tiles}), tile -> {tile_struct})"
        )
        assignments = (
            skew_aware_left_join(grid_members, shapes, "grid")
            .dropna(subset="width")
            .withColumn("tiles", tiles)
        )
        return self._linked(assignments)

    def components(
        self,
        members: DataFrame,
        with_reach: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Map each non-root set (``node``) to the smallest id in its connected component (``root``).

        If the materialized ``members`` lack ``reach``, ``with_reach`` adds it to those that need it.
        """
        sliced = self._sliced(members)
        chain_components = connected_components(
            self._chained(sliced).select("set_id", "root")
        )

        large_neighbourhoods = sliced.filter("n_slices > 2")
        if large_neighbourhoods.isEmpty():
            return chain_components
        with_roots = large_neighbourhoods.join(
            chain_components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "set_id")), "chained"
        )
        main_components = (
            with_roots.groupBy("leader", "root")
            .count()
            .groupBy("leader")
            .agg(expr("max_by(root, (count, root)) AS main"), expr("count(*) AS n"))
        )
        main_components = materialize(
            main_components.filter("n > 1").drop("n"), "main-components"
        )
        if main_components.isEmpty():
            return chain_components
        unresolved = skew_aware_left_join(with_roots, main_components, "leader").dropna(
            subset="main"
        )
        edges = self.crosswise(
            _filter_linkable_members(
                with_reach(unresolved) if with_reach else unresolved
            ),
            (f"{IS_CENTRAL_SQL} AND root != main", "true"),
            (
                f"{IS_CENTRAL_SQL} AND root = main",
                f"NOT {IS_CENTRAL_SQL} AND root != main",
            ),
        )
        return connected_components(
            edges.select("set_id", "root").union(chain_components)
        )


def _filter_linkable_members(members: DataFrame) -> DataFrame:
    """Keep the members whose size and reach allow a match in another component."""
    bounds = members.groupBy("leader").agg(
        expr("min(n_shingles) AS smallest"),
        expr("max(reach) AS farthest"),
        expr("min(IF(root = main, NULL, n_shingles)) AS smallest_outside"),
        expr("max(IF(root = main, NULL, reach)) AS farthest_outside"),
    )
    linkable = skew_aware_left_join(
        members, materialize(bounds, "reaches"), "leader"
    ).filter(
        """reach >= IF(root = main, smallest_outside, smallest)
        AND n_shingles <= IF(root = main, farthest_outside, farthest)"""
    )
    return linkable.select(*members.columns)
