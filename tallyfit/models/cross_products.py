"""Compute a linear model's cross-products per group with a standard Spark aggregation.

Each task pre-aggregates its rows to a fixed number of sums per group before the shuffle, so a
heavily skewed group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.types import StructType

from tallyfit.functions.sql_text import finite, literal, quoted, usable_weight
from tallyfit.models.design import Design, Term, get_term_columns
from tallyfit.operators.quantiles import compute_histograms
from tallyfit.variables import Variable, resolve_factor_levels

# Designs up to this width use one SQL sum per product. Wider designs use matrix multiplication.
_MAX_SQL_COLUMNS = 64
GROUPS_PER_BATCH = 1_000
LOWEST, SUMS = "_lowest", "_sums"
_ColumnPairs = list[tuple[int, int] | None]


def _as_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


class GramLayout(NamedTuple):
    """Layout of the ``SUMS`` and ``LOWEST`` columns. ``places`` maps matrix cells to sum indices."""

    design: Design
    outcome_origin: float
    places: np.ndarray

    def grams(self, sums: pa.ListArray) -> np.ndarray:
        """Return each group's Gram matrix of the design columns followed by the outcome."""
        return _as_matrix(sums, self.places.max() + 1)[:, self.places]

    def candidates(self, base_positions: pa.ListArray) -> np.ndarray:
        """Return each group's column mask, using each factor's lowest observed level as its base."""
        factors = self.design.factors
        candidate_mask = self.design.above(
            dict(zip(factors, _as_matrix(base_positions, len(factors)).T))
        )
        return np.broadcast_to(candidate_mask, (len(base_positions), self.design.width))


class GroupSums(NamedTuple):
    """Per-group aggregates. ``table`` holds the keys, ``n_rows``, ``n`` (complete rows) and sums."""

    table: DataFrame
    layout: GramLayout


def group_sums(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    weight: str | None = None,
) -> GroupSums:
    """Sum a linear model's cross-products per group, in one scan and one shuffle.

    Models with numeric variables need an extra scan to compute the values used for centring.
    """
    variables = [Variable.of(df, name) for name in (outcome, *get_term_columns(terms))]
    design = Design.of(resolve_factor_levels(df, variables[1:]), terms, df.sparkSession)
    if numeric_cols := [
        variable.name for variable in variables if not variable.is_factor
    ]:
        required_exprs = [
            *design.inputs_sql().values(),
            finite(outcome),
            usable_weight(weight) if weight else 1,
        ]
        complete_df = df.filter(
            " AND ".join(f"isnotnull({sql})" for sql in required_exprs)
        )
        # Unlike the mean, this centre stays close to most groups even if one group is an outlier.
        centres = {
            name: histogram.middle
            for name, histogram in compute_histograms(complete_df, numeric_cols).items()
        }
        design = replace(design, typical=centres)
    pairs, sum_indices = _plan_distinct_products(design)
    layout = GramLayout(design, design.typical.get(outcome, 0.0), sum_indices)
    rows = _build_design_rows(df, outcome, layout, by, weight)
    aggregate = (
        _aggregate_with_sql
        if design.width <= _MAX_SQL_COLUMNS
        else _aggregate_with_matmul
    )
    return GroupSums(aggregate(rows, design, pairs, by), layout)


def _aggregate_with_sql(
    rows: DataFrame, design: Design, pairs: _ColumnPairs, by: Sequence[str]
) -> DataFrame:
    sums_sql = ", ".join(
        "sum(_z{} * _z{})".format(*pair) if pair else "0D" for pair in pairs
    )
    min_positions_sql = ", ".join(
        f"min(_position{i})" for i in range(len(design.factors))
    )
    return rows.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(_complete) AS n"),
        expr(f"CAST(array({min_positions_sql}) AS array<int>) AS {LOWEST}"),
        expr(f"array({sums_sql}) AS {SUMS}"),
    )


def _aggregate_with_matmul(
    rows: DataFrame, design: Design, pairs: _ColumnPairs, by: Sequence[str]
) -> DataFrame:
    """Compute the same result as ``_aggregate_with_sql`` using matrix multiplication.

    Each batch produces one partial aggregate per group, and these are merged after the shuffle.
    """
    aggregates_ddl = (
        f"n_rows bigint, n bigint, {LOWEST} array<int>, {SUMS} array<double>"
    )
    schema = StructType(
        [*(rows.schema[name] for name in by), *StructType.fromDDL(aggregates_ddl)]
    )
    value_cols = [f"_z{i}" for i in range(design.width + 1)]
    position_cols = [f"_position{i}" for i in range(len(design.factors))]
    row_indices, col_indices = np.array(pairs[1:]).T

    def build_summary_batch(
        group: pa.RecordBatch,
        counts: Sequence[int],
        min_positions: Sequence[float | None],
        sums: np.ndarray,
    ) -> pa.RecordBatch:
        base_positions = pa.array(
            [min_positions], pa.list_(pa.float64()), from_pandas=True
        ).cast(pa.list_(pa.int32()))
        values = [
            *(group[name][:1] for name in by),
            *([n] for n in counts),
            base_positions,
            [sums],
        ]
        return pa.record_batch(values, schema.names)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ends = pc.run_end_encode(batch["_group"]).run_ends.to_pylist()
            for group in (
                batch[start:end] for start, end in pairwise([0, *group_ends])
            ):
                z = np.array([group[name].to_numpy() for name in value_cols])
                min_positions = [pc.min(group[name]).as_py() for name in position_cols]
                counts = len(group), group["_complete"].true_count
                yield build_summary_batch(
                    group,
                    counts,
                    min_positions,
                    np.append(0, (z @ z.T)[row_indices, col_indices]),
                )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, min_positions, sums = 0, np.nan, 0
        for batch in batches:
            counts += np.array(
                [batch[name].to_numpy().sum() for name in ("n_rows", "n")]
            )
            min_positions = np.fmin(
                min_positions,
                np.fmin.reduce(_as_matrix(batch[LOWEST], len(position_cols))),
            )
            sums += _as_matrix(batch[SUMS], len(pairs)).sum(axis=0)
        yield build_summary_batch(batch, counts, min_positions.tolist(), sums)

    keyed_df = rows.withColumn("_group", to_json(struct(*map(quoted, by))))
    partial_sums_df = keyed_df.sortWithinPartitions("_group").mapInArrow(
        compute_partial_sums, schema
    )
    return partial_sums_df.groupBy(*by).applyInArrow(merge_partial_sums, schema)


def _build_design_rows(
    df: DataFrame,
    outcome: str,
    layout: GramLayout,
    by: Sequence[str],
    weight: str | None,
) -> DataFrame:
    """Project the design columns and outcome to ``_z0``, ``_z1``, ..., scaled by sqrt(weight).

    Incomplete rows are zero-filled, so they can be counted without contributing to any sum.
    """
    design = layout.design
    group_keys = [quoted(name) for name in by]
    input_aliases = {name: f"_input{i}" for i, name in enumerate(design.variables)}
    inputs_df = df.selectExpr(
        *group_keys,
        *(
            f"{sql} AS {input_aliases[name]}"
            for name, sql in design.inputs_sql().items()
        ),
        f"{finite(outcome)} - {literal(layout.outcome_origin)} AS _y",
        f"sqrt({usable_weight(weight) if weight else 1}) AS _root",
    )
    is_complete_sql = " AND ".join(
        f"isnotnull({name})" for name in ("_y", "_root", *input_aliases.values())
    )
    column_exprs = [*design.columns_sql(input_aliases), "_y"]
    position_exprs = [
        design.variables[name].position_sql(input_aliases[name])
        for name in design.factors
    ]
    return inputs_df.selectExpr("*", f"{is_complete_sql} AS _complete").selectExpr(
        *group_keys,
        "_complete",
        *(
            f"nvl(IF(_complete, {z} * _root, NULL), 0D) AS _z{i}"
            for i, z in enumerate(column_exprs)
        ),
        *(
            f"IF(_complete, {sql}, NULL) AS _position{i}"
            for i, sql in enumerate(position_exprs)
        ),
    )


def _plan_distinct_products(design: Design) -> tuple[_ColumnPairs, np.ndarray]:
    """Return the distinct column products to sum, as pairs, and each matrix cell's sum index.

    Many sums can be skipped: an indicator equals its own square, and two levels of the same factor
    are mutually exclusive, so their product is always zero (represented by the pair None).
    """
    is_indicator = [*design.is_indicator(), False]
    pairs: _ColumnPairs = [None]
    index_by_product: dict[object, int] = {None: 0}
    sum_indices = np.zeros((len(is_indicator), len(is_indicator)), int)
    for i, j in zip(*np.triu_indices(len(is_indicator))):
        product_key: object = (i, j)
        if is_indicator[i] and is_indicator[j]:
            components = frozenset(design.columns[i] + design.columns[j])
            product_key = (
                components
                if len({component.name for component in components}) == len(components)
                else None
            )
        if index_by_product.setdefault(product_key, len(pairs)) == len(pairs):
            pairs.append((i, j))
        sum_indices[i, j] = sum_indices[j, i] = index_by_product[product_key]
    return pairs, sum_indices
