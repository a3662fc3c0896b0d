"""Weighted totals and proportions. Only finite, positive weights are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyfit.functions import has_usable_weight, percent, sql_text, with_interval
from tallyfit.functions.inference import CONFIDENCE
from tallyfit.functions.sql_text import quoted


def weighted_total(df: DataFrame, weight: str, by: Sequence[str]) -> DataFrame:
    """Aggregate row counts and weights per group.

    Returns ``n`` (all rows), ``n_weighted`` (rows with a usable weight), ``weight_sum`` and
    ``weight_squares`` (the sum of squared weights, needed for standard errors).
    """
    weight_expr = sql_text.usable_weight(weight)
    return df.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"count({weight_expr}) AS n_weighted"),
        expr(f"coalesce(sum({weight_expr}), 0D) AS weight_sum"),
        expr(f"coalesce(sum({weight_expr} * {weight_expr}), 0D) AS weight_squares"),
    )


def with_shares(totals_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add each partition's ``total`` and each row's ``pct`` of it to a ``weighted_total`` result."""
    total = F.sum("weight_sum").over(Window.partitionBy(*partition_cols))
    return totals_df.withColumns(
        {"total": total, "pct": percent(col("weight_sum"), total)}
    )


def survey_proportion(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate the weighted percentage of each ``column`` value per group, with a standard error.

    Assumes a single-stage design, sampled with replacement, of all rows with a usable weight. The
    design-based standard error uses Taylor linearisation of a domain ratio (Lumley 2004), which
    needs only the sums of weights and squared weights per cell. The t interval is not clipped to
    0-100.
    """
    totals_df = weighted_total(
        df.filter(has_usable_weight(weight)), weight, [*by, column]
    )
    return proportions_of_totals(totals_df, column, by, confidence)


def proportions_of_totals(
    totals_df: DataFrame, column: str, by: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute ``survey_proportion`` from a ``weighted_total`` grouped by at least these columns."""
    sum_exprs = (
        "sum(n_weighted) AS n",
        "sum(weight_sum) AS _w",
        "sum(weight_squares) AS _q",
    )
    cells_df = (
        totals_df.filter("n_weighted > 0")
        .groupBy(*by, column)
        .agg(*map(expr, sum_exprs))
    )
    partition_clause = f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""
    sum_of_squares = (
        "pow(1 - _w / _group_w, 2) * _q + pow(_w / _group_w, 2) * (_group_q - _q)"
    )
    estimates_df = cells_df.selectExpr(
        "*",
        "sum(n) OVER () - 1 AS _dof",
        f"sum(_w) OVER ({partition_clause}) AS _group_w",
        f"sum(_q) OVER ({partition_clause}) AS _group_q",
    ).selectExpr(
        "* EXCEPT (_w, _q, _group_w, _group_q)",
        "100 * _w / _group_w AS pct",
        f"100 * sqrt(try_divide(_dof + 1, _dof) * ({sum_of_squares})) / _group_w AS std_error",
    )
    return with_interval(estimates_df, "_dof", "pct", confidence).drop("_dof")
