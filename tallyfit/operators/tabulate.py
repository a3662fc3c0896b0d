"""Frequency tables and crosstabs.

Each table needs one scan and aggregates before the shuffle. Percentages and totals are computed
from the aggregated counts, whose size depends on the number of categories rather than rows. For
pre-aggregated input, pass the name of the count column as ``count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfit.functions import has_usable_weight, percent
from tallyfit.functions.sql_text import literal, lookup, count_respondents, quoted
from tallyfit.operators.ordering import level_order
from tallyfit.operators.reshape import (
    POSITION_COLUMN,
    select_by_position,
    unpivot_expressions,
)
from tallyfit.operators.rows import complete_cases, is_complete
from tallyfit.variables import Variable


def count_by(
    df: DataFrame, columns: Sequence[str | Column], count: str | None = None
) -> DataFrame:
    """Count rows as ``n`` per observed combination of ``columns``, treating NULL as a category."""
    return df.groupBy(*columns).agg(F.expr(f"{count_respondents(count)} AS n"))


def count_each(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Apply ``count_by`` to each of several same-typed columns, keyed by ``factor`` and ``level``."""
    id_exprs = [quoted(name) for name in (*by, count) if name]
    long_df = unpivot_expressions(
        df, [quoted(name) for name in columns], "level", id_exprs
    )
    counts_df = count_by(long_df, [POSITION_COLUMN, "level", *by], count)
    return counts_df.selectExpr(
        f"{select_by_position(map(literal, columns))} AS factor",
        f"* EXCEPT ({POSITION_COLUMN})",
    )


def label_levels(table: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``factor_label`` and ``level_label`` to ``table`` from the column metadata of ``df``.

    An unlabelled factor falls back to its name, and an unlabelled level to its code.
    """
    factors = [Variable.of(df, name) for name in columns]
    factor_label = lookup(
        "factor", {v.name: v.label or v.name for v in factors}, "STRING"
    )
    level_lookups = (
        lookup("level", dict(zip(v.levels or (), v.labels)), "STRING") for v in factors
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {expr}"
        for name, expr in zip(columns, level_lookups)
    )
    level_label = f"coalesce(CASE factor {when_clauses} END, string(level))"
    return table.selectExpr(
        "*", f"{factor_label} AS factor_label", f"{level_label} AS level_label"
    )


def _with_cumulative_percentages(
    counts_df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = col("n")
    is_valid = is_complete(counts_df, [value_col])
    running_total = F.sum(n).over(cumulative_window)
    total = F.sum(n).over(full_window)
    valid_total = when(is_valid, F.sum(when(is_valid, n)).over(full_window))
    return counts_df.withColumns(
        {
            "pct": percent(n, total),
            "cum_pct": percent(running_total, total),
            "valid_pct": percent(n, valid_total),
            "valid_cum_pct": percent(running_total, valid_total),
        }
    )


def frequency(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    missing: bool = True,
    count: str | None = None,
) -> DataFrame:
    """Compute a frequency table with ``n``, ``pct`` and ``cum_pct``.

    Percentages accumulate in level order, with missing values last. ``valid_pct`` and
    ``valid_cum_pct`` exclude missing values from the denominator; ``missing=False`` drops them.
    """
    counts_df = count_by(
        df if missing else complete_cases(df, [column]), [*by, column], count
    )
    return _with_cumulative_percentages(
        counts_df, column, by, level_order(df, [column])
    )


def frequencies(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Compute frequency tables for several columns, keyed by ``factor`` and ``level``."""
    position_clauses = " ".join(
        f"WHEN {literal(name)} THEN {Variable.of(df, name).position_sql('level')}"
        for name in columns
    )
    order = [
        F.expr(key).asc_nulls_last()
        for key in (f"CASE factor {position_clauses} END", "level")
    ]
    return _with_cumulative_percentages(
        count_each(df, columns, count=count), "level", ["factor"], order
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    missing: bool = True,
    decimals: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Compute a long-format crosstab with ``n``, ``col_pct``, ``row_pct`` and ``cell_pct``.

    Missing values are a category unless ``missing`` is false; ``valid_col_pct`` always excludes
    them. With ``weight``, rows without a usable weight are dropped and percentages are computed
    from ``weighted_n``, which is normalised to sum to the row count; ``unweighted_col_pct`` is
    included for comparison.
    """
    input_df = df if missing else complete_cases(df, [row, column])
    table_window, row_window, column_window = (
        Window.partitionBy(*by, *key) for key in ([], [row], [column])
    )
    n = cell_count = col("n")
    metrics = {}
    if weight is None:
        counts_df = count_by(input_df, [*by, row, column], count)
    else:
        weight_sum = f"sum(double({quoted(weight)}) * {quoted(count) if count else 1})"
        counts_df = (
            input_df.filter(has_usable_weight(weight))
            .groupBy(*by, row, column)
            .agg(
                F.expr(f"{count_respondents(count)} AS n"),
                F.expr(f"{weight_sum} AS weighted_n"),
            )
        )
        cell_count = col("weighted_n")
        metrics["weighted_n"] = (
            cell_count
            / F.sum(cell_count).over(table_window)
            * F.sum(n).over(table_window)
        )
        metrics["unweighted_col_pct"] = percent(
            n, F.sum(n).over(column_window), decimals
        )
    valid_count = when(is_complete(counts_df, [row, column]), cell_count)
    for name, numerator, window in (
        ("cell_pct", cell_count, table_window),
        ("row_pct", cell_count, row_window),
        ("col_pct", cell_count, column_window),
        ("valid_col_pct", valid_count, column_window),
    ):
        metrics[name] = percent(numerator, F.sum(numerator).over(window), decimals)
    return counts_df.withColumns(metrics)


def crosstab_totals(
    df: DataFrame, row: str, column: str, missing: bool = True, count: str | None = None
) -> DataFrame:
    """Compute crosstab counts with marginal totals.

    ``kind`` is 'cell', 'row_total', 'column_total' or 'total', which distinguishes totals from the
    NULL category.
    """
    counts_df = count_by(
        df if missing else complete_cases(df, [row, column]), [row, column], count
    )
    # A zero-count row ensures that empty input still produces a grand total.
    zero_count_df = df.sparkSession.sql("SELECT 0L AS n")
    kind_expr = "elt(int(grouping_id()) + 1, 'cell', 'row_total', 'column_total', 'total') AS kind"
    return (
        counts_df.unionByName(zero_count_df, allowMissingColumns=True)
        .cube(row, column)
        .agg(F.expr(kind_expr), F.expr("sum(n) AS n"))
        .filter("n > 0 OR kind = 'total'")
        .selectExpr("kind", quoted(row), quoted(column), "n")
    )


def crosstabs(
    df: DataFrame,
    row: str,
    columns: Sequence[str],
    missing: bool = True,
    decimals: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Cross-tabulate ``row`` against each of ``columns``, with ``n`` and column percentage ``pct``."""
    counts_df = count_each(df, columns, [row], count)
    if not missing:
        counts_df = complete_cases(counts_df, ["level", row])
    column_total = F.sum("n").over(Window.partitionBy("factor", "level"))
    return counts_df.withColumn("pct", percent(col("n"), column_total, decimals))
