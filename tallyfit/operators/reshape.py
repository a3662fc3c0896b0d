"""Pivot and unpivot DataFrames between long and wide format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions.sql_text import Value, literal, quoted
from tallyfit.variables import Variable, resolve_factor_levels

POSITION_COLUMN = "_place"


def unpivot_expressions(
    df: DataFrame,
    expressions: Sequence[str],
    value_col: str,
    id_exprs: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression, indexed by ``POSITION_COLUMN``.

    Grouping by the index is much cheaper than by name, so names are restored after aggregation.
    """
    return df.selectExpr(
        *id_exprs,
        f"posexplode(array({', '.join(expressions)})) AS ({POSITION_COLUMN}, {value_col})",
    )


def select_by_position(expressions: Iterable[str]) -> str:
    """Return SQL that selects the expression at the row's ``POSITION_COLUMN`` index."""
    return f"array({', '.join(expressions)})[{POSITION_COLUMN}]"


def widen(
    df: DataFrame,
    id_cols: Sequence[str],
    pivot_col: str,
    value_cols: Sequence[str],
    levels: Sequence[Value | None] | None = None,
    naming: str = "{value}_{level}",
    fill: Value | None = None,
) -> DataFrame:
    """Pivot to one row per ``id_cols`` key, with a column per ``pivot_col`` level and value column.

    ``levels`` defaults to the declared levels, falling back to the observed ones. A level of None
    matches NULL and is named 'missing'. Empty cells are set to ``fill``. The job fails on a
    duplicate key or an unlisted level, so no value is dropped silently.
    """
    if levels is None:
        variable = Variable.of(df, pivot_col)
        variable = variable if variable.is_factor else replace(variable, open=True)
        levels = resolve_factor_levels(df, [variable])[pivot_col].levels
    cell_exprs, presence_exprs = [], []
    for level in levels:
        matches_level = (
            f"{quoted(pivot_col)} <=> {'NULL' if level is None else literal(level)}"
        )
        presence_exprs.append(f"max(int({matches_level}))")
        for value_col in value_cols:
            cell_expr = f"first(IF({matches_level}, {quoted(value_col)}, NULL), true)"
            cell_expr = (
                cell_expr if fill is None else f"coalesce({cell_expr}, {literal(fill)})"
            )
            name = naming.format(
                value=value_col, level="missing" if level is None else level
            )
            cell_exprs.append(f"{cell_expr} AS {quoted(name)}")
    wide_df = df.groupBy(*id_cols).agg(
        expr(f"count(*) = {' + '.join(presence_exprs) or 0} AS _fits"),
        *map(expr, cell_exprs),
    )
    error_prefix = literal(
        f"cannot widen: a duplicate key or an unlisted level of {pivot_col} at "
    )
    key_json = f"to_json(struct({', '.join(map(quoted, id_cols))}))"
    return wide_df.filter(
        f"IF(_fits, true, raise_error({error_prefix} || {key_json}))"
    ).drop("_fits")
