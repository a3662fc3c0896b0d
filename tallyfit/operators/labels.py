"""Declare factors, attach display names, and convert between codes, labels and positions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, inline, lit

from tallyfit.functions.sql_text import Value, lookup, quoted
from tallyfit.variables import Variable


def annotate(df: DataFrame, variables: Iterable[Variable]) -> DataFrame:
    """Store variable definitions as column metadata, leaving values unchanged."""
    return df.withColumns(
        {
            v.name: col(quoted(v.name)).alias(v.name, metadata=v.metadata())
            for v in variables
        }
    )


def label_variables(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Set column display names, preserving value labels and levels."""
    return annotate(
        df,
        (replace(Variable.of(df, name), label=label) for name, label in labels.items()),
    )


def as_factor(
    df: DataFrame,
    column: str,
    levels: Sequence[Value] | None = None,
    labels: Sequence[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Convert ``column`` to a factor with the given ordered levels.

    ``levels`` defaults to the codes in the column's dictionary that are not marked as missing.
    Unlabelled levels use their code as the label. All other values become NULL or, with
    ``keep_others``, are treated as additional levels.
    """
    variable = Variable.of(df, column)
    if levels is None:
        levels = [entry.code for entry in variable.dictionary if not entry.missing]
    if labels is None:
        labels_by_code = {
            e.code: e.text for e in variable.dictionary if e.text is not None
        }
        labels = [
            labels_by_code.get(level, variable.label_of(level)) for level in levels
        ]
    if len(set(levels)) != len(levels) or len(labels) != len(levels):
        raise ValueError(f"{column} needs distinct levels with one label each")
    factor = replace(
        variable, levels=tuple(levels), labels=tuple(labels), open=keep_others
    )
    if keep_others:
        return annotate(df, [factor])
    level_expr = expr(factor.level_sql())
    return df.withColumn(column, level_expr.alias(column, metadata=factor.metadata()))


def level_label(df: DataFrame, column: str) -> Column:
    """Return each row's level label. Undeclared values of an open factor are cast to string."""
    factor = Variable.of(df, column)
    label = lookup(
        quoted(column), dict(zip(factor.levels or (), factor.labels)), "STRING"
    )
    return expr(
        f"coalesce({label}, string({quoted(column)}))" if factor.open else label
    )


def level_position(df: DataFrame, column: str) -> Column:
    """Return the zero-based index of each row's level in the declared order."""
    return expr(Variable.of(df, column).position_sql())


def decode(df: DataFrame, columns: Iterable[str], suffix: str = "_label") -> DataFrame:
    """Add factor labels as string columns. An empty suffix overwrites the code columns."""
    return df.withColumns({name + suffix: level_label(df, name) for name in columns})


def describe_labels(df: DataFrame) -> DataFrame:
    """Return each column's display name and formatted dictionary, with the table's row count."""
    records = [
        {
            "var_name": variable.name,
            "var_label": variable.label,
            "n_codes": len(variable.dictionary),
            "code_list": "; ".join(
                f"{e.code}={e.text or ''}" for e in variable.dictionary
            ),
        }
        for variable in (Variable.of(df, name) for name in df.columns)
    ]
    schema = "array<struct<var_name string, var_label string, n_codes int, code_list string>>"
    records_col = from_json(lit(json.dumps(records)), schema)
    return df.selectExpr("count(*) AS n_rows").select(inline(records_col), "n_rows")
