"""Hypothesis tests, confidence intervals and significance stars for tables of estimates."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions import distributions
from tallyfit.functions.sql_text import literal, quoted

CONFIDENCE = 0.95
# Conventional significance markers and their exclusive p-value thresholds.
STAR_LEVELS: Mapping[str, float] = MappingProxyType(
    {"*": 0.05, "**": 0.01, "***": 0.001}
)


def with_p_values(df: DataFrame, **exprs: str) -> DataFrame:
    """Add p-value columns from SQL expressions. Values below double precision become 0."""
    min_p_value = literal(distributions.MIN_P_VALUE)
    return df.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    ).withColumns(
        {
            name: F.expr(f"IF({quoted(name)} < {min_p_value}, 0D, {quoted(name)})")
            for name in exprs
        }
    )


def with_test(df: DataFrame, dof_column: str | None = None) -> DataFrame:
    """Add ``statistic`` (``estimate`` / ``std_error``) and its two-sided ``p_value``.

    Uses a t-test with the degrees of freedom in ``dof_column`` if given, otherwise a z-test.
    """
    p_value_sql = (
        distributions.t_two_sided_p_value("statistic", quoted(dof_column))
        if dof_column
        else distributions.normal_two_sided_p_value("statistic")
    )
    statistic_df = df.withColumn("statistic", F.expr("try_divide(estimate, std_error)"))
    return with_p_values(statistic_df, p_value=p_value_sql)


def with_interval(
    df: DataFrame,
    dof_column: str | None = None,
    estimate_column: str = "estimate",
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add the confidence bounds ``conf_low`` and ``conf_high``, computed from ``std_error``.

    Uses the t distribution if ``dof_column`` is given, otherwise the normal distribution.
    """
    critical_value = (
        distributions.t_critical_value(quoted(dof_column), confidence)
        if dof_column
        else literal(distributions.normal_critical_value(confidence))
    )
    return df.withColumn("_margin", F.expr(f"std_error * {critical_value}")).selectExpr(
        "* EXCEPT (_margin)",
        f"{quoted(estimate_column)} - _margin AS conf_low",
        f"{quoted(estimate_column)} + _margin AS conf_high",
    )


def stars(p_value_column: str, levels: Mapping[str, float] = STAR_LEVELS) -> Column:
    """Return the marker of the strictest level met, '' if none, or NULL for a NULL p-value."""
    p = quoted(p_value_column)
    when_clauses = " ".join(
        f"WHEN {p} < {literal(levels[marker])} THEN {literal(marker)}"
        for marker in sorted(levels, key=levels.get)
    )
    return F.expr(f"CASE {when_clauses} WHEN {p} IS NOT NULL THEN '' END")
