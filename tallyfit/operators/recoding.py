"""Recode stored values into labelled factors using declarative rules, and audit the result."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from tallyfit.functions import sql_text
from tallyfit.functions.sql_text import Value, literal, quoted
from tallyfit.operators.reshape import (
    POSITION_COLUMN,
    select_by_position,
    unpivot_expressions,
)
from tallyfit.operators.tabulate import count_by
from tallyfit.variables import Variable, is_fractional, require_columns


@dataclass(frozen=True)
class Between:
    """An inclusive range of finite numbers. A bound of None leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def contains_sql(self, value: str, truncate: bool) -> str:
        """Return a SQL predicate for whether ``value``, optionally truncated, is in the range.

        Truncation adjusts the bounds instead of the value, so the predicate stays a plain
        comparison that can be pushed down. NaN never matches, because Spark sorts it above infinity.
        """
        if self.low is None:
            lower = f"> {literal(-math.inf)}"
        elif truncate and self.low <= 0:
            lower = f"> {math.ceil(self.low) - 1}"
        else:
            lower = f">= {literal(math.ceil(self.low) if truncate else self.low)}"
        if self.high is None:
            upper = f"< {literal(math.inf)}"
        elif truncate and self.high >= 0:
            upper = f"< {math.floor(self.high) + 1}"
        else:
            upper = f"<= {literal(math.floor(self.high) if truncate else self.high)}"
        return f"{value} {lower} AND {value} {upper}"


@dataclass(frozen=True)
class Level:
    """A level of the new factor, with the source values or range that map to it."""

    code: int
    label: str
    values: Sequence[Value] | Between


@dataclass(frozen=True)
class Recode:
    """A rule that derives the factor ``name`` from column ``source``, using the first matching level.

    ``truncate`` truncates the source to an integer first. An unmatched value becomes NULL, or
    with ``keep_unmatched`` is passed through as its own level.
    """

    name: str
    source: str
    levels: Sequence[Level]
    label: str | None = None
    truncate: bool = False
    keep_unmatched: bool = False

    @property
    def variable(self) -> Variable:
        """The metadata of the output column."""
        labels = {level.code: level.label for level in self.levels}
        return Variable(
            self.name,
            self.label,
            tuple(labels),
            tuple(labels.values()),
            self.keep_unmatched,
        )

    def column(self, df: DataFrame) -> Column:
        """Build the factor column for ``df``, with its alias and label metadata."""
        otherwise = self.source_sql(df) if self.keep_unmatched else "NULL"
        level = expr(self.level_sql(quoted(self.source), otherwise))
        return level.alias(self.name, metadata=self.variable.metadata())

    def source_sql(self, df: DataFrame) -> str:
        """Return SQL for the source value, NULL if non-finite and truncated if configured."""
        if self.truncate:
            return sql_text.truncate_to_bigint(self.source)
        return (sql_text.finite if is_fractional(df, self.source) else quoted)(
            self.source
        )

    def level_sql(self, value: str, otherwise: str = "NULL") -> str:
        """Return a CASE expression that maps ``value`` to the code of the first matching level."""
        when_clauses = (
            f"WHEN {self._takes([level], value)} THEN {level.code}"
            for level in self.levels
        )
        return f"CASE {' '.join(when_clauses)} ELSE {otherwise} END"

    def present_sql(self, df: DataFrame) -> str:
        """Return a SQL predicate on the source column that is true where the factor is non-null."""
        if self.keep_unmatched:
            return f"{self.source_sql(df)} IS NOT NULL"
        is_integral = isinstance(df.schema[self.source].dataType, IntegralType)
        return self._takes(self.levels, quoted(self.source), is_integral)

    def _takes(
        self, levels: Sequence[Level], value: str, is_integral: bool = False
    ) -> str:
        ranges, codes = [], []
        for level in levels:
            if isinstance(level.values, Between):
                ranges.append(level.values)
            elif self.truncate:
                ranges += [Between(code, code) for code in level.values]
            else:
                codes += level.values
        # For integer columns, one range check is cheaper than an IN list of consecutive codes.
        if (
            is_integral
            and codes
            and {min(codes) + i for i in range(len(codes))} == set(codes)
        ):
            ranges, codes = [*ranges, Between(min(codes), max(codes))], []
        predicates = [between.contains_sql(value, self.truncate) for between in ranges]
        return f"({' OR '.join([sql_text.is_in(value, codes), *predicates])})"


def recode(
    df: DataFrame, rules: Iterable[Recode], complete_in: Sequence[str] = ()
) -> DataFrame:
    """Add or replace one factor per rule. All rules are evaluated against the input columns.

    Rows where any factor in ``complete_in`` would be NULL are dropped. Unlike a subsequent
    ``complete_cases``, this filters on the source values, which allows predicate pushdown.
    """
    rules_by_name = {rule.name: rule for rule in rules}
    require_columns(df, (rule.source for rule in rules_by_name.values()))
    predicates = [rules_by_name[name].present_sql(df) for name in complete_in]
    filtered_df = df.filter(" AND ".join(predicates)) if predicates else df
    return filtered_df.withColumns(
        {name: rule.column(df) for name, rule in rules_by_name.items()}
    )


def dichotomize(
    df: DataFrame,
    source: str,
    name: str,
    ones: Sequence[Value] | Between,
    zeros: Sequence[Value] | Between,
    labels: tuple[str, str] = ("0", "1"),
) -> DataFrame:
    """Add a binary 0/1 factor. Values in neither set map to NULL rather than 0."""
    levels = (Level(0, labels[0], zeros), Level(1, labels[1], ones))
    return recode(df, [Recode(name, source, levels)])


def recode_audit(
    df: DataFrame, rules: Iterable[Recode], count: str | None = None
) -> DataFrame:
    """Count rows per numeric source value and level to detect unmapped values.

    Returns ``factor``, ``source_value``, ``level``, ``n`` and ``unmapped``. Source values are
    counted in one scan, and the rules are applied to the aggregated result. A truncated source is
    reported as an int, or NULL on overflow.
    """
    rules = list(rules)
    require_columns(df, (rule.source for rule in rules))
    source_exprs = [f"double({rule.source_sql(df)})" for rule in rules]
    long_df = unpivot_expressions(
        df, source_exprs, "value", [quoted(count)] if count else []
    )
    value_expr = select_by_position(
        "try_cast(value AS INT)" if rule.truncate else "value" for rule in rules
    )
    level_expr = select_by_position(rule.level_sql("value") for rule in rules)
    fallback_expr = select_by_position(
        "value" if rule.keep_unmatched else "NULL" for rule in rules
    )
    mappings_df = count_by(long_df, [POSITION_COLUMN, "value"], count).selectExpr(
        f"{select_by_position(literal(rule.name) for rule in rules)} AS factor",
        f"double({value_expr}) AS source_value",
        f"double(coalesce({level_expr}, {fallback_expr})) AS level",
        f"{value_expr} IS NOT NULL AND {level_expr} IS NULL AS unmapped",
        "n",
    )
    audit_df = count_by(
        mappings_df, ["factor", "source_value", "level", "unmapped"], "n"
    )
    return audit_df.select("factor", "source_value", "level", "n", "unmapped")
