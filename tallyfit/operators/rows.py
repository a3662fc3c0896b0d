"""Filter rows for an analysis and report the sample size after each filter."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyfit.functions.sql_text import Value, is_in, count_respondents, quoted
from tallyfit.operators.labels import annotate
from tallyfit.variables import Variable, is_missing_sql


def keep_level(df: DataFrame, column: str, value: Value) -> DataFrame:
    """Keep the rows where ``column`` equals ``value`` or, for a factor, has it as its label."""
    variable = Variable.of(df, column)
    levels = variable.levels or ()
    matching_levels = [
        level for level, label in zip(levels, variable.labels) if label == value
    ]
    if matching_levels and value not in levels:
        return df.filter(is_in(quoted(column), matching_levels))
    if isinstance(value, str) and dict(df.dtypes)[column] != "string":
        raise ValueError(f"{column} has no level labelled {value!r}")
    return df.filter(is_in(quoted(column), [value]))


def exclude_rows(
    df: DataFrame, condition: Column, keep_unknown: bool = False
) -> DataFrame:
    """Drop the rows where ``condition`` is true and, by default, those where it is NULL."""
    return df.filter(~condition.eqNullSafe(True) if keep_unknown else ~condition)


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a non-null boolean column that is true where none of ``columns`` is missing."""
    return expr(
        " AND ".join(f"NOT {is_missing_sql(df, name)}" for name in columns) or "true"
    )


def missing_in_row(df: DataFrame, columns: Iterable[str]) -> Column:
    """Count the missing values per row across ``columns``."""
    return expr(
        " + ".join(f"int({is_missing_sql(df, name)})" for name in columns) or "0"
    )


def mark_complete(df: DataFrame, columns: Iterable[str], name: str) -> DataFrame:
    """Add a boolean column that flags rows with no missing values in ``columns``."""
    return df.withColumn(name, is_complete(df, columns))


def complete_cases(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the rows with a missing value in any of ``columns`` (listwise deletion)."""
    return df.filter(is_complete(df, columns))


def sample_size(
    df: DataFrame,
    steps: Mapping[str, Column],
    side_counts: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Count all rows (``n_loaded``) and those remaining after each filter step, in one scan.

    Steps are cumulative. ``side_counts`` are evaluated over all rows and do not affect the steps.
    """
    flags = dict(zip(steps, accumulate(steps.values(), operator.and_))) | dict(
        side_counts or {}
    )
    count_exprs = [f"{count_respondents(count)} AS n_loaded"]
    count_exprs += [
        f"{count_respondents(count, name)} AS {name}" for name in map(quoted, flags)
    ]
    return df.withColumns(flags).groupBy(*by).agg(*map(expr, count_exprs))


def stack_tables(tables: Mapping[Value, DataFrame], key_col: str) -> DataFrame:
    """Union tables by name, prepending a factor column that identifies the source table.

    Each column keeps only the labels and levels on which all tables agree.
    """
    metadata = Variable(key_col).with_levels(tables).metadata()
    tagged_dfs = [
        tables[key].select(lit(key).alias(key_col, metadata=metadata), "*")
        for key in tables
    ]
    column_variables = (
        [Variable.of(df, column) for df in tagged_dfs]
        for column in tagged_dfs[0].columns
    )
    reconciled = [
        reduce(Variable.shared_with, variables)
        for variables in column_variables
        if len(set(variables)) > 1
    ]
    return annotate(reduce(DataFrame.unionByName, tagged_dfs), reconciled)
