"""Apply a data dictionary stored in tables and validate data against it."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType

from tallyfit.functions.sql_text import is_in, literal, quoted
from tallyfit.limits import DICTIONARY_ENTRIES_LIMIT
from tallyfit.operators.labels import annotate, label_variables
from tallyfit.operators.reshape import (
    POSITION_COLUMN,
    select_by_position,
    unpivot_expressions,
)
from tallyfit.variables import ValueLabel, Variable


def _entries(df: DataFrame, dictionary_df: DataFrame, *columns: str) -> list[dict]:
    entries_df = dictionary_df.filter(is_in("var_name", df.columns)).select(
        "var_name", *columns
    )
    return DICTIONARY_ENTRIES_LIMIT.fetch(entries_df).to_pylist()


def attach_variable_labels(df: DataFrame, variable_labels: DataFrame) -> DataFrame:
    """Set column display names from a table of ``var_name`` and ``var_label``."""
    entries = _entries(df, variable_labels, "var_label")
    return label_variables(
        df, {entry["var_name"]: entry["var_label"] for entry in entries}
    )


def attach_value_labels(df: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Load value labels from a table into column metadata.

    ``value_labels`` has the columns ``var_name``, ``value_code``, ``value_label``, ``sort_order``
    and ``is_missing``. Storing the labels in the schema avoids a join when decoding.
    """
    entries = _entries(
        df, value_labels, "value_code", "value_label", "sort_order", "is_missing"
    )
    dictionaries: dict[str, dict[int, ValueLabel]] = defaultdict(dict)
    for entry in sorted(entries, key=lambda e: (e["sort_order"], e["value_code"])):
        label = ValueLabel(
            entry["value_code"], entry["value_label"], entry["is_missing"]
        )
        dictionaries[entry["var_name"]].setdefault(label.code, label)
    return annotate(
        df,
        (
            replace(Variable.of(df, name), dictionary=tuple(labels.values()))
            for name, labels in dictionaries.items()
        ),
    )


def undeclared_codes(df: DataFrame, group_col: str) -> DataFrame:
    """Find codes that are absent from a column's dictionary or marked as missing in it.

    Checks every int column that has a dictionary. Returns ``var_name``, ``value_code``,
    ``problem`` ('undeclared' or 'missing_code'), the row count ``n``, and ``n_groups``, the number
    of distinct ``group_col`` values in those rows. Valid codes are filtered out before grouping.
    """
    int_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegerType)
    ]
    coded_vars = [
        v for v in (Variable.of(df, name) for name in int_cols) if v.dictionary
    ]
    invalid_exprs, missing_conditions = [], []
    for position, variable in enumerate(coded_vars):
        code, entries = quoted(variable.name), variable.dictionary
        is_valid = is_in(code, (entry.code for entry in entries if not entry.missing))
        is_missing = is_in(
            "value_code", (entry.code for entry in entries if entry.missing)
        )
        invalid_exprs.append(f"IF({is_valid}, NULL, {code})")
        missing_conditions.append(f"{POSITION_COLUMN} = {position} AND {is_missing}")
    counts_df = (
        unpivot_expressions(
            df,
            invalid_exprs or ["int(NULL)"],
            "value_code",
            [f"{quoted(group_col)} AS _group"],
        )
        .filter("value_code IS NOT NULL")
        .groupBy(POSITION_COLUMN, "value_code")
        .agg(expr("count(*) AS n"), expr("count(DISTINCT _group) AS n_groups"))
    )
    return counts_df.selectExpr(
        f"string({select_by_position(literal(variable.name) for variable in coded_vars)}) AS var_name",
        "value_code",
        f"IF({' OR '.join(missing_conditions) or 'false'}, 'missing_code', 'undeclared') AS problem",
        "n",
        "n_groups",
    )
