"""Helpers for safely building Spark SQL fragments.

Long expressions are built as SQL strings because Spark parses a string in a single call, whereas
every ``Column`` operator makes a separate JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Value = int | float | str

# A longer CASE would make the generated code too large for the JVM to compile.
_MAX_CASE_ARMS = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Return a SQL predicate that checks whether ``expression`` is in ``values``."""
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"


def lookup(expression: str, mapping: Mapping[Value, Value], result_type: str) -> str:
    """Return SQL for ``mapping[expression]``, which is NULL if the key is missing."""
    if len(mapping) > _MAX_CASE_ARMS:
        entries = ", ".join(
            f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
        )
        return f"try_element_at(map({entries}), {expression})"
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {when_clauses} END"
        if when_clauses
        else f"CAST(NULL AS {result_type})"
    )


def count_respondents(count_column: str | None = None, where: str | None = None) -> str:
    """Return a SQL aggregate that counts respondents, weighting rows by ``count_column`` if set."""
    if count_column is None:
        return f"count_if({where})" if where else "count(*)"
    return f"coalesce(sum(IF({where or 'true'}, {quoted(count_column)}, 0)), 0L)"


def finite(name: str) -> str:
    """Return SQL that casts a numeric column to double, or NULL if it is not finite."""
    value = f"double({quoted(name)})"
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def truncate_to_bigint(name: str) -> str:
    """Return SQL that truncates a numeric column toward zero to a bigint, or NULL if not finite."""
    value = f"double({quoted(name)})"
    return f"IF(abs({value}) < double('inf'), IF({value} < 0, ceil({value}), floor({value})), NULL)"


def usable_weight(name: str) -> str:
    """Return SQL for a weight column that is NULL unless the weight is finite and positive."""
    value = f"double({quoted(name)})"
    return f"IF({value} > 0 AND {value} < double('inf'), {value}, NULL)"
