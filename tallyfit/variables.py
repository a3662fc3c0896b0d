"""What a column means: its display name, value labels and factor levels.

All of it is kept in the column's metadata, so it follows the column through filters, joins and
grouping, and survives a round trip through Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyfit.errors import MissingColumnError
from tallyfit.functions import sql_text
from tallyfit.functions.sql_text import Value, quoted
from tallyfit.limits import LEVELS_LIMIT


class ValueLabel(NamedTuple):
    """One entry of a column's dictionary. ``missing`` marks a code for a missing answer."""

    code: int
    text: str | None = None
    missing: bool = False


@dataclass(frozen=True)
class Variable:
    """The description of one column.

    A ``dictionary`` alone leaves the column a number. ``levels`` make it a factor, whose first
    level is the base in a model. An ``open`` factor may hold further levels, which are found in
    the data; a text column is an open factor unless its levels are declared.
    """

    name: str
    label: str | None = None
    levels: tuple[Value, ...] | None = None
    labels: tuple[str, ...] = ()
    open: bool = False
    dictionary: tuple[ValueLabel, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Variable:
        """Read the description of a column of ``df``."""
        require_columns(df, [name])
        field = df.schema[name]
        stored = field.metadata
        undeclared_text = (
            isinstance(field.dataType, StringType) and "levels" not in stored
        )
        levels = () if undeclared_text else stored.get("levels")
        return cls(
            name=name,
            label=stored.get("label"),
            levels=None if levels is None else tuple(levels),
            labels=tuple(stored.get("labels", ())),
            open=stored.get("open", undeclared_text),
            dictionary=tuple(
                ValueLabel(**entry) for entry in stored.get("dictionary", ())
            ),
        )

    def metadata(self) -> dict[str, Any]:
        """The description as column metadata."""
        stored: dict[str, Any] = {}
        if self.label is not None:
            stored["label"] = self.label
        if self.is_factor:
            stored.update(
                levels=list(self.levels), labels=list(self.labels), open=self.open
            )
        if self.dictionary:
            stored["dictionary"] = [
                {
                    key: value
                    for key, value in entry._asdict().items()
                    if value is not None
                }
                for entry in self.dictionary
            ]
        return stored

    @property
    def is_factor(self) -> bool:
        """Whether the column counts as categories rather than as a number."""
        return self.levels is not None

    @property
    def level_type(self) -> pa.DataType:
        """The narrowest of int, bigint, double and string that holds the levels."""
        if all(
            isinstance(level, int) and abs(level) < 2**31 for level in self.levels or ()
        ):
            return pa.int32()
        return pa.array(self.levels).type

    def label_of(self, level: Value) -> str:
        """The text of a level, or the level itself if it has none."""
        return dict(zip(self.levels or (), self.labels)).get(level, str(level))

    def with_levels(self, levels: Iterable[Value]) -> Variable:
        """The same variable with other levels; those it already had keep their labels."""
        levels = tuple(levels)
        return replace(self, levels=levels, labels=tuple(map(self.label_of, levels)))

    def shared_with(self, other: Variable) -> Variable:
        """What two descriptions of a column agree on."""
        agreed = Variable(
            self.name,
            self.label if self.label == other.label else None,
            dictionary=tuple(
                filter(set(other.dictionary).__contains__, self.dictionary)
            ),
        )
        if not (self.is_factor and other.is_factor):
            return agreed
        levels = tuple(dict.fromkeys(self.levels + other.levels))
        labels = tuple(
            (
                self.label_of(level)
                if self.label_of(level) == other.label_of(level)
                else str(level)
            )
            for level in levels
        )
        return replace(
            agreed, levels=levels, labels=labels, open=self.open or other.open
        )

    def level_sql(self) -> str:
        """SQL for the column's value if that is one of the levels, else NULL."""
        value = quoted(self.name)
        return f"IF({sql_text.is_in(value, self.levels)}, {value}, NULL)"

    def position_sql(self, expression: str | None = None) -> str:
        """SQL for a value's place among the levels, from 0; NULL if it is not a level."""
        places = {level: place for place, level in enumerate(self.levels or ())}
        return sql_text.lookup(expression or quoted(self.name), places, "INT")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Stop unless ``df`` has all the named columns."""
    absent = sorted(set(names) - set(df.columns))
    if absent:
        raise MissingColumnError(f"the input lacks these columns: {', '.join(absent)}")


def is_fractional(df: DataFrame, name: str) -> bool:
    """Whether the column can hold NaN."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def is_missing_sql(df: DataFrame, name: str) -> str:
    """SQL that is true where the column is NULL or NaN."""
    value = quoted(name)
    return (
        f"({value} IS NULL OR isnan({value}))"
        if is_fractional(df, name)
        else f"isnull({value})"
    )


def resolve_factor_levels(
    df: DataFrame, variables: Iterable[Variable]
) -> dict[str, Variable]:
    """The variables by name, each open factor extended to all its values in ascending order.

    One scan serves all open factors; without any, ``df`` is not read.
    """
    described = {variable.name: variable for variable in variables}
    names = [name for name, variable in described.items() if variable.open]
    if not names:
        return described
    values = df.groupingSets([[name] for name in names], *names).count()
    found = LEVELS_LIMIT.fetch(values)
    for name in names:
        observed = {
            _normalize_value(value) for value in found[name].drop_null().to_pylist()
        }
        variable = described[name]
        described[name] = variable.with_levels(
            sorted(observed.union(variable.levels or ()))
        )
    return described


def _normalize_value(value: Value) -> Value:
    return int(value) if isinstance(value, float) and value.is_integer() else value
