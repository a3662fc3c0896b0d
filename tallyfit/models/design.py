"""Design matrix columns: factor level indicators, numeric variables and their interactions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.sql_text import Value, finite, literal, quoted
from tallyfit.limits import MODEL_COLUMNS_LIMIT
from tallyfit.variables import Variable, resolve_factor_levels

# A column name, or a tuple of column names for an interaction.
Term = str | tuple[str, ...]

INTERCEPT = "intercept"


def get_factors(term: Term) -> tuple[str, ...]:
    """Return the names of the variables multiplied in a term."""
    return (term,) if isinstance(term, str) else tuple(term)


def get_term_columns(terms: Iterable[Term]) -> list[str]:
    """Return the distinct column names referenced by the terms."""
    return list(dict.fromkeys(name for term in terms for name in get_factors(term)))


def cross(terms: Sequence[Term], by: str) -> list[Term]:
    """Return the terms, ``by`` itself, and the interaction of every other term with ``by``."""
    main_terms = list(terms) if by in terms else [*terms, by]
    return main_terms + [
        (*get_factors(term), by) for term in terms if by not in get_factors(term)
    ]


class TermComponent(NamedTuple):
    """An indicator for the factor level at ``position``, or a numeric variable if that is None."""

    name: str
    position: int | None = None


@dataclass(frozen=True, eq=False)
class Design:
    """A design matrix specification: the intercept and term columns, each a product of components.

    Purely numeric columns are centred on their value at ``typical``. This leaves the slopes
    unchanged but keeps sums of squares numerically accurate for variables far from zero.
    """

    variables: Mapping[str, Variable]
    columns: tuple[tuple[TermComponent, ...], ...]
    typical: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        variables: Mapping[str, Variable],
        terms: Sequence[Term],
        spark: SparkSession | None,
    ) -> Design:
        """Expand the terms into columns, dummy-encoding each factor and dropping its first level.

        The column limit is read from ``spark``. Tasks have no session and skip the check, since
        their design has already been validated.
        """
        used_variables = {name: variables[name] for name in get_term_columns(terms)}
        components = {
            name: (
                [TermComponent(name, i) for i in range(1, len(v.levels))]
                if v.is_factor
                else [TermComponent(name)]
            )
            for name, v in used_variables.items()
        }
        expanded_terms = [
            [components[name] for name in get_factors(term)] for term in terms
        ]
        if spark:
            MODEL_COLUMNS_LIMIT.check(
                spark, 1 + sum(math.prod(map(len, term)) for term in expanded_terms)
            )
        columns = dict.fromkeys(
            column for term in expanded_terms for column in product(*term)
        )
        return cls(used_variables, ((), *columns))

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(self.columns)

    @property
    def factors(self) -> list[str]:
        """The names of the factor variables."""
        return [name for name, variable in self.variables.items() if variable.is_factor]

    def level(self, component: TermComponent) -> Value:
        """Return the factor level that an indicator represents."""
        return self.variables[component.name].levels[component.position]

    def name(self, component: TermComponent, level_sep: str = "=") -> str:
        """Return a component's name, such as ``age`` or ``urban=2``."""
        return (
            component.name
            if component.position is None
            else f"{component.name}{level_sep}{self.level(component)}"
        )

    def names(self, level_sep: str = "=", interaction_sep: str = ":") -> list[str]:
        """Return the column names, such as ``treatment=1:child=1``."""
        component_names = (
            [self.name(component, level_sep) for component in column]
            for column in self.columns
        )
        return [interaction_sep.join(names) or INTERCEPT for names in component_names]

    def label(self, component: TermComponent) -> str:
        """Return a component's display label, built from the variable and level labels."""
        variable = self.variables[component.name]
        title = variable.label or variable.name
        return (
            title
            if component.position is None
            else f"{title}: {variable.labels[component.position]}"
        )

    def labels(self) -> list[str]:
        """Return human-readable column labels."""
        return [
            " × ".join(map(self.label, column)) or "Intercept"
            for column in self.columns
        ]

    def belongs_to(self, terms: Iterable[Term]) -> np.ndarray:
        """Return a mask of the columns generated by any of ``terms``."""
        term_keys = {get_factors(term) for term in terms}
        return np.array(
            [
                tuple(component.name for component in column) in term_keys
                for column in self.columns
            ]
        )

    def is_indicator(self) -> np.ndarray:
        """Return a mask of the indicator (0/1) columns."""
        return np.array(
            [all(c.position is not None for c in column) for column in self.columns]
        )

    def origin(self) -> np.ndarray:
        """Return the centring offset subtracted from each column."""
        return np.array(
            [
                (
                    math.prod(
                        self.typical.get(component.name, 0.0) for component in column
                    )
                    if column
                    else 0.0
                )
                for column in self.columns
            ]
        )

    def to_own_scales(self) -> np.ndarray:
        """Return the matrix that maps coefficients of the centred columns to the original scale."""
        transform = np.eye(self.width)
        transform[0] -= self.origin()
        return transform

    def above(self, base_positions: Mapping[str, int | np.ndarray]) -> np.ndarray:
        """Return a mask of the columns that use only levels after each factor's base level.

        If ``base_positions`` holds an array per factor, the result has one row per array element.
        """
        flags = [
            math.prod(
                c.position > base_positions[c.name]
                for c in column
                if c.position is not None
            )
            for column in self.columns
        ]
        return np.stack(np.broadcast_arrays(*flags), axis=-1).astype(bool)

    def matrix(
        self, values: Mapping[str, np.ndarray | float], n_rows: int
    ) -> np.ndarray:
        """Build the design matrix from ``values``, which holds numeric values and level positions."""
        matrix = np.ones((n_rows, self.width), order="F")
        for matrix_col, column, offset in zip(matrix.T, self.columns, self.origin()):
            for name, position in column:
                matrix_col *= (
                    values[name] if position is None else values[name] == position
                )
            if offset:
                matrix_col -= offset
        return matrix

    def inputs_sql(self) -> dict[str, str]:
        """Return a SQL expression per variable that maps unknown levels and non-finite values to NULL."""
        return {
            name: variable.level_sql() if variable.is_factor else finite(name)
            for name, variable in self.variables.items()
        }

    def columns_sql(self, input_exprs: Mapping[str, str]) -> list[str]:
        """Return a SQL expression per design column, given the expression for each variable."""

        def component_to_sql(component: TermComponent) -> str:
            input_expr = input_exprs[component.name]
            return (
                input_expr
                if component.position is None
                else f"int({input_expr} = {literal(self.level(component))})"
            )

        product_exprs = (
            " * ".join(map(component_to_sql, column)) or "1" for column in self.columns
        )
        return [
            f"({sql} - {literal(offset)})" if offset else f"({sql})"
            for sql, offset in zip(product_exprs, self.origin())
        ]


def design_columns(
    df: DataFrame, terms: Sequence[Term], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the expanded terms, such as ``urban_2`` and ``a_1_x_b_1``.

    A factor's first level is the base and gets no column. A column is NULL if any component is NULL.
    """
    variables = resolve_factor_levels(
        df, (Variable.of(df, name) for name in get_term_columns(terms))
    )
    design = Design.of(variables, terms, df.sparkSession)
    named_exprs = zip(design.columns_sql(design.inputs_sql()), design.names("_", "_x_"))
    select_exprs = [f"{sql} AS {quoted(name)}" for sql, name in named_exprs]
    return df.selectExpr(*map(quoted, keep), *select_exprs[1:])
