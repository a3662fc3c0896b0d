"""Estimation samples and aggregations over them.

Every statistic needed to fit a model is a sum over respondents. If all variables are factors, one
Spark aggregation first counts respondents by response pattern; the number of patterns does not
grow with the table, and any number of models share the scan. Otherwise each sum takes one pass
over the rows, in which tasks compute per-batch matrix products and Spark sums the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit.functions import has_usable_weight, sql_text
from tallyfit.functions.sql_text import Value, quoted
from tallyfit.models.design import Design, Term, get_term_columns
from tallyfit.models.summation import PackedTable, Sums, sum_batches
from tallyfit.operators import complete_cases
from tallyfit.session import cached, checkpointed, fetch
from tallyfit.variables import Variable, require_columns, resolve_factor_levels

COUNT = "_count"
WEIGHT = "_weight"
SQUARED_WEIGHT = "_squared_weight"
# Maximum entries per design matrix (32 MB). Pattern counts that fit are collected to the driver.
BATCH_ENTRIES = 4_000_000


def _to_float_array(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def _levels_to_arrow(column: pa.Array, levels: Sequence[Value]) -> pa.Array:
    return pa.array(levels).cast(column.type)


class Batch:
    """Complete cases of an Arrow batch as NumPy arrays. A row represents ``count`` respondents."""

    def __init__(self, records: pa.RecordBatch, design: Design, outcome: str) -> None:
        values = {}
        for name, variable in design.variables.items():
            column = records[name]
            if variable.is_factor:
                column = pc.index_in(column, _levels_to_arrow(column, variable.levels))
            values[name] = _to_float_array(column)
        y = _to_float_array(records[outcome])
        is_complete = np.logical_and.reduce(
            [np.isfinite(v) for v in (y, *values.values())]
        )
        mask = slice(None) if is_complete.all() else is_complete

        def get_column(name: str, default: np.ndarray) -> np.ndarray:
            return (
                _to_float_array(records[name])[mask]
                if name in records.schema.names
                else default
            )

        self.design = design
        self.values = {name: column[mask] for name, column in values.items()}
        self.y = y[mask]
        self.count = get_column(COUNT, np.ones_like(self.y))
        self.weight = get_column(WEIGHT, self.count)
        self.squared_weight = get_column(SQUARED_WEIGHT, self.count)

    def matrix(
        self, overrides: Mapping[str, np.ndarray | float] | None = None
    ) -> np.ndarray:
        """Build the design matrix, optionally overriding some variables for all rows."""
        return self.design.matrix({**self.values, **(overrides or {})}, len(self.y))

    def count_by_level(self, factor: str, mask: np.ndarray | bool = True) -> np.ndarray:
        """Count the respondents at each level of a factor."""
        n_levels = len(self.design.variables[factor].levels)
        return np.bincount(self.values[factor].astype(int), self.count * mask, n_levels)


@dataclass(frozen=True, eq=False)
class Sample:
    """An estimation sample built by ``tally``. Incomplete rows are dropped per model."""

    spark: SparkSession | None
    rows: DataFrame | PackedTable | pa.Table
    variables: Mapping[str, Variable]

    def design(self, terms: Sequence[Term]) -> Design:
        """Build the model design for ``terms`` on this sample."""
        return Design.of(self.variables, terms, self.spark)

    def centred_design(self, outcome: str, terms: Sequence[Term]) -> Design:
        """Build the design with numeric variables mean-centred over this model's complete cases."""
        design = self.design(terms)
        model_vars = [
            v
            for name, v in self.variables.items()
            if name in (outcome, *design.variables)
        ]
        numeric_cols = [
            variable.name for variable in model_vars if not variable.is_factor
        ]
        if not numeric_cols:
            return design

        def compute_sums(batch: Batch) -> Sums:
            values = batch.values | {outcome: batch.y}
            return batch.weight.sum(), [
                batch.weight @ values[name] for name in numeric_cols
            ]

        weight, totals = self.total(design, outcome, compute_sums)
        return replace(
            design, typical=dict(zip(numeric_cols, (totals / (weight or 1)).tolist()))
        )

    def where(self, name: str, levels: Sequence[Value]) -> Sample:
        """Filter the sample to rows where the factor ``name`` is in ``levels``."""
        if isinstance(self.rows, pa.Table):
            condition = pc.is_in(
                self.rows[name], _levels_to_arrow(self.rows[name], levels)
            )
        else:
            condition = sql_text.is_in(quoted(name), levels)
        variables = {**self.variables, name: self.variables[name].with_levels(levels)}
        return replace(self, rows=self.rows.filter(condition), variables=variables)

    def total(
        self, design: Design, outcome: str, compute_sums: Callable[[Batch], Sums]
    ) -> list[np.ndarray]:
        """Sum the results of ``compute_sums`` over complete cases for the design and outcome."""
        return sum_batches(
            self.rows,
            lambda records: compute_sums(Batch(records, design, outcome)),
            BATCH_ENTRIES // design.width,
        )

    @contextmanager
    def for_many_passes(self) -> Iterator[Sample]:
        """Yield the sample with distributed rows cached on the executors for repeated passes."""
        if isinstance(self.rows, DataFrame):
            packed = PackedTable.of(self.rows)
            with cached(packed.blocks):
                yield replace(self, rows=packed)
        else:
            yield self


def count_patterns(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Return the respondent count and weight sums for each distinct combination of ``columns``."""
    sums = [
        expr(f"sum({sql}) AS {name}")
        for name, sql in _measure_expressions(weight, count).items()
    ]
    return _filter_usable_weights(df, weight).groupBy(*columns).agg(*sums)


def _filter_usable_weights(df: DataFrame, weight: str | None) -> DataFrame:
    return df.filter(has_usable_weight(weight)) if weight else df


def _measure_expressions(weight: str | None, count: str | None) -> dict[str, str]:
    count_sql = quoted(count) if count else "1L"
    if not weight:
        return {COUNT: count_sql}
    weight_sql = f"double({quoted(weight)})"
    return {
        COUNT: count_sql,
        WEIGHT: f"{count_sql} * {weight_sql}",
        SQUARED_WEIGHT: f"{count_sql} * {weight_sql} * {weight_sql}",
    }


def tally(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    count: str | None = None,
) -> Sample:
    """Build a sample of ``columns`` that multiple models can share, minimizing scans of ``df``.

    If ``weight`` is set, rows without a finite positive weight are dropped. ``count`` names a
    column holding the number of identical respondents each row represents.
    """
    require_columns(df, [*columns, *filter(None, (weight, count))])
    declared_vars = [Variable.of(df, name) for name in dict.fromkeys(columns)]
    if all(variable.is_factor for variable in declared_vars):
        patterns_df = count_patterns(
            df, [variable.name for variable in declared_vars], weight, count
        )
        return _sample_from_patterns(patterns_df, declared_vars)
    measures = _measure_expressions(weight, count) if weight or count else {}
    sample_df = _filter_usable_weights(df, weight).selectExpr(
        *(quoted(variable.name) for variable in declared_vars),
        *(f"{sql} AS {name}" for name, sql in measures.items()),
    )
    return Sample(
        df.sparkSession, sample_df, resolve_factor_levels(sample_df, declared_vars)
    )


def _sample_from_patterns(
    patterns_df: DataFrame, declared_vars: Sequence[Variable]
) -> Sample:
    """Build a sample from pattern counts, collecting them to the driver if they are small enough.

    The size is bounded from the declared levels where possible, and counted otherwise.
    """

    def max_local_rows(variables: Iterable[Variable]) -> int:
        return BATCH_ENTRIES // (
            1 + sum(len(variable.levels) for variable in variables)
        )

    n_patterns = math.prod(len(variable.levels) + 1 for variable in declared_vars)
    if n_patterns > max_local_rows(declared_vars) or any(
        variable.open for variable in declared_vars
    ):
        patterns_df = checkpointed(patterns_df)
        n_patterns = patterns_df.count()
    variables = resolve_factor_levels(patterns_df, declared_vars)
    limit = max_local_rows(variables.values())
    rows = (
        fetch(patterns_df, limit, "patterns").combine_chunks()
        if n_patterns <= limit
        else patterns_df
    )
    return Sample(patterns_df.sparkSession, rows, variables)


def as_sample(
    data: DataFrame | Sample,
    outcome: str,
    terms: Sequence[Term],
    weight: str | None = None,
) -> Sample:
    """Return ``data`` if it is already a ``Sample``; otherwise build one for this model."""
    if isinstance(data, Sample):
        if weight:
            raise ValueError("a sample gets its weight when it is tallied")
        return data
    columns = [outcome, *get_term_columns(terms)]
    require_columns(data, columns)
    # Levels that occur only in incomplete rows must not become design matrix columns.
    has_open_factor = any(Variable.of(data, name).open for name in columns)
    return tally(
        complete_cases(data, columns) if has_open_factor else data, columns, weight
    )
