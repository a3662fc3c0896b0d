"""Fit one model per group of a DataFrame, regardless of group count or skew.

Spark aggregates each group into sufficient statistics of bounded size, and the models are solved
from these on the executors. Each fit is one row, with a ``coefficients`` map from each term to its
``estimate`` and ``std_error``. Reference levels and collinearity are determined per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.functions.sql_text import quoted
from tallyfit.models.algebra import (
    solve_least_squares,
    safe_divide,
    total_sum_of_squares,
)
from tallyfit.models.cross_products import LOWEST, SUMS, GramLayout, group_sums
from tallyfit.models.design import Design, Term, get_term_columns
from tallyfit.models.linear import fit_linear
from tallyfit.models.logistic import fit_logistic
from tallyfit.models.sample import COUNT, Sample, count_patterns
from tallyfit.operators import complete_cases
from tallyfit.variables import Variable, resolve_factor_levels

_COEFFICIENTS_SCHEMA = (
    "coefficients map<string, struct<estimate double, std_error double>>"
)


def _build_coefficient_maps(terms: list[str], **fields: np.ndarray) -> pa.Array:
    """Build a term-to-struct map for each fit (one row of each field). NaN becomes NULL."""
    field_arrays = [
        pa.array(values.ravel(), from_pandas=True) for values in fields.values()
    ]
    n_fits = len(field_arrays[0]) // len(terms)
    n_terms = len(terms)
    return pa.MapArray.from_arrays(
        np.arange(n_fits + 1) * n_terms,
        pa.array(terms * n_fits, pa.string()),
        pa.StructArray.from_arrays(field_arrays, list(fields)),
    )


def by_term(fits_df: DataFrame) -> DataFrame:
    """Explode grouped fits to one row per group and ``term``, with estimate and standard error."""
    exploded_df = fits_df.selectExpr(
        "* EXCEPT (coefficients)", "explode(coefficients) AS (term, _value)"
    )
    return exploded_df.selectExpr("* EXCEPT (_value)", "_value.*")


def solve_groups(layout: GramLayout, terms: Sequence[Term]) -> Column:
    """Return a column that fits each group of a ``group_sums`` table on all or some of its terms.

    The column is a struct of ``model_rank``, ``r_squared`` and ``coefficients`` with classical
    standard errors.
    """
    column_mask = layout.design.belongs_to([(), *terms])
    names = list(compress(layout.design.names(), column_mask))
    transform = layout.design.to_own_scales()

    @arrow_udf(f"model_rank int, r_squared double, {_COEFFICIENTS_SCHEMA}")
    def solve(n: pa.Array, min_levels: pa.Array, sums: pa.Array) -> pa.Array:
        grams = layout.grams(sums)
        beta, inverse, estimated, rss = solve_least_squares(
            grams, column_mask & layout.candidates(min_levels)
        )
        beta[:, 0] += layout.outcome_origin
        rank = estimated.sum(1, dtype=np.int32)
        variances = ((transform @ inverse) * transform).sum(-1)
        variances *= safe_divide(rss, n.to_numpy() - rank)[:, None]
        estimates = np.where(estimated, beta @ transform.T, np.nan)
        std_errors = np.where(estimated, np.sqrt(np.abs(variances)), np.nan)
        fields = {
            "model_rank": pa.array(rank),
            "r_squared": pa.array(
                1 - safe_divide(rss, total_sum_of_squares(grams)), from_pandas=True
            ),
            "coefficients": _build_coefficient_maps(
                names,
                estimate=estimates[:, column_mask],
                std_error=std_errors[:, column_mask],
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return solve("n", LOWEST, SUMS)


def ols_by(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    weight: str | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a linear model for each group with at least ``min_rows`` complete rows.

    Each output row has the grouping keys, ``n``, ``model_rank``, ``r_squared`` and
    ``coefficients``.
    """
    sums_df, layout = group_sums(df, outcome, terms, by, weight)
    fits_df = sums_df.filter(f"n >= {min_rows}").withColumn(
        "_fit", solve_groups(layout, terms)
    )
    return fits_df.selectExpr(*map(quoted, by), "n", "_fit.*")


def logit_by(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    weight: str | None = None,
    robust: bool = False,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a logistic model on factors for each group with at least ``min_rows`` complete rows.

    Each output row has the grouping keys, ``n``, ``converged`` and ``coefficients``. A group whose
    likelihood has no finite maximum is flagged and gets NULL estimates without failing the job. All
    Newton iterations run in one task on the group's response pattern counts, so the input is
    scanned once.
    """

    def solve(sample: Sample) -> list:
        fit = fit_logistic(sample, outcome, terms, robust)
        fields = {"estimate": fit.estimates, "std_error": fit.std_errors}
        return [
            [fit.n],
            [fit.rank > 0],
            _build_coefficient_maps(fit.design.names(), **fields),
        ]

    result_ddl = f"n long, converged boolean, {_COEFFICIENTS_SCHEMA}"
    return _fit_groups_from_counts(
        df, outcome, terms, by, weight, min_rows, solve, result_ddl
    )


def robust_ols_by(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    weight: str | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a linear model of a coded outcome on factors for each group, with robust standard errors.

    Each output row has the grouping keys, ``n``, ``model_rank`` and ``coefficients``, which hold
    the classical ``std_error`` and the ``robust_std_error`` (HC1) to use with sampling weights.
    """

    def solve(sample: Sample) -> list:
        fit = fit_linear(sample, outcome, terms)
        coefficients = _build_coefficient_maps(
            fit.design.names(),
            estimate=fit.estimates,
            std_error=fit.std_errors,
            robust_std_error=fit.with_sandwich(safe_divide(fit.n, fit.dof)).std_errors,
        )
        return [[fit.n], [fit.rank], coefficients]

    fields_ddl = "estimate double, std_error double, robust_std_error double"
    result_ddl = (
        f"n long, model_rank int, coefficients map<string, struct<{fields_ddl}>>"
    )
    return _fit_groups_from_counts(
        df, outcome, terms, by, weight, min_rows, solve, result_ddl
    )


def _fit_groups_from_counts(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    weight: str | None,
    min_rows: int,
    solve: Callable[[Sample], list],
    result_ddl: str,
) -> DataFrame:
    """Count each group's distinct response patterns and fit on those counts on the executors."""
    variables = resolve_factor_levels(
        df, (Variable.of(df, name) for name in get_term_columns(terms))
    )
    if len(Design.of(variables, terms, df.sparkSession).factors) < len(variables):
        raise ValueError(
            "this fit per group takes factors only; band the numbers first"
        )
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(patterns: pa.Table) -> pa.Table:
        keys = [patterns[name][:1] for name in by]
        return pa.table(
            [*keys, *solve(Sample(None, patterns, variables))], schema=arrow_schema
        )

    complete_df = complete_cases(df, [outcome, *variables])
    patterns_df = count_patterns(
        complete_df, list(dict.fromkeys([*by, outcome, *variables])), weight
    )
    with_size_df = patterns_df.withColumn(
        "_size", F.sum(COUNT).over(Window.partitionBy(*by))
    )
    return (
        with_size_df.filter(f"_size >= {min_rows}")
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )
