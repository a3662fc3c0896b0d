"""Fit the same model to a few predefined groups and test whether the slopes differ between them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.errors import IncomparableGroupsError
from tallyfit.functions import distributions, with_interval, with_p_values, with_test
from tallyfit.functions.sql_text import Value
from tallyfit.models.algebra import invert_gram, safe_divide
from tallyfit.models.design import Design, Term, cross, get_factors
from tallyfit.models.estimates import build_inference_table
from tallyfit.models.fit import Fit
from tallyfit.models.linear import ols
from tallyfit.models.sample import Sample, as_sample
from tallyfit.session import create_local_df
from tallyfit.variables import Variable

_TEST_TYPES = {
    "n": pa.int64(),
    "df1": pa.int32(),
    "df2": pa.int64(),
    "chi2": pa.float64(),
    "f": pa.float64(),
    "estimate": pa.float64(),
    "std_error": pa.float64(),
}


def _terms_without_factor(terms: Sequence[Term], by: str) -> list[Term]:
    return [term for term in terms if by not in get_factors(term)]


def _build_grouped_sample(
    data: DataFrame | Sample, outcome: str, terms: Sequence[Term], by: str
) -> Sample:
    sample = as_sample(data, outcome, [*terms, by])
    if not sample.variables[by].is_factor:
        raise ValueError(f"{by} has to be a factor; declare its levels with as_factor")
    return sample


def split_fits(
    data: DataFrame | Sample, outcome: str, terms: Sequence[Term], by: str
) -> dict[Value, Fit]:
    """Fit a linear model for each level of the factor ``by``, reusing one aggregated sample.

    Terms involving ``by`` are dropped. For high-cardinality or unknown groups, see ``ols_by``.
    """
    sample = _build_grouped_sample(data, outcome, terms, by)
    return {
        level: ols(sample.where(by, [level]), outcome, _terms_without_factor(terms, by))
        for level in sample.variables[by].levels
    }


def stack(fits: Mapping[Value, Fit]) -> dict[Value, Fit]:
    """Apply a joint sandwich covariance to linear fits on disjoint groups (Weesie 1999).

    The groups share no respondents, so the covariance is block diagonal with one block per fit.
    """
    n = sum(fit.n for fit in fits.values())
    return {
        level: fit.with_sandwich(safe_divide(n, n - 1)) for level, fit in fits.items()
    }


def coefficients_by(fits: Mapping[Value, Fit], key_col: str) -> DataFrame:
    """Concatenate the coefficient tables of fits of the same model type, keyed by ``key_col``."""
    first_fit = next(iter(fits.values()))
    terms = [
        term._replace(group=key) for key, fit in fits.items() for term in fit.terms()
    ]
    group_variable = Variable(key_col).with_levels(fits)
    return build_inference_table(
        first_fit.sample.spark, terms, not first_fit.logistic, group=group_variable
    )


def compare_groups(
    data: DataFrame | Sample,
    outcome: str,
    terms: Sequence[Term],
    by: str,
    method: Literal["pooled", "stacked"] = "pooled",
    only: Sequence[Term] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Run a Wald test of the hypothesis that the slopes are equal across groups.

    ``only`` restricts the test to specific terms (``urban``) or coefficients (``urban=2``).

    'pooled' interacts every term with ``by`` in a single model and uses the classical covariance.
    'stacked' fits each group separately and uses the robust covariance. Both estimate the same
    differences, with different standard errors, and both allow the intercepts to differ. Separate
    fits are not comparable if a group is empty or has different base levels: this raises
    ``IncomparableGroupsError`` if ``strict`` is set and yields NULL test statistics otherwise.

    Returns one row with ``n``, ``df1``, ``df2``, ``chi2``, ``p_chi2``, ``f`` and ``p_f``. If only
    one difference is tested, it is also reported as ``estimate`` (later level minus first level)
    with its z-test and confidence interval.
    """
    if method not in ("pooled", "stacked"):
        raise ValueError(f"unknown method {method!r}")
    sample = _build_grouped_sample(data, outcome, terms, by)
    design = sample.design(_terms_without_factor(terms, by))
    tested_mask = (
        _match_design_columns(design, only) if only else ~design.belongs_to([()])
    )
    if method == "pooled":
        fit = ols(sample, outcome, cross(terms, by))
        tested_columns = set(compress(design.columns, tested_mask))
        is_interaction = [
            column[:-1] in tested_columns and column[-1].name == by
            for column in fit.design.columns
        ]
        interaction_mask = fit.estimated & is_interaction
        return _wald_test(
            [fit],
            fit.beta[interaction_mask],
            fit.cov[np.ix_(interaction_mask, interaction_mask)],
        )
    fits = list(stack(split_fits(sample, outcome, terms, by)).values())
    failure_reason = _check_comparable(fits)
    if failure_reason and strict:
        raise IncomparableGroupsError(
            f"cannot compare the groups of {by}: {failure_reason}"
        )
    if failure_reason:
        return _wald_test(fits, np.empty(0), np.empty((0, 0)))
    return _wald_test(fits, *_slope_differences(fits, tested_mask))


def _match_design_columns(design: Design, terms: Sequence[Term]) -> np.ndarray:
    column_mask = np.zeros(design.width, bool)
    for term in terms:
        matches = design.belongs_to([term]) | [name == term for name in design.names()]
        if not matches.any():
            raise ValueError(f"the groups' model has no term {term}")
        column_mask |= matches
    return column_mask


def _check_comparable(fits: Sequence[Fit]) -> str | None:
    if len(fits) < 2 or not all(fit.n for fit in fits):
        return "a group is empty"
    for name in fits[0].moments.seen:
        if len({fit.moments.seen[name][0] for fit in fits}) > 1:
            return f"they differ in the base level of {name}"
    return None


def _slope_differences(
    fits: Sequence[Fit], tested_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each later fit's slope differences from the first fit, and their covariance.

    Only tested slopes that are estimated in every fit are included.
    """
    base_fit, *other_fits = fits
    shared_mask = tested_mask & np.all([fit.estimated for fit in fits], axis=0)
    block_index = np.ix_(shared_mask, shared_mask)
    identity = np.eye(len(other_fits))
    cov = np.kron(np.ones_like(identity), base_fit.cov[block_index])
    for unit_vector, fit in zip(identity, other_fits):
        cov += np.kron(np.diag(unit_vector), fit.cov[block_index])
    return (
        np.concatenate([(fit.beta - base_fit.beta)[shared_mask] for fit in other_fits]),
        cov,
    )


def _wald_test(
    fits: Sequence[Fit], differences: np.ndarray, cov: np.ndarray
) -> DataFrame:
    record = {
        "n": sum(fit.n for fit in fits),
        "df1": len(differences),
        "df2": sum(fit.dof for fit in fits),
    }
    inverse, is_independent = invert_gram(cov, np.ones(len(differences), bool))
    if len(differences) and is_independent.all():
        chi2 = differences @ inverse @ differences
        record.update(chi2=chi2, f=chi2 / len(differences))
    if len(differences) == 1:
        record.update(estimate=differences[0], std_error=math.sqrt(abs(cov[0, 0])))
    result_df = with_p_values(
        create_local_df(fits[0].sample.spark, [record], _TEST_TYPES),
        p_chi2=distributions.chi2_sf("chi2", "df1"),
        p_f=distributions.f_sf("f", "df1", "df2"),
    )
    return with_interval(with_test(result_df))
