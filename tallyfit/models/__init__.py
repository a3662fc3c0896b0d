"""Linear and logistic regression, marginal effects, group comparisons and result tables."""

from tallyfit.models.compare import coefficients_by, compare_groups, split_fits, stack
from tallyfit.models.cross_products import group_sums
from tallyfit.models.design import Term, cross, design_columns
from tallyfit.models.effects import average_effects, marginal_effects
from tallyfit.models.estimates import INFERENCE_COLUMNS, Estimate
from tallyfit.models.fit import Fit
from tallyfit.models.group_effects import compare_slopes, ols_with_group_effects
from tallyfit.models.grouped import (
    by_term,
    logit_by,
    ols_by,
    robust_ols_by,
    solve_groups,
)
from tallyfit.models.linear import ols
from tallyfit.models.logistic import logit, without_perfect_levels
from tallyfit.models.sample import Sample, tally

__all__ = [
    "INFERENCE_COLUMNS",
    "Estimate",
    "Fit",
    "Sample",
    "Term",
    "average_effects",
    "by_term",
    "coefficients_by",
    "compare_groups",
    "compare_slopes",
    "cross",
    "design_columns",
    "group_sums",
    "logit",
    "logit_by",
    "marginal_effects",
    "ols",
    "ols_by",
    "ols_with_group_effects",
    "robust_ols_by",
    "solve_groups",
    "split_fits",
    "stack",
    "tally",
    "without_perfect_levels",
]
