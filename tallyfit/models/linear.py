"""Least squares with classical or robust standard errors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.models.algebra import (
    solve_least_squares,
    safe_divide,
    total_sum_of_squares,
)
from tallyfit.models.design import Term
from tallyfit.models.fit import Fit, Moments
from tallyfit.models.sample import Sample, as_sample


def ols(
    data: DataFrame | Sample,
    outcome: str,
    terms: Sequence[Term],
    weight: str | None = None,
    robust: bool = False,
) -> Fit:
    """Regress ``outcome`` on an intercept and the terms, using complete cases only.

    A factor's lowest observed level is its reference, and columns that are collinear with earlier
    ones are dropped. ``robust`` gives heteroskedasticity-consistent standard errors (HC1), which
    should be used with sampling weights. They need an extra pass if the rows cannot be aggregated
    into pattern counts.
    """
    fit = fit_linear(as_sample(data, outcome, terms, weight), outcome, terms)
    return fit.with_sandwich(safe_divide(fit.n, fit.dof)) if robust else fit


def fit_linear(sample: Sample, outcome: str, terms: Sequence[Term]) -> Fit:
    """Fit least squares with the classical covariance in one pass, plus any needed for centring."""
    design = sample.centred_design(outcome, terms)
    moments = Moments.of(sample, design, outcome)
    beta, inverse, estimated, rss = solve_least_squares(
        moments.gram, moments.candidates(design)
    )
    beta[0] += design.typical.get(outcome, 0.0)
    n, dof = moments.n, moments.n - estimated.sum()
    rss, tss = (
        (float(rss), float(total_sum_of_squares(moments.gram)))
        if n
        else (np.nan, np.nan)
    )
    measures = {
        "rss": rss,
        "tss": tss,
        "r_squared": float(1 - safe_divide(rss, tss)),
        "adj_r_squared": float(1 - safe_divide(rss, tss) * safe_divide(n - 1, dof)),
    }
    cov = inverse * safe_divide(rss, dof)
    return Fit(
        sample, outcome, design, moments, beta, cov, inverse, estimated, measures
    )
