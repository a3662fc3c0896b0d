"""Logistic regression by unpenalised maximum likelihood."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.errors import ConvergenceError
from tallyfit.models.algebra import NOISE_TOLERANCE, invert_gram, logistic_probabilities
from tallyfit.models.design import Term
from tallyfit.models.fit import Fit
from tallyfit.models.linear import fit_linear
from tallyfit.models.sample import Batch, Sample, as_sample
from tallyfit.models.summation import Sums
from tallyfit.operators import annotate
from tallyfit.variables import Variable

MAX_ITERATIONS = 50
# Newton's method has converged once no coefficient update changes the log-odds by more than this.
TOLERANCE = 1e-9
# Under separation, every Newton step changes some rows' log-odds by about 1.
_SEPARATION_THRESHOLD = 0.5
_FIT_MEASURES = ("log_likelihood", "null_log_likelihood", "mcfadden", "nagelkerke")


def logit(
    data: DataFrame | Sample,
    outcome: str,
    terms: Sequence[Term],
    weight: str | None = None,
    robust: bool = False,
    strict: bool = True,
) -> Fit:
    """Fit a logistic regression of the 0/1 ``outcome``, selecting rows and terms as in ``ols``.

    ``robust`` gives sandwich standard errors, which should be used with sampling weights. If the
    outcome is constant or separated, the likelihood has no finite maximum. This raises
    ``ConvergenceError`` if ``strict``, and otherwise returns a fit with no estimated coefficients.
    """
    if isinstance(data, DataFrame):
        data = _as_binary_factor(data, outcome)
    fit = fit_logistic(as_sample(data, outcome, terms, weight), outcome, terms, robust)
    if strict and not fit.rank:
        raise ConvergenceError(
            f"the likelihood has no finite maximum: {outcome} is constant or perfectly predicted"
        )
    return fit


def _as_binary_factor(df: DataFrame, outcome: str) -> DataFrame:
    """Annotate a plain 0/1 column as a factor, so rows can be aggregated into pattern counts."""
    variable = Variable.of(df, outcome)
    return df if variable.is_factor else annotate(df, [variable.with_levels((0, 1))])


def fit_logistic(
    sample: Sample, outcome: str, terms: Sequence[Term], robust: bool
) -> Fit:
    """Fit a logistic model on a sample. The fit has rank 0 if there is no finite maximum."""
    with sample.for_many_passes() as cached_sample:
        linear_fit = fit_linear(cached_sample, outcome, terms)
        if not linear_fit.moments.binary_outcome:
            raise ValueError(f"{outcome} has values other than 0 and 1")
        fit = _maximise_likelihood(linear_fit) if linear_fit.n else None
        if fit and robust:
            fit = fit.with_sandwich(fit.n / (fit.n - 1))
    return replace(fit or _make_failed_fit(linear_fit), sample=sample)


def _make_failed_fit(linear_fit: Fit) -> Fit:
    fields = ("beta", "cov", "bread", "estimated")
    zeros = {name: np.zeros_like(getattr(linear_fit, name)) for name in fields}
    return replace(
        linear_fit,
        logistic=True,
        measures=dict.fromkeys(_FIT_MEASURES, math.nan),
        **zeros,
    )


def _evaluate_likelihood(linear_fit: Fit, beta: np.ndarray, step: np.ndarray) -> Sums:
    """Compute the log-likelihood, its gradient and the information matrix at ``beta`` in one pass.

    The last element counts the rows whose margin was improved and worsened by the ``step`` that
    led to ``beta``.
    """

    def aggregate_batch(batch: Batch) -> Sums:
        x = batch.matrix()
        sign = 2 * batch.y - 1
        margin = sign * (x @ beta)
        margin_change = sign * (x @ step)
        p_correct, p_incorrect = logistic_probabilities(margin)
        return (
            -batch.weight @ np.logaddexp(0, -margin),
            (batch.weight * sign * p_incorrect) @ x,
            (x.T * (batch.weight * p_correct * p_incorrect)) @ x,
            [
                np.count_nonzero(margin_change > _SEPARATION_THRESHOLD),
                np.count_nonzero(margin_change < -NOISE_TOLERANCE),
            ],
        )

    return linear_fit.sample.total(
        linear_fit.design, linear_fit.outcome, aggregate_batch
    )


def _maximise_likelihood(linear_fit: Fit) -> Fit | None:
    """Maximise the likelihood with damped Newton steps. Return None if the coefficients diverge.

    A step that improves some rows' margins and worsens none indicates separation, since it could be
    repeated indefinitely. Steps that never shrink or a rank-deficient information matrix also
    indicate separation.
    """
    scales = linear_fit.moments.column_sizes(linear_fit.design)
    best_beta = np.zeros_like(linear_fit.beta)
    best_loglik = -linear_fit.moments.gram[0, 0] * math.log(2)
    # The first Newton step from zero equals the rescaled linear probability model.
    beta = 4 * linear_fit.beta
    beta[0] -= 2
    for _ in range(MAX_ITERATIONS):
        loglik, score, information, (n_improved, n_worsened) = _evaluate_likelihood(
            linear_fit, beta, beta - best_beta
        )
        if n_improved and not n_worsened:
            return None
        if not loglik >= best_loglik * (1 + TOLERANCE):
            beta = (best_beta + beta) / 2
            continue
        inverse, estimated = invert_gram(information, linear_fit.estimated)
        if estimated.sum() < linear_fit.rank:
            return None
        step = inverse @ score
        step_size = np.abs(step * scales).max()
        if step_size < TOLERANCE:
            converged_fit = replace(
                linear_fit, logistic=True, beta=beta + step, cov=inverse, bread=inverse
            )
            return replace(
                converged_fit, measures=_pseudo_r_squared(linear_fit, float(loglik))
            )
        # Cap the step: a large one could saturate probabilities at 0 or 1, which is unrecoverable.
        max_step_size = 2 + np.abs(beta * scales).max() / 2
        best_beta = beta
        best_loglik = loglik
        beta = beta + step * min(1, max_step_size / step_size)
    return None


def _pseudo_r_squared(linear_fit: Fit, log_likelihood: float) -> dict[str, float]:
    """Compute McFadden's (1974) and Nagelkerke's (1991) measures, with weights scaled to mean 1."""
    gram = linear_fit.moments.gram
    base_rate = gram[0, -1] / gram[0, 0] + linear_fit.design.typical.get(
        linear_fit.outcome, 0.0
    )
    mean_loglik = log_likelihood / gram[0, 0]
    mean_null_loglik = base_rate * math.log(base_rate) + (1 - base_rate) * math.log1p(
        -base_rate
    )
    nagelkerke = math.expm1(2 * (mean_null_loglik - mean_loglik)) / math.expm1(
        2 * mean_null_loglik
    )
    return dict(
        zip(
            _FIT_MEASURES,
            (
                linear_fit.n * mean_loglik,
                linear_fit.n * mean_null_loglik,
                1 - mean_loglik / mean_null_loglik,
                nagelkerke,
            ),
        )
    )


def without_perfect_levels(
    sample: Sample, outcome: str, factors: Sequence[str]
) -> Sample:
    """Drop the factor levels that perfectly predict the outcome, along with their rows.

    Such a level has no finite log-odds. Dropping its rows can turn another level into a perfect
    predictor, so this repeats until none remain.
    """

    def aggregate_batch(batch: Batch) -> Sums:
        return [
            [batch.count_by_level(name, batch.y == y) for y in (0, 1)]
            for name in factors
        ]

    filtered = sample
    for name, counts in zip(
        factors, sample.total(sample.design(factors), outcome, aggregate_batch)
    ):
        is_perfect = np.count_nonzero(counts, axis=0) == 1
        if is_perfect.any():
            filtered = filtered.where(
                name, list(compress(sample.variables[name].levels, ~is_perfect))
            )
    return (
        sample
        if filtered is sample
        else without_perfect_levels(filtered, outcome, factors)
    )
