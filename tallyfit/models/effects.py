"""Average marginal effects with delta-method standard errors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.functions.inference import CONFIDENCE
from tallyfit.models.algebra import invert_gram, logistic_probabilities
from tallyfit.models.design import TermComponent
from tallyfit.models.estimates import Estimate, build_inference_table
from tallyfit.models.fit import Fit
from tallyfit.models.sample import Batch
from tallyfit.models.summation import Sums

_ESTIMABLE_TOLERANCE = 1e-7
# Central-difference step in each direction, as a fraction of the numeric predictor's scale.
_FINITE_DIFFERENCE_STEP = 1e-4


class _Contrast(NamedTuple):
    """A predictor change from ``low`` to ``high``: level indices, or offsets if it is numeric."""

    part: TermComponent
    low: float
    high: float
    length: float = 1.0

    def setting(self, endpoint: float, batch: Batch) -> dict[str, np.ndarray | float]:
        name, level_index = self.part
        return {
            name: batch.values[name] + endpoint if level_index is None else endpoint
        }


def marginal_effects(
    fit: Fit,
    predictors: Sequence[str] | None = None,
    by: str | None = None,
    at: str | None = None,
    use_t: bool = False,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the average marginal effect of each predictor.

    This is the mean change in the prediction per unit of a numeric predictor, or from a factor's
    reference level to each other level. Interactions with the predictor change along with it, and
    all other predictors keep their observed values.

    ``by`` averages within each level of a factor in the model; ``at`` averages over all rows with
    that factor fixed at each of its levels. The two agree for a linear model but not for a logistic
    one. Non-estimable effects are NULL. Inference uses the normal distribution unless ``use_t``.
    """
    effects = average_effects(fit, predictors, by, at)
    moderator = fit.design.variables.get(by or at)
    return build_inference_table(
        fit.sample.spark, effects, use_t, confidence, moderator
    )


def average_effects(
    fit: Fit,
    predictors: Sequence[str] | None = None,
    by: str | None = None,
    at: str | None = None,
) -> list[Estimate]:
    """Compute the estimates for ``marginal_effects`` in a single pass over the fit's sample."""
    design, moderator = fit.design, by or at
    predictors = list(design.variables) if predictors is None else predictors
    if by and at:
        raise ValueError("average either by observed groups or at fixed levels")
    if unknown := set(predictors) - set(design.variables):
        raise ValueError(f"not in the model: {', '.join(sorted(unknown))}")
    if moderator and moderator not in design.factors:
        raise ValueError(f"{moderator} is not a factor of the model")
    groups = design.variables[moderator].levels if moderator else [None]
    contrasts = _build_contrasts(fit, predictors)
    is_estimable = _make_estimability_check(fit)
    effects = []
    for group, n, weight, effect_sums in zip(
        groups, *_sum_contrast_effects(fit, contrasts, len(groups), by, at)
    ):
        for contrast, effect_sum in zip(contrasts, effect_sums):
            estimate = std_error = math.nan
            if n and is_estimable(gradient := effect_sum[1:] / weight):
                estimate = effect_sum[0] / weight
                std_error = math.sqrt(abs(gradient @ fit.cov @ gradient))
            name_and_label = design.name(contrast.part), design.label(contrast.part)
            effects.append(
                Estimate(*name_and_label, estimate, std_error, int(n), fit.dof, group)
            )
    return effects


def _build_contrasts(fit: Fit, predictors: Sequence[str]) -> list[_Contrast]:
    scales = dict(zip(fit.design.columns, fit.moments.column_sizes(fit.design)))
    contrasts = []
    for name in predictors:
        variable = fit.design.variables[name]
        if variable.is_factor:
            reference = min(fit.moments.seen[name], default=0) if variable.open else 0
            other_indices = range(reference + 1, len(variable.levels))
            contrasts += [
                _Contrast(TermComponent(name, index), reference, index)
                for index in other_indices
            ]
        else:
            step = _FINITE_DIFFERENCE_STEP * scales.get((TermComponent(name),), 1.0)
            contrasts.append(_Contrast(TermComponent(name), -step, step, 2 * step))
    return contrasts


def _sum_contrast_effects(
    fit: Fit,
    contrasts: Sequence[_Contrast],
    n_groups: int,
    by: str | None,
    at: str | None,
) -> Sums:
    """Sum the row count, the weight, and each contrast's effect and gradient per group."""
    beta, logistic = fit.beta, fit.logistic

    def sum_prediction_and_gradient(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        if not logistic:
            return np.append(weight @ x @ beta, weight @ x)
        p_one, p_zero = logistic_probabilities(x @ beta)
        return np.append(weight @ p_one, (weight * p_one * p_zero) @ x)

    def aggregate_batch(batch: Batch) -> Sums:
        counts, weights = np.zeros((2, n_groups))
        effect_sums = np.zeros((n_groups, len(contrasts), 1 + len(beta)))
        for group in range(n_groups):
            in_group = batch.values[by] == group if by else 1
            weight, overrides = batch.weight * in_group, {at: group} if at else {}
            counts[group], weights[group] = (batch.count * in_group).sum(), weight.sum()
            for i, contrast in enumerate(contrasts):
                low, high = (
                    sum_prediction_and_gradient(
                        batch.matrix(overrides | contrast.setting(endpoint, batch)),
                        weight,
                    )
                    for endpoint in (contrast.low, contrast.high)
                )
                effect_sums[group, i] = (high - low) / contrast.length
        return counts, weights, effect_sums

    return fit.sample.total(fit.design, fit.outcome, aggregate_batch)


def _make_estimability_check(fit: Fit) -> Callable[[np.ndarray], bool]:
    """Return a predicate that checks whether a linear combination of coefficients is estimable.

    A combination is estimable if its value does not depend on which collinear columns were dropped.
    """
    gram = fit.moments.gram[:-1, :-1]
    null_space = np.eye(len(gram)) - invert_gram(gram, fit.estimated)[0] @ gram
    scales = fit.moments.column_sizes(fit.design)

    def is_estimable(gradient: np.ndarray) -> bool:
        gradient_norm = np.abs(gradient / scales).max()
        return (
            np.abs(gradient @ null_space / scales).max()
            <= _ESTIMABLE_TOLERANCE * gradient_norm
        )

    return is_estimable
