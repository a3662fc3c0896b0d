"""A fitted model and its DataFrame summaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from tallyfit.functions.inference import CONFIDENCE
from tallyfit.functions.sql_text import Value, finite, literal, lookup, quoted
from tallyfit.models.algebra import diagonal, logistic_probabilities, safe_divide
from tallyfit.models.design import Design, TermComponent
from tallyfit.models.estimates import Estimate, build_inference_table
from tallyfit.models.sample import Batch, Sample
from tallyfit.models.summation import Sums
from tallyfit.session import create_local_df


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics computed in the first pass of every fit.

    ``gram`` holds the weighted cross-products of the design columns, with the outcome last.
    ``seen`` maps each factor to the indices of its observed levels.
    """

    n: int
    gram: np.ndarray
    seen: Mapping[str, list[int]]
    binary_outcome: bool

    @classmethod
    def of(cls, sample: Sample, design: Design, outcome: str) -> Moments:
        """Compute the moments in a single pass over the sample."""

        def aggregate_batch(batch: Batch) -> Sums:
            z = np.column_stack(
                [batch.matrix(), batch.y - design.typical.get(outcome, 0.0)]
            )
            level_counts = [batch.count_by_level(name) for name in design.factors]
            n_non_binary = np.count_nonzero(batch.y * (1 - batch.y))
            return (
                batch.count.sum(),
                n_non_binary,
                (z.T * batch.weight) @ z,
                *level_counts,
            )

        n, n_non_binary, gram, *level_counts = sample.total(
            design, outcome, aggregate_batch
        )
        observed_levels = dict(
            zip(
                design.factors,
                (np.flatnonzero(counts).tolist() for counts in level_counts),
            )
        )
        return cls(
            int(n), gram, observed_levels, binary_outcome=bool(n_non_binary == 0)
        )

    def candidates(self, design: Design) -> np.ndarray:
        """Return the column mask with each factor's lowest observed level as its reference."""
        return design.above(
            {name: min(indices, default=0) for name, indices in self.seen.items()}
        )

    def column_sizes(self, design: Design) -> np.ndarray:
        """Return each column's scale: 1 for an indicator, otherwise its root mean square."""
        rms = np.sqrt(safe_divide(diagonal(self.gram)[:-1], self.gram[0, 0]))
        return np.where(~design.is_indicator() & (rms > 0), rms, 1.0)


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted linear or logistic model, with its estimation sample.

    ``beta``, its covariance ``cov`` and the inverse information matrix ``bread`` refer to the
    centred design columns. They are zero where a column is not ``estimated``, because it is a
    reference level, unobserved, or collinear with earlier columns.
    """

    sample: Sample
    outcome: str
    design: Design
    moments: Moments
    beta: np.ndarray
    cov: np.ndarray
    bread: np.ndarray
    estimated: np.ndarray
    measures: Mapping[str, float]
    logistic: bool = False

    @property
    def n(self) -> int:
        """The number of respondents used."""
        return self.moments.n

    @property
    def rank(self) -> int:
        """The number of estimated coefficients."""
        return int(self.estimated.sum())

    @property
    def dof(self) -> int:
        """The residual degrees of freedom."""
        return self.n - self.rank

    @property
    def estimates(self) -> np.ndarray:
        """The coefficients on the predictors' original scales, NaN where not estimated."""
        return np.where(self.estimated, self.design.to_own_scales() @ self.beta, np.nan)

    @property
    def covariance(self) -> np.ndarray:
        """The covariance of ``estimates``."""
        transform = self.design.to_own_scales()
        both_estimated = np.outer(self.estimated, self.estimated)
        return np.where(both_estimated, transform @ self.cov @ transform.T, np.nan)

    @property
    def std_errors(self) -> np.ndarray:
        """The standard errors of ``estimates``."""
        return np.sqrt(np.maximum(diagonal(self.covariance), 0))

    def terms(self) -> list[Estimate]:
        """Return the coefficient estimate for each design column."""
        rows = zip(
            self.design.names(), self.design.labels(), self.estimates, self.std_errors
        )
        return [Estimate(*row, self.n, self.dof) for row in rows]

    def coefficients(
        self, exponentiate: bool = False, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return one row per term with its estimate, standard error, test and confidence interval.

        Inference uses the t distribution for linear models and the normal for logistic ones.
        ``exponentiate`` converts log-odds to odds ratios; the test stays on the log-odds scale.
        """
        inference_df = build_inference_table(
            self.sample.spark, self.terms(), not self.logistic, confidence
        )
        if not exponentiate:
            return inference_df
        odds_ratios = {
            name: exp(name) for name in ("estimate", "conf_low", "conf_high")
        }
        return inference_df.withColumns(
            {**odds_ratios, "std_error": expr("exp(estimate) * std_error")}
        )

    def stats(self) -> DataFrame:
        """Return a single row with ``n``, ``model_rank`` and the goodness-of-fit measures."""
        record = {"n": self.n, "model_rank": self.rank, **self.measures}
        column_types = dict.fromkeys(record, pa.float64()) | {
            "n": pa.int64(),
            "model_rank": pa.int32(),
        }
        return create_local_df(self.sample.spark, [record], column_types)

    def with_sandwich(self, correction: float) -> Fit:
        """Return a copy with White's (1980) sandwich covariance, computed in one pass.

        The covariance is multiplied by the small-sample ``correction``.
        """
        beta, logistic = self.beta, self.logistic

        def aggregate_batch(batch: Batch) -> Sums:
            x = batch.matrix()
            residual = batch.y - (
                logistic_probabilities(x @ beta)[0] if logistic else x @ beta
            )
            return [(x.T * (batch.squared_weight * residual**2)) @ x]

        if self.measures.get("rss") == 0:
            meat = np.zeros_like(self.bread)
        else:
            (meat,) = self.sample.total(self.design, self.outcome, aggregate_batch)
        return replace(self, cov=correction * self.bread @ meat @ self.bread)

    def predict(self, overrides: Mapping[str, Value] | None = None) -> Column:
        """Return a column expression for the expected outcome on any DataFrame with the predictors.

        ``overrides`` fixes predictors at a constant level or number for all rows. The result is
        NULL where a predictor is missing or has a level that was not observed during fitting.
        """
        design = self.design
        observed_levels = self.moments.seen
        input_exprs = {
            name: quoted(name) if name in observed_levels else finite(name)
            for name in design.variables
        }
        input_exprs |= {
            name: literal(value) for name, value in (overrides or {}).items()
        }
        remaining_coefs = dict(zip(design.columns, self.beta.tolist()))
        term_exprs = []
        # One lookup per factor covers its main effect and its unseen levels, which keeps the
        # generated code short enough for the JVM to compile.
        for name, level_indices in observed_levels.items():
            components = [TermComponent(name, index) for index in level_indices]
            effects = {
                design.level(component): remaining_coefs.pop((component,), 0.0)
                for component in components
            }
            term_exprs.append(lookup(input_exprs[name], effects, "DOUBLE"))
        for column, sql in zip(design.columns, design.columns_sql(input_exprs)):
            if column in remaining_coefs:
                term_exprs.append(f"{literal(remaining_coefs[column])} * {sql}")
        linear_predictor = " + ".join(term_exprs) if self.rank else "double(NULL)"
        return expr(
            f"1 / (1 + exp(-({linear_predictor})))"
            if self.logistic
            else linear_predictor
        )
