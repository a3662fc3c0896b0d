"""Row-level reference implementations of the statistics, in pandas and NumPy.

These share no code or optimizations with the library: models are solved on the full design
matrix, gradients are numerical, and tail probabilities are integrated from the densities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.helpers import INF, NAN

FACTOR_COLS = ["treatment", "child", "geschlecht", "alter_gr", "bildung", "urban"]
FACTOR_LEVELS = dict(zip(FACTOR_COLS, map(range, (2, 2, 2, 4, 3, 3))))


class NoSolutionError(Exception):
    """Raised when no solution exists for the data; the library is expected to raise as well."""


@cache
def _build_quadrature_rule() -> tuple[np.ndarray, np.ndarray]:
    """Return double exponential quadrature nodes and weights for integrating from 0 to infinity."""
    u, step_size = np.linspace(-4.5, 4.5, 3_001, retstep=True)
    nodes = np.exp(np.pi / 2 * np.sinh(u))
    return nodes, nodes * np.pi / 2 * np.cosh(u) * step_size


def _integrate_upper_tail(log_density, lower_bound: float) -> float:
    nodes, weights = _build_quadrature_rule()
    return float((np.exp(log_density(lower_bound + nodes)) * weights).sum())


def f_p_value(f: float, d1: float, d2: float) -> float:
    if not (f >= 0 and d1 > 0 and d2 > 0):
        return NAN
    a, b = d1 / 2, d2 / 2
    log_constant = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return _integrate_upper_tail(
        lambda x: log_constant + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b), f
    )


def chi2_p_value(chi2: float, dof: int) -> float:
    a = dof / 2
    return (
        _integrate_upper_tail(
            lambda x: (a - 1) * np.log(x) - x - math.lgamma(a), chi2 / 2
        )
        if a
        else NAN
    )


@cache
def t_critical(dof: int) -> float:
    if dof < 1:
        return NAN
    low, high = 1.9, 13.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if f_p_value(mid**2, 1, dof) > 0.05 else (low, mid)
    return low


def safe_divide(a: float, b: float) -> float:
    return a / b if b > 0 else NAN


def compute_inference_stats(
    estimate: float, std_error: float, dof: int | None = None
) -> dict:
    """Return the test statistic, p-value, 95% confidence interval and significance stars.

    Uses the t distribution if ``dof`` is given, otherwise the normal distribution.
    """
    statistic = safe_divide(estimate, std_error)
    p = (
        math.erfc(abs(statistic) / math.sqrt(2))
        if dof is None
        else f_p_value(statistic**2, 1, dof)
    )
    margin = std_error * (
        NormalDist().inv_cdf(0.975) if dof is None else t_critical(dof)
    )
    return {
        "estimate": estimate,
        "std_error": std_error,
        "statistic": statistic,
        "p_value": p,
        "conf_low": estimate - margin,
        "conf_high": estimate + margin,
        "stars": (
            None
            if math.isnan(p)
            else "*" * sum(p < alpha for alpha in (0.05, 0.01, 0.001))
        ),
    }


def recode(
    raw: pd.DataFrame, survey_round: int, keep_codes: bool = False
) -> pd.DataFrame:
    """Add the study's recoded outcomes and factors as floats, with NaN for missing values."""
    if survey_round == 3:
        split_ballot = raw.icsbfm
        child = raw.chldhm
        age = raw.age
        education = raw.edulvla
        education_mapping = {1: 0, 2: 0, 3: 1, 4: 2, 5: 2}
    else:
        split_ballot = raw.admge
        child = raw.bthcld
        age = raw.agea
        education = raw.eisced
        education_mapping = {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 2, 8: 2}
    age_years = np.trunc(age.astype(float).where(np.isfinite(age.astype(float))))
    age_bins = pd.cut(
        age_years, [-INF, 29, 44, 59, 99 if keep_codes else INF], labels=False
    )

    def map_codes(source: pd.Series, mapping: dict) -> pd.Series:
        levels = source.map(mapping).astype(float)
        return levels.fillna(source.astype(float)) if keep_codes else levels

    return raw.assign(
        y=map_codes(raw.aftjbyc, {1: 4, 2: 3, 3: 2, 4: 1, 5: 0}),
        disapproves=raw.aftjbyc.map({1: 1, 2: 1, 3: 0, 4: 0, 5: 0}).astype(float),
        treatment=map_codes(split_ballot, {2: 0, 1: 1}),
        child=map_codes(child, {2: 0, 1: 1}),
        geschlecht=map_codes(raw.gndr, {1: 0, 2: 1}),
        alter_gr=age_bins.fillna(age_years) if keep_codes else age_bins.astype(float),
        bildung=map_codes(education, education_mapping),
        urban=map_codes(raw.domicil, {1: 0, 2: 1, 3: 1, 4: 2, 5: 2}),
    )


@dataclass
class ReferenceModel:
    """A model fitted on row-level data. ``beta`` and ``cov`` cover only the ``kept`` columns."""

    rows: pd.DataFrame
    columns: dict[str, list[tuple]]
    kept: list[str]
    logistic: bool
    y: np.ndarray
    w: np.ndarray
    beta: np.ndarray = None
    cov: np.ndarray = None
    bread: np.ndarray = None

    @property
    def n(self) -> int:
        return len(self.rows)

    @property
    def dof(self) -> int:
        return self.n - len(self.kept)

    def matrix(
        self, rows: pd.DataFrame, col_names: list[str] | None = None
    ) -> np.ndarray:
        col_names = self.kept if col_names is None else col_names
        x = np.ones((len(rows), len(col_names)))
        for j, name in enumerate(col_names):
            for variable, level in self.columns[name]:
                values = rows[variable].to_numpy()
                x[:, j] *= values if level is None else values == level
        return x

    def mean(self, x: np.ndarray, beta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-x @ beta)) if self.logistic else x @ beta

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.mean(self.matrix(rows), self.beta)

    def residuals(self) -> np.ndarray:
        residuals = self.y - self.predict(self.rows)
        return np.where(np.abs(residuals) < 1e-11, 0, residuals)

    def sandwich(self, correction: float) -> np.ndarray:
        scores = self.matrix(self.rows) * (self.w * self.residuals())[:, None]
        return correction * self.bread @ scores.T @ scores @ self.bread

    def table(self, cov: np.ndarray | None = None) -> list[dict]:
        std_errors = np.sqrt(np.diag(self.cov if cov is None else cov))
        estimates = dict(zip(self.kept, zip(self.beta, std_errors)))
        dof = None if self.logistic else self.dof
        return [
            {
                "term": name,
                "n": self.n,
                **compute_inference_stats(*estimates.get(name, (NAN, NAN)), dof),
            }
            for name in self.columns
        ]

    def term(self, name: str) -> dict:
        return next(record for record in self.table() if record["term"] == name)

    def measures(self) -> dict:
        n, y = self.n, self.y
        if self.logistic:
            probabilities = self.predict(self.rows), y.mean()
            ll_model, ll_null = (
                np.log(np.where(y == 1, p, 1 - p)).sum() for p in probabilities
            )
            return {
                "n": n,
                "log_likelihood": ll_model,
                "null_log_likelihood": ll_null,
                "mcfadden": 1 - ll_model / ll_null,
                "nagelkerke": (1 - np.exp(2 * (ll_null - ll_model) / n))
                / (1 - np.exp(2 * ll_null / n)),
            }
        rss = self.w @ self.residuals() ** 2 if n else NAN
        tss = self.w @ (y - np.average(y, weights=self.w)) ** 2 if n else NAN
        return {
            "n": n,
            "model_rank": len(self.kept),
            "rss": rss,
            "tss": tss,
            "r_squared": 1 - safe_divide(rss, tss),
            "adj_r_squared": 1 - safe_divide(rss, tss) * safe_divide(n - 1, self.dof),
        }

    def effect(
        self, rows: pd.DataFrame, high: dict, low: dict, step: float = 1.0
    ) -> dict:
        """Return the average marginal effect from ``low`` to ``high``, using the delta method."""
        counterfactuals = rows.assign(**high), rows.assign(**low)
        if not len(rows) or not self._determines_change(*counterfactuals):
            return {"n": len(rows), **compute_inference_stats(NAN, NAN)}
        x1, x0 = map(self.matrix, counterfactuals)

        def average_effect(beta: np.ndarray) -> complex:
            return (self.mean(x1, beta) - self.mean(x0, beta)).mean() / step

        complex_steps = 1e-20j * np.eye(len(self.beta))
        gradient = np.array(
            [average_effect(self.beta + h).imag / 1e-20 for h in complex_steps]
        )
        std_error = math.sqrt(gradient @ self.cov @ gradient)
        return {
            "n": len(rows),
            **compute_inference_stats(average_effect(self.beta), std_error),
        }

    def _determines_change(self, high: pd.DataFrame, low: pd.DataFrame) -> bool:
        """Return whether the effect is estimable.

        A linear model needs only the contrast to be estimable; a logistic model needs both
        counterfactuals.
        """
        x_observed, x1, x0 = (
            self.matrix(r, list(self.columns)) for r in (self.rows, high, low)
        )
        required_rows = [x1, x0] if self.logistic else [(x1 - x0).mean(0)]
        return _matrix_rank(np.vstack([x_observed, *required_rows])) == len(self.kept)


def _matrix_rank(x: np.ndarray) -> int:
    norms = np.linalg.norm(x, axis=0)
    return (
        int(np.linalg.matrix_rank(x / np.where(norms > 0, norms, 1), 1e-9))
        if x.size
        else 0
    )


def _prepare_model(rows, outcome, terms, weight, levels, logistic) -> ReferenceModel:
    terms = [(term,) if isinstance(term, str) else term for term in terms]
    rows = rows.dropna(subset=[outcome, *{name for term in terms for name in term}])
    if weight:
        rows = rows[np.isfinite(rows[weight]) & (rows[weight] > 0)]
    levels = {
        name: sorted(rows[name].unique()) if declared is None else declared
        for name, declared in (FACTOR_LEVELS | (levels or {})).items()
    }

    def format_term(variable: str, level: object) -> str:
        display_level = int(level) if isinstance(level, float) else level
        return variable if level is None else f"{variable}={display_level}"

    columns = {"intercept": []}
    for term in terms:
        term_levels = [
            [(v, level) for level in levels.get(v, [0, None])[1:]] for v in term
        ]
        columns |= {
            ":".join(format_term(*p) for p in parts): parts
            for parts in product(*term_levels)
        }
    w = rows[weight].to_numpy() if weight else np.ones(len(rows))
    model = ReferenceModel(
        rows, columns, [], logistic, rows[outcome].to_numpy(float), w
    )
    reference_levels = {name: rows[name].min() for name in levels if name in rows}
    candidate_cols = [
        n
        for n, parts in columns.items()
        if all(reference_levels.get(v, NAN) != level for v, level in parts)
    ]
    if len(rows):
        r_matrix = np.linalg.qr(model.matrix(rows, candidate_cols), "r")
        independent_indices = []
        for j in range(len(candidate_cols)):
            if _matrix_rank(r_matrix[: j + 1, [*independent_indices, j]]) > len(
                independent_indices
            ):
                independent_indices.append(j)
        model.kept = [candidate_cols[j] for j in independent_indices]
    return model


def _invert_gram_matrix(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    pseudoinverse = np.linalg.pinv(x * np.sqrt(w)[:, None])
    return pseudoinverse @ pseudoinverse.T


def ols(rows, outcome, terms, weight=None, levels=None) -> ReferenceModel:
    """Fit a linear model. ``levels`` adds or overrides factors; a None value uses observed levels."""
    model = _prepare_model(rows, outcome, terms, weight, levels, logistic=False)
    x = model.matrix(model.rows)
    sqrt_w = np.sqrt(model.w)
    model.beta = np.linalg.lstsq(x * sqrt_w[:, None], model.y * sqrt_w, rcond=None)[0]
    model.bread = _invert_gram_matrix(x, model.w)
    model.cov = model.bread * safe_divide(model.w @ model.residuals() ** 2, model.dof)
    return model


def logit(rows, outcome, terms, weight=None, levels=None) -> ReferenceModel:
    model = _prepare_model(rows, outcome, terms, weight, levels, logistic=True)
    x = model.matrix(model.rows)
    model.beta = np.zeros(len(model.kept))
    for _ in range(20 if model.n else 0):
        p = model.mean(x, model.beta)
        model.cov = model.bread = _invert_gram_matrix(x, model.w * p * (1 - p))
        step = model.bread @ x.T @ (model.w * (model.y - p))
        model.beta = model.beta + step
        if np.abs(x @ step).max() < 1e-10:
            return model
    raise NoSolutionError
