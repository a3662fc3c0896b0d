"""Regularised minimum covariance determinant estimates for nested groups of any number and size.

Each group is initialised from its medians and quartiles. A concentration step selects the rows
nearest to the current estimate and refits on them (Rousseeuw and Van Driessen 1999). Here each step
is one Spark aggregation: row moments are summed into narrow distance bins, and each group then sums
its nearest bins. A group's rows are never collected in a single task, and a group whose determinant
has converged is excluded from later steps.

Covariance estimates from few rows are unreliable, so each one is finally shrunk towards that of its
parent group, which has a weight of ``prior_rows`` rows. The root group has no parent, so its scale
is divided by its own weight instead. Small groups also use a smaller support fraction, so that a
single outlier cannot mask itself. All three adjustments vary smoothly with group size.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, struct

from tallyfit.errors import ConvergenceWarning
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.session import materialize

_BINS_PER_DOUBLING = 32
_BINS_PER_UNIT = 512
_NORMAL_IQR = 1.349
_LOG_DETERMINANT_TOLERANCE = 0.05
_MAX_BROADCAST_GROUPS = 50_000
_ESTIMATE_SCHEMA = (
    "stratum bigint, n_used double, center array<double>, covariance array<double>, "
    "whitener array<double>, log_determinant double, settled boolean"
)


def chi_square_cdf(x: float, dimensions: int) -> float:
    """Return the chi-square CDF at ``x`` > 0, with ``dimensions`` degrees of freedom."""
    total = 0.0
    for shape in count(dimensions / 2):
        term = math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
        total += term
        if shape > x / 2 and term < 1e-17:
            break
    return total


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dimensions) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the variance correction for a normal distribution trimmed to ``support_fraction``."""
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(column).values.reshape(len(column), -1)


def _build_estimate_columns(
    centers: np.ndarray, covariances: np.ndarray
) -> dict[str, Sequence]:
    """Build the estimate columns. ``whitener`` is the inverse Cholesky factor, in row-major order."""
    cholesky_factors = np.linalg.cholesky(covariances)
    return {
        "center": list(centers),
        "covariance": list(covariances.reshape(len(centers), -1)),
        "whitener": list(np.linalg.inv(cholesky_factors).reshape(len(centers), -1)),
        "log_determinant": 2
        * np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(axis=1),
    }


def with_squared_distance(
    rows: DataFrame, estimates: DataFrame, features: Sequence[str], *carried: str
) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` from the row's ``stratum`` estimate, or NULL if none."""
    deviations = [f"({feature} - center[{i}])" for i, feature in enumerate(features)]
    whitened = (
        " + ".join(
            f"whitener[{i * len(features) + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(len(features))
    )
    squared_distance = expr(
        " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
    )
    lookup_df = estimates.select("stratum", "center", "whitener", *carried)
    joined_df = skew_aware_left_join(rows, lookup_df, "stratum", _MAX_BROADCAST_GROUPS)
    return joined_df.withColumn("squared_distance", squared_distance).drop(
        "center", "whitener"
    )


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """A robust covariance estimator for feature columns of finite doubles at roughly unit scale."""

    features: Sequence[str]
    resolutions: Sequence[float]
    """The measurement resolution of each feature. Its square is added to the feature's variance;
    otherwise a feature that is constant in most rows would give all other rows infinite distance."""
    support: float = 0.75
    """The fraction of a large group's rows used for its estimate."""
    prior_rows: float = 30
    max_steps: int = 50

    def _estimate(
        self, rows: pa.Table, n_used: float, center: np.ndarray, covariance: np.ndarray
    ) -> dict[str, Sequence]:
        regularised = covariance + np.diag(np.square(self.resolutions))
        group_columns = {"stratum": rows["stratum"][:1], "n_used": [n_used]}
        return group_columns | _build_estimate_columns(center[None], regularised[None])

    def from_quartiles(self, histogram: pa.Table) -> pa.Table:
        """Compute a group's initial estimate from a fine-grained histogram of each feature."""
        histogram = histogram.sort_by([("feature", "ascending"), ("bin", "ascending")])
        cumulative_counts = histogram["count"].to_numpy().cumsum()
        quantiles = np.arange(len(self.features)) + np.array([[0.25], [0.5], [0.75]])
        bins = histogram["bin"].to_numpy()[
            cumulative_counts.searchsorted(
                quantiles * cumulative_counts[-1] / quantiles.shape[1]
            )
        ]
        lower, median, upper = bins / _BINS_PER_UNIT
        variances = ((upper - lower) / _NORMAL_IQR) ** 2
        initial_estimate = self._estimate(histogram, 0.0, median, np.diag(variances))
        return pa.table(
            initial_estimate | {"log_determinant": [math.inf], "settled": [False]}
        )

    def from_nearest(self, bins: pa.Table) -> pa.Table:
        """Refit a group's estimate on its nearest rows, giving the last bin a fractional weight."""
        bins = bins.sort_by("bin")
        dimensions = len(self.features)
        bin_counts = bins["n"].to_numpy()
        support_fraction = (
            self.support * bin_counts.sum() / (bin_counts.sum() + self.prior_rows)
        )
        n_used = support_fraction * bin_counts.sum()
        weights = np.clip(
            (n_used - (bin_counts.cumsum() - bin_counts)) / bin_counts, 0, 1
        )
        moments = weights @ _to_matrix(bins["moments"]) / n_used
        center = moments[:dimensions]
        second_moments = np.empty((dimensions, dimensions))
        upper_indices = np.triu_indices(dimensions)
        second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
            dimensions:
        ]
        covariance = _consistency_factor(support_fraction, dimensions) * (
            second_moments - np.outer(center, center)
        )
        estimate = self._estimate(bins, n_used, center, covariance)
        log_det_decrease = bins["previous"][0].as_py() - estimate["log_determinant"]
        converged = (
            log_det_decrease * n_used / (n_used + self.prior_rows)
            <= _LOG_DETERMINANT_TOLERANCE
        )
        return pa.table(estimate | {"settled": converged})

    def mixed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shrink each level's estimate towards its parent's, from the root down, as mixture moments."""
        dimensions = len(self.features)
        for batch in batches:
            levels = batch["levels"].flatten()
            n_used = levels.field("n_used").to_numpy().reshape(len(batch), -1, 1, 1)
            centers = _to_matrix(levels.field("center")).reshape(
                len(batch), -1, dimensions, 1
            )
            covariances = _to_matrix(levels.field("covariance")).reshape(
                *centers.shape[:3], -1
            )
            weights = n_used / (n_used + self.prior_rows)
            center = centers[:, 0]
            covariance = covariances[:, 0] / weights[:, 0] ** 2
            for level in range(1, n_used.shape[1]):
                weight = weights[:, level]
                delta = centers[:, level] - center
                between_covariance = weight * delta * delta.transpose(0, 2, 1)
                covariance = weight * covariances[:, level] + (1 - weight) * (
                    covariance + between_covariance
                )
                center = center + weight * delta
            group_columns = {
                "stratum": batch["stratum"],
                "n_used": n_used[:, -1].ravel(),
            }
            converged = (
                np.array(levels.field("settled")).reshape(len(batch), -1).all(axis=1)
            )
            columns = (
                group_columns
                | _build_estimate_columns(center[..., 0], covariance)
                | {"settled": converged}
            )
            yield pa.record_batch(columns)


def _initialize_estimates(
    rows: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    bins_sql = ", ".join(
        f"floor({name} * {_BINS_PER_UNIT} + 0.5D)" for name in estimator.features
    )
    binned_df = rows.selectExpr(
        "stratum", f"posexplode(array({bins_sql})) AS (feature, bin)"
    )
    groups = binned_df.groupBy("stratum", "feature", "bin").count().groupBy("stratum")
    return groups.applyInArrow(
        lambda histogram: estimator.from_quartiles(histogram), _ESTIMATE_SCHEMA
    )


def _run_concentration_step(
    rows: DataFrame, estimates: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    features = estimator.features
    distances_df = with_squared_distance(rows, estimates, features, "log_determinant")
    terms = [*features, *map(" * ".join, combinations_with_replacement(features, 2))]
    bins = distances_df.dropna(subset="log_determinant").groupBy(
        "stratum",
        expr(f"floor({_BINS_PER_DOUBLING} * log2(squared_distance + 0.01D)) AS bin"),
        expr("log_determinant AS previous"),
    )
    moments_sql = f"array({', '.join(f'sum({term})' for term in terms)}) AS moments"
    groups = bins.agg(expr("count(*) AS n"), expr(moments_sql)).groupBy("stratum")
    return groups.applyInArrow(
        lambda bin_moments: estimator.from_nearest(bin_moments), _ESTIMATE_SCHEMA
    )


def _fit_per_stratum(
    rows: DataFrame, estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Fit each ``stratum`` independently on its own rows."""
    steps = [materialize(_initialize_estimates(rows, estimator), "covariances")]
    while n_unconverged := (unconverged_df := steps[-1].filter("NOT settled")).count():
        if len(steps) > estimator.max_steps:
            message = f"{n_unconverged:,} covariances still change after {estimator.max_steps} steps"
            warnings.warn(message, ConvergenceWarning, stacklevel=3)
            break
        steps.append(
            materialize(
                _run_concentration_step(rows, unconverged_df, estimator), "covariances"
            )
        )
    converged_dfs = (step.filter("settled") for step in steps[1:-1])
    return materialize(reduce(DataFrame.union, converged_dfs, steps[-1]), "covariances")


def fit_robust_covariances(
    rows: DataFrame, strata: Sequence[str], estimator: RobustCovarianceEstimator
) -> DataFrame:
    """Estimate the ``center`` and ``covariance`` of each ``stratum``, even if it has only one row.

    ``rows`` should be materialized. ``strata`` names the integer key columns of a row's groups, from
    coarsest to finest; no value may appear in more than one of them. A fit that has not converged
    after ``max_steps`` has ``settled`` set to false and emits a ``ConvergenceWarning``.
    """
    explode_sql = f"explode(array({', '.join(strata)})) AS stratum"
    estimates = _fit_per_stratum(
        rows.selectExpr(*estimator.features, explode_sql), estimator
    )
    groups = rows.select(*strata).distinct()
    for name in strata:
        level = struct("n_used", "center", "covariance", "settled").alias(f"of_{name}")
        level_estimates = estimates.select(col("stratum").alias(name), level)
        groups = skew_aware_left_join(
            groups, level_estimates, name, _MAX_BROADCAST_GROUPS
        )
    levels = array(*(f"of_{name}" for name in strata)).alias("levels")
    hierarchy_df = groups.select(col(strata[-1]).alias("stratum"), levels)
    return materialize(
        hierarchy_df.mapInArrow(estimator.mixed, _ESTIMATE_SCHEMA), "covariances"
    )
