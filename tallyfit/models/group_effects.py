"""Linear models with group fixed effects and, optionally, group-specific slopes.

The group-specific columns are never materialised. They are projected out of each group's Gram
matrix and Spark sums the residual matrices (Frisch and Waugh 1933), so matrix sizes do not depend
on the number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr, when

from tallyfit.functions import distributions, with_interval, with_p_values, with_test
from tallyfit.functions.sql_text import Value, is_in, literal, quoted
from tallyfit.models.algebra import (
    LeastSquaresResult,
    diagonal,
    solve_least_squares,
    invert_gram,
    safe_divide,
)
from tallyfit.models.cross_products import (
    GROUPS_PER_BATCH,
    LOWEST,
    SUMS,
    GroupSums,
    GramLayout,
    group_sums,
)
from tallyfit.models.design import Term
from tallyfit.models.estimates import Estimate, build_inference_table
from tallyfit.models.summation import Sums, sum_batches
from tallyfit.session import checkpointed, create_local_df

_GROUP_COLUMN = "_group"
_DIFFERENCE_TOLERANCE = 1e-7


class _Totals(NamedTuple):
    """Totals over all groups.

    ``ranks`` and ``remainders`` (residual Gram matrices) have one entry per set of group-specific
    columns.
    """

    n: int
    gram: np.ndarray
    ranks: np.ndarray
    remainders: np.ndarray


def _project_out(gram: np.ndarray, column_mask: np.ndarray) -> tuple[int, np.ndarray]:
    """Project out the selected columns, returning their rank and the residual Gram matrix."""
    inverse, estimated = invert_gram(gram[..., :-1, :-1], column_mask)
    return estimated.sum(), gram - gram[..., :-1] @ inverse @ gram[..., :-1, :]


def _compute_totals(sums: GroupSums, column_masks: Sequence[np.ndarray]) -> _Totals:
    layout = sums.layout

    def aggregate_batch(batch: pa.RecordBatch) -> Sums:
        grams = layout.grams(batch[SUMS])
        ranks, residual_grams = zip(
            *(_project_out(grams, mask) for mask in column_masks)
        )
        return (
            batch["n"].to_numpy().sum(),
            grams.sum(0),
            ranks,
            np.sum(residual_grams, axis=1),
        )

    n, gram, ranks, residual_totals = sum_batches(
        sums.table.select("n", SUMS), aggregate_batch, GROUPS_PER_BATCH
    )
    return _Totals(int(n), gram, ranks.astype(int), residual_totals)


def compare_slopes(
    df: DataFrame,
    outcome: str,
    terms: Sequence[Term],
    by: Sequence[str],
    hypotheses: Mapping[str, Sequence[Term]],
) -> DataFrame:
    """Run F tests of whether slopes differ between any number of groups.

    The restricted model has common slopes and an intercept per group. Each named hypothesis
    compares it with the model in which the listed terms have a slope per group.
    """
    sums = group_sums(df, outcome, terms, by)
    group_specific = np.array(
        [sums.layout.design.belongs_to([(), *t]) for t in ([], *hypotheses.values())]
    )
    totals = _compute_totals(sums, group_specific)
    common_fits = solve_least_squares(
        totals.remainders, ~group_specific, diagonal(totals.gram)
    )
    ranks = totals.ranks + common_fits.kept.sum(1)
    df1 = ranks[1:] - ranks[0]
    df2 = totals.n - ranks[1:]
    rss_reduction = np.maximum(common_fits.rss[0] - common_fits.rss[1:], 0)
    f = safe_divide(
        safe_divide(rss_reduction, df1), safe_divide(common_fits.rss[1:], df2)
    )
    records = [
        {"hypothesis": name, "n": totals.n, "df1": df1[i], "df2": df2[i], "f": f[i]}
        for i, name in enumerate(hypotheses)
    ]
    column_types = {
        "hypothesis": pa.string(),
        **dict.fromkeys(("n", "df1", "df2"), pa.int64()),
    }
    tests_df = create_local_df(
        df.sparkSession, records, {**column_types, "f": pa.float64()}
    )
    return with_p_values(tests_df, p_value=distributions.f_sf("f", "df1", "df2"))


def _column_means(grams: np.ndarray) -> np.ndarray:
    return safe_divide(grams[..., 0, :], grams[..., 0, :1])


class _BaseGroups(NamedTuple):
    """The reference groups that share the model's intercept, with their pooled Gram matrix.

    ``within`` is the within-group scatter matrix over all groups, treating the reference groups as
    a single group.
    """

    levels: list[Value]
    gram: np.ndarray
    within: np.ndarray

    @property
    def size(self) -> float:
        return self.gram[0, 0]

    @property
    def means(self) -> np.ndarray:
        return _column_means(self.gram)

    def joined_by(self, level: Value, gram: np.ndarray) -> _BaseGroups:
        """Pool a group into the reference; the difference in means adds within-group variation."""
        mean_diff = np.nan_to_num(self.means - _column_means(gram))
        weight = self.size * gram[0, 0] / (self.size + gram[0, 0])
        within = self.within + weight * np.outer(mean_diff, mean_diff)
        return _BaseGroups([*self.levels, level], self.gram + gram, within)


class _WithinFit(NamedTuple):
    """The within estimator's common slopes, used to derive the intercept and group effects."""

    layout: GramLayout
    base: _BaseGroups
    slopes: LeastSquaresResult
    n: int
    dof: int

    def _error(self, variance_factor: np.ndarray) -> np.ndarray:
        return np.sqrt(safe_divide(self.slopes.rss, self.dof) * variance_factor)

    def common_terms(self) -> list[Estimate]:
        """Return the slopes and the intercept that puts the fit through the reference means."""
        design, (beta, inverse, estimated, _) = self.layout.design, self.slopes
        estimates, variance_factors = np.where(
            estimated, [beta, diagonal(inverse)], np.nan
        )
        x = self.base.means[:-1] + design.origin()
        estimates[0] = self.base.means[-1] + self.layout.outcome_origin - x @ beta
        variance_factors[0] = safe_divide(1, self.base.size) + x @ inverse @ x
        rows = zip(
            design.names(), design.labels(), estimates, self._error(variance_factors)
        )
        return [Estimate(*row, self.n, self.dof) for row in rows]

    def group_effect(self) -> Column:
        """Return each group's covariate-adjusted difference in mean outcome from the reference."""

        @arrow_udf("estimate double, std_error double")
        def estimate_effect(sums: pa.Array) -> pa.Array:
            grams = self.layout.grams(sums)
            mean_diff = _column_means(grams) - self.base.means
            x, y = mean_diff[:, :-1], mean_diff[:, -1]
            variance_factor = (
                1 / grams[:, 0, 0]
                + 1 / self.base.size
                + (x @ self.slopes.inverse * x).sum(1)
            )
            std_errors = pa.array(self._error(variance_factor), from_pandas=True)
            fields = {"estimate": y - x @ self.slopes.beta, "std_error": std_errors}
            return pa.record_batch(fields).to_struct_array()

        return estimate_effect(SUMS)


def ols_with_group_effects(
    df: DataFrame, outcome: str, terms: Sequence[Term], group: str
) -> DataFrame:
    """Return the ``ols`` coefficient table with ``group`` as last term, for any number of groups.

    The lowest value of ``group`` is the reference level. As in ``ols``, a group's coefficient is
    NULL if its indicator is collinear with the terms and the preceding indicators.
    """
    sums_df, layout = group_sums(
        df.filter(f"{quoted(group)} IS NOT NULL"), outcome, terms, [group]
    )
    sums_df = checkpointed(
        sums_df.filter("n > 0").withColumnRenamed(group, _GROUP_COLUMN)
    )
    fit = _fit_within(GroupSums(sums_df, layout))
    effects_df = (
        sums_df.filter(f"NOT {is_in(_GROUP_COLUMN, fit.base.levels[:1])}")
        .withColumn(
            "effect",
            when(~expr(is_in(_GROUP_COLUMN, fit.base.levels)), fit.group_effect()),
        )
        .selectExpr(f"{literal(group + '=')} || {_GROUP_COLUMN} AS term", "effect.*")
        .selectExpr("*", f"{fit.n}L AS n", f"{fit.dof}L AS dof")
    )
    common_df = build_inference_table(df.sparkSession, fit.common_terms(), use_t=True)
    return common_df.union(
        with_interval(with_test(effects_df, "dof"), "dof").select(common_df.columns)
    )


def _fit_within(sums: GroupSums) -> _WithinFit:
    """Estimate the slopes from within-group variation.

    A combination of terms that is constant within groups has no such variation. It makes one
    indicator redundant: that of the last group in which it differs from the reference. Pooling that
    group into the reference gives the combination within-group variation. This repeats until all
    slopes are identified.
    """
    sums_df, layout = sums
    intercept_mask = layout.design.belongs_to([()])
    totals = _compute_totals(sums, [intercept_mask])
    slope_mask = (
        invert_gram(totals.gram[:-1, :-1], _global_candidate_columns(sums))[1]
        & ~intercept_mask
    )
    base = _BaseGroups([], np.zeros_like(totals.gram), totals.remainders[0])
    next_group = sums_df.orderBy(_GROUP_COLUMN).first()
    while True:
        if next_group:
            base = base.joined_by(
                next_group[_GROUP_COLUMN], layout.grams(pa.array([next_group[SUMS]]))[0]
            )
        slopes = solve_least_squares(base.within, slope_mask, diagonal(totals.gram))
        unidentified = slope_mask & ~slopes.kept
        if not next_group or not unidentified.any():
            break
        null_vectors = (
            np.eye(len(slope_mask)) - slopes.inverse @ base.within[:-1, :-1]
        )[:, unidentified]
        null_vectors /= np.sqrt(diagonal(totals.gram)[:-1][unidentified] / totals.n)
        next_group = (
            sums_df.filter(_differs_from_base(base, layout, null_vectors))
            .orderBy(desc(_GROUP_COLUMN))
            .first()
        )
    n_intercepts = totals.ranks[0] - len(base.levels[1:])
    return _WithinFit(
        layout, base, slopes, totals.n, totals.n - slopes.kept.sum() - n_intercepts
    )


def _global_candidate_columns(sums: GroupSums) -> np.ndarray:
    """Return the column mask with each factor's lowest level across all groups as its reference."""
    min_levels_sql = ", ".join(
        f"min({LOWEST}[{i}])" for i in range(len(sums.layout.design.factors))
    )
    min_levels_row = sums.table.agg(expr(f"array({min_levels_sql})")).first()
    return sums.layout.candidates(pa.array(min_levels_row, pa.list_(pa.int32())))[0]


def _differs_from_base(
    base: _BaseGroups, layout: GramLayout, combinations: np.ndarray
) -> Column:
    """Match groups outside ``base`` whose mean differs from it in any of the ``combinations``."""

    @arrow_udf("boolean")
    def has_different_mean(sums: pa.Array) -> pa.Array:
        mean_diff = (_column_means(layout.grams(sums)) - base.means)[:, :-1]
        return pa.array(
            (np.abs(mean_diff @ combinations) > _DIFFERENCE_TOLERANCE).any(1)
        )

    return ~expr(is_in(_GROUP_COLUMN, base.levels)) & has_different_mean(SUMS)
