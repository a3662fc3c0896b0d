"""Tests for single-model fits: MLlib parity, numerical edge cases, and local vs. distributed execution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.errors import ConvergenceError, SizeLimitError
from tallyfit.models import sample as sampling
from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    assert_records_equal,
    assert_rows_equal,
    column,
    create_df,
    from_pandas,
)
from tests.made_up import MIXED_LEVELS, generate_mixed_rows

MIXED_TERMS = ["arm", "site", "x", ("x", "x"), ("arm", "x"), ("arm", "site")]


@pytest.fixture(scope="module")
def rows():
    return generate_mixed_rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    return ops.as_factor(from_pandas(spark, rows).repartition(3), "arm", [0, 1, 2])


@pytest.mark.parametrize(
    ("fit", "outcome", "family"),
    [(models.ols, "y", "gaussian"), (models.logit, "hit", "binomial")],
)
def test_fits_match_mllib(df, fit, outcome, family):
    design_df = models.design_columns(df, MIXED_TERMS, keep=[outcome]).dropna()
    features_df = VectorAssembler(
        inputCols=design_df.columns[1:], outputCol="features"
    ).transform(design_df)
    mllib_model = GeneralizedLinearRegression(
        labelCol=outcome, family=family, tol=1e-12
    ).fit(features_df)
    coefficients_df = fit(df, outcome, MIXED_TERMS).coefficients()
    assert column(coefficients_df, "estimate") == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )
    std_errors = np.roll(mllib_model.summary.coefficientStandardErrors, 1)
    assert column(coefficients_df, "std_error") == pytest.approx(std_errors)


def test_weighted_robust_fits_with_numeric_predictors_match_reference(df, rows):
    linear = brute_force.ols(rows, "y", MIXED_TERMS, "w", MIXED_LEVELS)
    fit = models.ols(df, "y", MIXED_TERMS, "w", robust=True)
    assert_records_equal(
        fit.coefficients(), linear.table(linear.sandwich(linear.n / linear.dof))
    )
    assert_records_equal(fit.stats(), [linear.measures()])
    logistic = brute_force.logit(rows, "hit", MIXED_TERMS, "w", MIXED_LEVELS)
    expected = logistic.table(logistic.sandwich(logistic.n / (logistic.n - 1)))
    assert_records_equal(
        models.logit(df, "hit", MIXED_TERMS, "w", robust=True).coefficients(), expected
    )


@pytest.mark.parametrize("factor", [1e-9, 1e9])
def test_robust_logit_is_invariant_to_weight_scale(df, factor):
    def fit_coefficients(input_df):
        return models.logit(input_df, "hit", ["arm"], "w", robust=True).coefficients()

    assert_rows_equal(
        fit_coefficients(df.withColumn("w", col("w") * factor)),
        fit_coefficients(df).collect(),
    )


def test_large_tally_stays_distributed_and_matches_local_result(df, monkeypatch):
    def compute_effects():
        sample = models.tally(
            ops.as_factor(df, "hit", [0, 1]), ["hit", "arm", "site"], "w"
        )
        fit = models.logit(
            sample.where("site", ["a", "b"]), "hit", ["arm", "site"], robust=True
        )
        return isinstance(sample.rows, DataFrame), models.marginal_effects(
            fit, ["arm"], by="site"
        )

    was_distributed, expected_df = compute_effects()
    monkeypatch.setattr(sampling, "BATCH_ENTRIES", 20)
    is_distributed, effects_df = compute_effects()
    assert is_distributed and not was_distributed
    assert_rows_equal(effects_df, expected_df.collect())


def test_fits_are_numerically_stable_with_large_offsets(df):
    baseline_df = df.withColumns(
        {name: F.round(col(name) * 64) / 64 for name in ("x", "y")}
    )
    shifted_df = baseline_df.withColumns({"x": col("x") + 2**40, "y": col("y") - 2**40})
    for fit, outcome in ((models.ols, "y"), (models.logit, "hit")):
        actual, expected = (
            fit(data, outcome, ["x", "arm"]).coefficients()
            for data in (shifted_df, baseline_df)
        )
        assert_rows_equal(actual.filter("term != 'intercept'"), expected.collect()[1:])


def test_fits_handle_trillions_of_observations_with_rare_level(spark):
    trillion = 10**12
    counts = [
        (0, 0, 0, trillion),
        (0, 0, 1, trillion),
        (1, 1, 0, 3 * trillion),
        (1, 1, 1, trillion),
    ]
    counts += [(2, 0, 0, 10), (2, 0, 1, 30)]
    counts_df = create_df(spark, "x int, twin int, y int, n long", counts)
    for name, levels in {"x": [0, 1, 2], "twin": [0, 1], "y": [0, 1]}.items():
        counts_df = ops.as_factor(counts_df, name, levels)
    sample = models.tally(counts_df, ["y", "x", "twin"], count="n")
    linear, logistic = (
        fit(sample, "y", ["x", "twin"]) for fit in (models.ols, models.logit)
    )
    assert linear.n == 6 * trillion + 40
    assert linear.estimates == pytest.approx([0.5, -0.25, 0.25, NAN], nan_ok=True)
    assert logistic.estimates == pytest.approx(
        [0, -np.log(3), np.log(3), NAN], nan_ok=True
    )
    assert column(linear.coefficients(), "p_value")[2] == pytest.approx(
        5.32e-4, rel=1e-2
    )


def test_exact_fit_has_zero_std_errors_and_null_test_statistics(spark):
    line_df = create_df(
        spark, "x double, y double", [(x / 10, 0.3 * x + 0.7) for x in range(9)]
    )
    coefficients_df = (
        models.ols(line_df, "y", ["x"]).coefficients().drop("conf_low", "conf_high")
    )
    assert_rows_equal(
        coefficients_df,
        [("intercept", 0.7, 0.0, None, None, 9), ("x", 3.0, 0.0, None, None, 9)],
    )


def test_saturated_fit_has_null_std_errors_and_ignores_non_finite_rows(spark):
    points = [(0.0, 1.0), (2.0, 5.0), (NAN, 1.0), (1.0, INF), (None, 2.0)]
    coefficients_df = models.ols(
        create_df(spark, "x double, y double", points), "y", ["x"]
    ).coefficients()
    assert_rows_equal(
        coefficients_df.select("estimate", "std_error", "n"),
        [(1.0, None, 2), (2.0, None, 2)],
    )


SEPARATED = {
    "constant": [(0, 1), (1, 1), (2, 1)],
    "complete": [(0, 0), (1, 0), (2, 1), (3, 1)],
    "partial": [(0, 0), (1, 0), (1, 1), (2, 1)],
    "no rows": [],
}


@pytest.mark.parametrize("name", SEPARATED)
@pytest.mark.parametrize("as_factor", [False, True], ids=["number", "factor"])
def test_separation_raises_convergence_error(spark, name, as_factor):
    points_df = create_df(spark, "x int, y int", SEPARATED[name])
    with pytest.raises(ConvergenceError):
        models.logit(
            ops.as_factor(points_df, "x", range(4)) if as_factor else points_df,
            "y",
            ["x"],
        )


def test_extreme_finite_odds_are_not_treated_as_separation(spark):
    counts = [(0, 0, 10**9), (0, 1, 1), (1, 0, 1), (1, 1, 10**6)]
    counts_df = create_df(spark, "x int, y int, n long", counts)
    factor_df = ops.as_factor(ops.as_factor(counts_df, "x", [0, 1]), "y", [0, 1])
    fit = models.logit(models.tally(factor_df, ["x", "y"], count="n"), "y", ["x"])
    assert fit.estimates == pytest.approx(np.log([1e-9, 1e15]))


def test_skewed_weights_do_not_affect_logit_convergence(spark):
    rng = np.random.default_rng(3)
    n = 6_000
    terms = list("abcde")
    pdf = pd.DataFrame(rng.integers(0, 3, (n, len(terms))), columns=terms).assign(
        group=np.arange(n) // 40, y=rng.integers(0, 2, n), w=10 ** rng.uniform(0, 5, n)
    )
    df = from_pandas(spark, pdf)
    for name in terms:
        df = ops.as_factor(df, name, range(3))
    unweighted_df, weighted_df = (
        models.logit_by(df, "y", terms, ["group"], w) for w in (None, "w")
    )
    assert_rows_equal(
        weighted_df.drop("coefficients"), unweighted_df.drop("coefficients").collect()
    )


def test_logit_rejects_non_binary_outcome(spark):
    with pytest.raises(ValueError, match="other than 0 and 1"):
        models.logit(create_df(spark, "x int, y int", [(0, 1), (1, 2)]), "y", ["x"])


def test_perfectly_predicting_levels_are_dropped_iteratively(spark):
    mixed_rows = [("a", "u", y) for y in (0, 1, 1)] + [("b", "u", y) for y in (0, 0, 1)]
    # Level 'c' predicts the outcome perfectly; once its row is dropped, so does level 'v'.
    points_df = create_df(
        spark, "f string, g string, y int", [*mixed_rows, ("c", "v", 1), ("a", "v", 0)]
    )
    sample = models.tally(ops.as_factor(points_df, "y", [0, 1]), ["y", "f", "g"])
    assert models.logit(sample, "y", ["f", "g"], strict=False).rank == 0
    fit = models.logit(
        models.without_perfect_levels(sample, "y", ["f", "g"]), "y", ["f", "g"]
    )
    assert (fit.n, fit.design.names()) == (6, ["intercept", "f=b"])


def test_marginal_effects_account_for_interactions(df, rows):
    model = brute_force.logit(rows, "hit", MIXED_TERMS, levels=MIXED_LEVELS)
    expected = []
    for site, group in model.rows.groupby("site"):
        slope = model.effect(
            group, {"x": group.x + 1e-4}, {"x": group.x - 1e-4}, step=2e-4
        )
        arm_effects = {
            f"arm={arm}": model.effect(group, {"arm": arm}, {"arm": 0})
            for arm in (1, 2)
        }
        expected += [
            {"term": term, "site": site, **e}
            for term, e in {"x": slope, **arm_effects}.items()
        ]
    fit = models.logit(df, "hit", MIXED_TERMS)
    assert_records_equal(
        models.marginal_effects(fit, ["x", "arm"], by="site"), expected, tolerance=1e-6
    )


def test_ols_marginal_effects_with_t_inference_match_coefficients(df):
    fit = models.ols(df, "y", ["arm", "x"])
    assert_rows_equal(
        models.marginal_effects(fit, use_t=True), fit.coefficients().collect()[1:]
    )


def test_predictions_are_null_for_missing_values_and_unseen_levels(spark, df, rows):
    model = brute_force.logit(
        rows.query("arm != 1"), "hit", MIXED_TERMS, levels=MIXED_LEVELS
    )
    fit = models.logit(df.filter("arm != 1"), "hit", MIXED_TERMS)
    new_rows = pd.DataFrame(
        {"arm": [0, 2, 1, 0, 0], "site": list("abbzb"), "x": [1, -2, 1, 1, NAN]}
    )
    predictions = column(
        from_pandas(spark, new_rows).select(fit.predict().alias("p")), "p"
    )
    assert predictions[:2] == pytest.approx(model.predict(new_rows[:2]))
    assert predictions[2:] == [None] * 3


def test_high_cardinality_factor_raises_size_limit_error(spark):
    with pytest.raises(SizeLimitError):
        models.ols(
            spark.range(2_500).selectExpr("id AS y", "string(id) AS f"), "y", ["f"]
        )
