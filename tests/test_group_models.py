"""Tests for per-group regressions and between-group hypothesis tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.errors import IncomparableGroupsError
from tests import brute_force
from tests.helpers import assert_records_equal, assert_rows_equal, from_pandas
from tests.made_up import MIXED_LEVELS, generate_mixed_rows

TERMS = ["arm", "x"]


@pytest.fixture(scope="module")
def rows():
    return generate_mixed_rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    factor_df = ops.as_factor(from_pandas(spark, rows), "site", ["a", "b", "c"])
    return ops.as_factor(factor_df, "arm", [0, 1, 2])


@pytest.mark.parametrize(
    "terms", [["x"], ["arm"], ["arm", "x", ("arm", "x"), ("x", "x")]], ids=str
)
def test_weighted_ols_by_matches_reference(df, rows, terms):
    expected = []
    for site, group in rows.groupby("site", dropna=False):
        model = brute_force.ols(group, "y", terms, "w", MIXED_LEVELS)
        expected += [
            {"site": site, **model.measures(), **record} for record in model.table()
        ]
    assert_records_equal(
        models.by_term(models.ols_by(df, "y", terms, ["site"], "w")), expected
    )


def test_weighted_logit_by_matches_reference(df, rows):
    expected = []
    for site, group in rows.groupby("site"):
        model = brute_force.logit(group, "hit", ["arm"], "w", MIXED_LEVELS)
        coefficients = model.table(model.sandwich(model.n / (model.n - 1)))
        expected += [
            {"site": site, "converged": True, **record} for record in coefficients
        ]
    fits_df = models.logit_by(
        df, "hit", ["arm"], ["site"], "w", robust=True, min_rows=50
    )
    assert_records_equal(models.by_term(fits_df), expected)


def test_logit_by_handles_six_factors_with_many_levels(spark):
    rng = np.random.default_rng(1)
    items = list("abcdef")
    rows = pd.DataFrame(rng.integers(0, 11, (1_500, 6)), columns=items)
    rows = rows.assign(hit=rng.integers(0, 2, len(rows)), site=1)
    df = from_pandas(spark, rows)
    for item in items:
        df = ops.as_factor(df, item, range(11))
    model = brute_force.logit(
        rows, "hit", items, levels=dict.fromkeys(items, range(11))
    )
    expected = [{"site": 1, "converged": True, **record} for record in model.table()]
    assert_records_equal(
        models.by_term(models.logit_by(df, "hit", items, ["site"])), expected
    )


def test_ols_by_handles_wide_design_matrix(spark):
    rng, n = np.random.default_rng(2), 3_000
    rows = pd.DataFrame({"job": rng.integers(0, 99, n), "x": rng.normal(size=n)})
    rows = rows.assign(
        y=rows.x + rng.normal(size=n), site=rng.choice(["a", "b", None], n)
    )
    rows.loc[(rows.site == "b") & (rows.job == 0), "x"] = np.nan
    expected = []
    for site, group in rows.groupby("site", dropna=False):
        model = brute_force.ols(group, "y", ["job", "x"], levels={"job": range(99)})
        expected += [
            {"site": site, **model.measures(), **record} for record in model.table()
        ]
    df = ops.as_factor(from_pandas(spark, rows).repartition(3), "job", range(99))
    assert_records_equal(
        models.by_term(models.ols_by(df, "y", ["job", "x"], ["site"])), expected
    )


@pytest.mark.parametrize("order", [1, -1], ids=["stray rows first", "stray rows last"])
def test_excluded_rows_do_not_affect_fit_regardless_of_order(spark, rows, order):
    excluded_rows = pd.DataFrame({"x": [999_999_999.0] * 101, "y": 1.0})
    input_df = from_pandas(
        spark, pd.concat([excluded_rows, rows][::order]).assign(part=1)
    )
    df = ops.as_factor(input_df, "arm", [0, 1, 2])
    expected = brute_force.ols(rows, "y", TERMS, levels={"arm": range(3)}).table()
    assert_records_equal(models.ols(df, "y", TERMS).coefficients(), expected)
    grouped_df = models.by_term(models.ols_by(df, "y", TERMS, ["part"]))
    assert_records_equal(grouped_df.select("term", "estimate", "std_error"), expected)


def test_logit_by_rejects_numeric_predictors(df):
    with pytest.raises(ValueError, match="factors only"):
        models.logit_by(df, "hit", TERMS, ["site"])


@pytest.mark.parametrize(
    "terms",
    [
        [],
        ["x"],
        ["arm", "x", ("arm", "x")],
        ["site", "x"],
        ["size", "arm", "site", "x"],
    ],
    ids=str,
)
def test_fixed_effects_match_dummy_variable_regression(df, terms):
    # The last two designs have terms that are constant within every group.
    nested_df = df.selectExpr("*", "pmod(hash(x), 7) AS part").selectExpr(
        "*", "site || part AS unit", "100 + part * part / 3 AS size"
    )
    expected = models.ols(nested_df, "y", [*terms, "unit"]).coefficients().collect()
    assert_rows_equal(
        models.ols_with_group_effects(nested_df, "y", terms, "unit"), expected
    )


def test_fixed_effects_scale_beyond_design_matrix_limit(spark):
    df = spark.range(30_000).selectExpr(
        "id DIV 3 AS unit", "id % 5 AS x", "2 * x + unit AS y"
    )
    estimates_df = models.ols_with_group_effects(df, "y", ["x"], "unit").select(
        "term", "estimate"
    )
    unit_effects = [(f"unit={unit}", unit) for unit in range(1, 10_000)]
    assert_rows_equal(
        estimates_df, [("intercept", 0), ("x", 2), *unit_effects], tolerance=1e-6
    )


def test_pooled_interactions_equal_differences_between_split_fits(df):
    site_fits = models.split_fits(df, "y", TERMS, "site")
    pooled_fit = models.ols(df, "y", models.cross(TERMS, "site"))
    estimates = dict(zip(pooled_fit.design.names(), pooled_fit.estimates))
    interactions = [
        estimates[f"{term}:site=c"] for term in site_fits["c"].design.names()[1:]
    ]
    assert interactions == pytest.approx(
        (site_fits["c"].estimates - site_fits["a"].estimates)[1:]
    )


def test_pooled_wald_test_matches_nested_model_f_test(df):
    wald_df = models.compare_groups(df, "y", TERMS, "site").select(
        "n", "df1", "df2", "f", "p_f"
    )
    non_null_df = df.filter("site IS NOT NULL")
    f_test_df = models.compare_slopes(non_null_df, "y", TERMS, ["site"], {"all": TERMS})
    assert_rows_equal(f_test_df.drop("hypothesis"), wald_df.collect())


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"by": "hit"}, "has to be a factor"),
        ({"by": "site", "method": "other"}, "unknown method"),
        ({"by": "site", "only": ["w"]}, "has no term w"),
    ],
)
def test_compare_groups_rejects_invalid_arguments(df, options, message):
    with pytest.raises(ValueError, match=message):
        models.compare_groups(df, "y", TERMS, **options)


@pytest.mark.parametrize("method", ["pooled", "stacked"])
def test_compare_groups_supports_single_coefficient(df, method):
    sample = models.tally(df, ["y", *TERMS, "site"]).where("site", ["a", "b"])
    fit_a, fit_b = models.split_fits(sample, "y", TERMS, "site").values()
    result_df = models.compare_groups(
        sample, "y", TERMS, "site", method, only=["arm=2"]
    )
    assert_rows_equal(
        result_df.select("df1", "estimate"),
        [(1, fit_b.estimates[2] - fit_a.estimates[2])],
    )


def test_stacked_comparison_of_three_groups_matches_reference(df, rows):
    fits = [
        brute_force.ols(g, "y", TERMS, levels=MIXED_LEVELS)
        for _, g in rows.groupby("site")
    ]
    n = sum(fit.n for fit in fits)
    slopes = [fit.beta[1:] for fit in fits]
    precisions = [np.linalg.inv(fit.sandwich(n / (n - 1))[1:, 1:]) for fit in fits]
    pooled_slopes = np.linalg.solve(
        sum(precisions), sum(p @ b for p, b in zip(precisions, slopes))
    )
    chi2 = sum(
        (b - pooled_slopes) @ p @ (b - pooled_slopes)
        for p, b in zip(precisions, slopes)
    )
    result_df = models.compare_groups(df, "y", TERMS, "site", "stacked")
    assert_rows_equal(result_df.select("n", "df1", "chi2"), [(n, 6, chi2)])


@pytest.mark.parametrize(
    ("kept", "reason"),
    [("site != 'b'", "is empty"), ("site != 'b' OR arm > 0", "base level of arm")],
)
def test_incomparable_groups_raise_or_return_null_when_not_strict(df, kept, reason):
    sample = models.tally(
        ops.as_factor(df.filter(kept), "hit", [0, 1]), ["hit", "arm", "site"]
    )
    with pytest.raises(IncomparableGroupsError, match=reason):
        models.compare_groups(sample, "hit", ["arm"], "site", "stacked")
    lenient_df = models.compare_groups(
        sample, "hit", ["arm"], "site", "stacked", strict=False
    )
    assert_rows_equal(lenient_df.select("df1", "chi2", "p_chi2"), [(0, None, None)])
