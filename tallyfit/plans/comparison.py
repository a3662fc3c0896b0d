"""Queries that fit the linear model per group and test for differences between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.functions import distributions, with_p_values, with_test
from tallyfit.plans import inputs
from tallyfit.study.coding import (
    BIVARIATE_MODEL,
    FACTOR_COLS,
    INTERACTION_MODEL,
    MIN_GROUP_SIZE,
    OUTCOME_COL,
    RETIRED_CODE,
    ROUND_COL,
    SEX_LABELS,
    WEIGHT_COL,
)

_TREATMENT_COEFFICIENT = "coefficients['treatment=1']"


def _fits_by_sex(spark: SparkSession, data_dir: str) -> dict[int, models.Fit]:
    return models.split_fits(
        inputs.model_sample(spark, data_dir), OUTCOME_COL, FACTOR_COLS, "geschlecht"
    )


def _test_sex_differences(
    spark: SparkSession,
    data_dir: str,
    method: str,
    tested_terms: list[str] | None = None,
) -> DataFrame:
    sample_df = inputs.model_sample(spark, data_dir)
    return models.compare_groups(
        sample_df, OUTCOME_COL, FACTOR_COLS, "geschlecht", method, tested_terms
    )


def ols_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 separately for men and women."""
    return models.coefficients_by(_fits_by_sex(spark, data_dir), "geschlecht").filter(
        "n > 0"
    )


def split_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regression table by sex, with significance stars and fit statistics."""
    fits = {
        SEX_LABELS[code]: fit for code, fit in _fits_by_sex(spark, data_dir).items()
    }
    return models.model_table(fits, ["n", "r_squared"]).drop("position", "label")


def stacked_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates for men and women using a joint robust covariance matrix."""
    coefficients_df = models.coefficients_by(
        models.stack(_fits_by_sex(spark, data_dir)), "geschlecht"
    )
    return coefficients_df.filter("n > 0").drop("p_value", "conf_low", "conf_high")


def ols_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled model in which every term is interacted with the respondent's sex."""
    terms = models.cross(FACTOR_COLS, "geschlecht")
    return models.ols(
        inputs.model_sample(spark, data_dir), OUTCOME_COL, terms
    ).coefficients()


def wald_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any slope of the pooled model differs between men and women."""
    test_df = _test_sex_differences(spark, data_dir, "pooled")
    return test_df.select("n", "df1", "df2", "chi2", "f", "p_chi2", "p_f")


def wald_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the effect of a child at home differs by sex in the pooled model."""
    test_df = _test_sex_differences(spark, data_dir, "pooled", ["child"])
    return test_df.select(*models.INFERENCE_COLUMNS, "n")


def cross_model_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any slope differs between the per-sex fits, using robust standard errors."""
    test_df = _test_sex_differences(spark, data_dir, "stacked")
    return test_df.selectExpr("n", "df1 AS df", "chi2", "p_chi2 AS p_value")


def cross_model_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the child coefficient differs between the per-sex fits, using robust errors."""
    test_df = _test_sex_differences(spark, data_dir, "stacked", ["child"])
    return test_df.selectExpr("n", "estimate", "std_error", "chi2", "p_chi2 AS p_value")


def retiree_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 3 with and without retirees in one scan and report the change in each estimate."""
    not_retired = expr(f"int(mnactic != {RETIRED_CODE})")
    sample_df = inputs.model_sample(spark, data_dir).withColumn("active", not_retired)
    tally = models.tally(
        ops.as_factor(sample_df, "active", [1]), [OUTCOME_COL, *FACTOR_COLS, "active"]
    )
    fits = {
        "all": models.ols(tally, OUTCOME_COL, INTERACTION_MODEL),
        "not_retired": models.ols(
            tally.where("active", [1]), OUTCOME_COL, INTERACTION_MODEL
        ),
    }
    shift_expr = (
        "estimate - lag(estimate) OVER (PARTITION BY term ORDER BY population) AS shift"
    )
    coefficients_df = models.coefficients_by(fits, "population")
    return coefficients_df.selectExpr(
        "population", "term", "estimate", "std_error", shift_expr, "n"
    )


def ols_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 per country, using the reference levels and terms each country's data support."""
    sample_df = inputs.model_sample(spark, data_dir).filter("cntry IS NOT NULL")
    fits_df = models.ols_by(
        sample_df, OUTCOME_COL, FACTOR_COLS, ["cntry"], min_rows=MIN_GROUP_SIZE
    )
    terms_df = with_test(
        models.by_term(fits_df).selectExpr("*", "n - model_rank AS dof"), "dof"
    )
    return terms_df.select(
        "cntry", "term", "estimate", "std_error", "p_value", "n", "r_squared"
    )


def ols_weighted_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 per country with survey weights, using robust standard errors for p-values."""
    sample_df = inputs.model_sample(spark, data_dir).filter("cntry IS NOT NULL")
    fits_df = models.robust_ols_by(
        sample_df, OUTCOME_COL, FACTOR_COLS, ["cntry"], WEIGHT_COL, MIN_GROUP_SIZE
    )
    terms_df = models.by_term(fits_df).selectExpr(
        "*",
        "n - model_rank AS dof",
        "try_divide(estimate, robust_std_error) AS statistic",
    )
    tests_df = with_p_values(
        terms_df, p_value=distributions.t_two_sided_p_value("statistic", "dof")
    )
    return tests_df.select(
        "cntry", "term", "estimate", "std_error", "robust_std_error", "p_value", "n"
    )


def ols_by_interviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect in model 2 per interviewer, to identify outliers."""
    sample_df = inputs.model_sample(spark, data_dir).filter("intnum IS NOT NULL")
    metric_exprs = {
        "model_rank": "model_rank",
        "estimate": f"{_TREATMENT_COEFFICIENT}.estimate",
        "std_error": f"{_TREATMENT_COEFFICIENT}.std_error",
        "r_squared": "r_squared",
    }
    masked_exprs = [
        f"IF(n >= {MIN_GROUP_SIZE}, {sql}, NULL) AS {name}"
        for name, sql in metric_exprs.items()
    ]
    return models.ols_by(sample_df, OUTCOME_COL, FACTOR_COLS, ["intnum"]).selectExpr(
        "intnum", "n", *masked_exprs
    )


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the treatment effect, or any slope, differs between countries."""
    sample_df = inputs.model_sample(spark, data_dir).filter("cntry IS NOT NULL")
    hypotheses = {"treatment": ["treatment"], "all_slopes": FACTOR_COLS}
    return models.compare_slopes(
        sample_df, OUTCOME_COL, FACTOR_COLS, ["cntry"], hypotheses
    )


def compare_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in the treatment effect between survey rounds, per country.

    Uses model 1, because the control variables are measured differently in the two rounds.
    """
    rounds_df = inputs.union_rounds(
        spark, data_dir, inputs.recoded, ["cntry", OUTCOME_COL, "treatment"]
    )
    valid_df = rounds_df.filter("cntry IS NOT NULL")
    effects_df = models.ols_by(
        valid_df, OUTCOME_COL, BIVARIATE_MODEL, [ROUND_COL, "cntry"]
    ).selectExpr(
        ROUND_COL,
        "cntry",
        "n",
        f"IF(n >= {MIN_GROUP_SIZE}, {_TREATMENT_COEFFICIENT}.estimate, NULL) AS effect",
        f"IF(n >= {MIN_GROUP_SIZE}, {_TREATMENT_COEFFICIENT}.std_error, NULL) AS std_error",
    )
    value_cols = ["n", "effect", "std_error"]
    changes_df = ops.widen(
        effects_df, ["cntry"], ROUND_COL, value_cols, naming="{value}{level}"
    ).selectExpr(
        "*",
        "effect9 - effect3 AS estimate",
        "hypot(std_error3, std_error9) AS std_error",
    )
    tests_df = with_test(changes_df.fillna(0, ["n3", "n9"])).drop("statistic")
    return tests_df.withColumnsRenamed(
        {"estimate": "change", "std_error": "change_std_error"}
    )
