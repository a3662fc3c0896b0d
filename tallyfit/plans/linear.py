"""Queries that fit and report linear models of disapproval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.plans import inputs
from tallyfit.study.coding import (
    BINARY_OUTCOME_COL,
    BIVARIATE_MODEL,
    CHILD_AXIS_LABELS,
    FACTOR_COLS,
    INTERACTION_MODEL,
    NESTED_MODELS,
    NUMERIC_MODEL,
    OUTCOME_COL,
    ROUND_COL,
    WEIGHT_COL,
)


def ols_bivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 1: regress disapproval on the treatment alone, using the analytic sample."""
    sample_df = inputs.analytic_sample(spark, data_dir)
    return models.ols(sample_df, OUTCOME_COL, BIVARIATE_MODEL).coefficients()


def ols_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2: regress disapproval on the treatment and all control factors."""
    return models.ols(
        inputs.model_sample(spark, data_dir), OUTCOME_COL, FACTOR_COLS
    ).coefficients()


def ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 3, which adds an interaction between the treatment and having a child at home."""
    sample_df = inputs.model_sample(spark, data_dir)
    return models.ols(sample_df, OUTCOME_COL, INTERACTION_MODEL).coefficients()


def ols_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 with survey weights and report both classical and robust standard errors."""
    tally = models.tally(
        inputs.model_sample(spark, data_dir), [OUTCOME_COL, *FACTOR_COLS], WEIGHT_COL
    )
    fits = {
        "classical": models.ols(tally, OUTCOME_COL, FACTOR_COLS),
        "robust": models.ols(tally, OUTCOME_COL, FACTOR_COLS, robust=True),
    }
    long_df = models.coefficients_by(fits, "errors")
    wide_df = ops.widen(
        long_df, ["term", "n"], "errors", ["estimate", "std_error"], list(fits)
    )
    return wide_df.selectExpr(
        "term",
        "estimate_classical AS estimate",
        "std_error_classical AS std_error",
        "std_error_robust AS robust_std_error",
        "n",
    )


def linear_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 on the binary outcome, so the coefficients are differences in probability."""
    return models.ols(
        inputs.model_sample(spark, data_dir), BINARY_OUTCOME_COL, FACTOR_COLS
    ).coefficients()


def ols_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress disapproval on the treatment, age, age squared and the twelve attitude items."""
    return models.ols(
        inputs.load_numeric_sample(spark, data_dir), OUTCOME_COL, NUMERIC_MODEL
    ).coefficients()


def ols_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 with district fixed effects, for any number of districts."""
    sample_df = inputs.model_sample(spark, data_dir)
    coefficients_df = models.ols_with_group_effects(
        sample_df, OUTCOME_COL, FACTOR_COLS, "region_code"
    )
    return coefficients_df.select("term", "estimate", "std_error", "n")


def _fit_nested_models(spark: SparkSession, data_dir: str) -> dict[str, models.Fit]:
    tally = models.tally(
        inputs.analytic_sample(spark, data_dir), [OUTCOME_COL, *FACTOR_COLS]
    )
    return {
        name: models.ols(tally, OUTCOME_COL, terms)
        for name, terms in NESTED_MODELS.items()
    }


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample size, rank, sums of squares and R² for the three nested models in one scan."""
    fits = _fit_nested_models(spark, data_dir)
    return ops.stack_tables({name: fit.stats() for name, fit in fits.items()}, "model")


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three nested models, with term labels, significance stars and fit statistics."""
    return models.model_table(_fit_nested_models(spark, data_dir)).drop("position")


def ame_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment's average marginal effect with and without a child at home."""
    fit = models.ols(
        inputs.model_sample(spark, data_dir), OUTCOME_COL, INTERACTION_MODEL
    )
    return (
        models.marginal_effects(fit, ["treatment"], by="child")
        .filter("n > 0")
        .drop("term")
    )


def effect_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment effects and confidence intervals to plot by child status and survey round."""
    sample_df = inputs.union_rounds(
        spark, data_dir, inputs.model_sample, [OUTCOME_COL, *FACTOR_COLS]
    )
    charts_by_round = {
        round_number: models.effect_chart(fit, "treatment", "child", CHILD_AXIS_LABELS)
        for round_number, fit in models.split_fits(
            sample_df, OUTCOME_COL, INTERACTION_MODEL, ROUND_COL
        ).items()
    }
    return ops.stack_tables(charts_by_round, ROUND_COL).drop("term")
