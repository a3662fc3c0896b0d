"""Queries that fit and report logistic models of the binary disapproval outcome.

Unless noted otherwise, a query raises an error if its model has no finite maximum likelihood estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RESPONDENT_KEY
from tallyfit.study.coding import (
    BINARY_OUTCOME_COL,
    FACTOR_COLS,
    INTERACTION_MODEL,
    MIN_GROUP_SIZE,
    NUMERIC_MODEL,
    WEIGHT_COL,
)


def _fit_main_model(spark: SparkSession, data_dir: str) -> models.Fit:
    return models.logit(
        inputs.model_sample(spark, data_dir), BINARY_OUTCOME_COL, FACTOR_COLS
    )


def logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of disapproval on the treatment and all control factors."""
    return _fit_main_model(spark, data_dir).coefficients()


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's odds ratios with confidence intervals."""
    odds_ratios_df = _fit_main_model(spark, data_dir).coefficients(exponentiate=True)
    return odds_ratios_df.withColumnRenamed("estimate", "odds_ratio").drop("statistic")


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's log-likelihoods and its McFadden and Nagelkerke pseudo-R²."""
    return _fit_main_model(spark, data_dir).stats().drop("model_rank")


def ame_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor level's average marginal effect on the probability of disapproval."""
    return models.marginal_effects(_fit_main_model(spark, data_dir)).drop("statistic")


def ame_logit_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the treatment effect per child status, within each group and over the full sample."""
    fit = models.logit(
        inputs.model_sample(spark, data_dir), BINARY_OUTCOME_COL, INTERACTION_MODEL
    )
    effects = {
        "by": models.marginal_effects(fit, ["treatment"], by="child"),
        "at": models.marginal_effects(fit, ["treatment"], at="child"),
    }
    effects_df = ops.stack_tables(effects, "averaging")
    return effects_df.select("averaging", "child", "estimate", "std_error", "n")


def binary_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare log-odds, odds ratios, marginal effects and the linear probability model."""
    tally = models.tally(
        inputs.model_sample(spark, data_dir), [BINARY_OUTCOME_COL, *FACTOR_COLS]
    )
    logit_fit = models.logit(tally, BINARY_OUTCOME_COL, FACTOR_COLS)
    ols_fit = models.ols(tally, BINARY_OUTCOME_COL, FACTOR_COLS)
    return models.binary_model_table(logit_fit, ols_fit).drop("position", "label")


def logit_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model with survey weights and robust standard errors."""
    df = inputs.model_sample(spark, data_dir)
    coefficients_df = models.logit(
        df, BINARY_OUTCOME_COL, FACTOR_COLS, WEIGHT_COL, robust=True
    ).coefficients()
    return coefficients_df.selectExpr(
        "term", "estimate", "std_error AS robust_std_error", "n"
    )


def logit_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of disapproval on treatment, age, age squared and attitude items."""
    sample_df = inputs.load_numeric_sample(spark, data_dir)
    return models.logit(sample_df, BINARY_OUTCOME_COL, NUMERIC_MODEL).coefficients()


def ame_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average marginal effects of the treatment, a year of age and a point on each item."""
    fit = models.logit(
        inputs.load_numeric_sample(spark, data_dir), BINARY_OUTCOME_COL, NUMERIC_MODEL
    )
    return models.marginal_effects(fit)


def logit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model per country, flagging non-convergence instead of raising an error."""
    sample_df = inputs.model_sample(spark, data_dir).filter("cntry IS NOT NULL")
    fits = models.logit_by(
        sample_df, BINARY_OUTCOME_COL, FACTOR_COLS, ["cntry"], min_rows=MIN_GROUP_SIZE
    )
    return models.by_term(fits).select(
        "cntry", "term", "estimate", "std_error", "n", "converged"
    )


def respondent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each respondent's probability of disapproval and the treatment's effect on it."""
    df = inputs.recoded(spark, data_dir)
    fit = models.logit(df, BINARY_OUTCOME_COL, FACTOR_COLS)
    treatment_effect = fit.predict({"treatment": 1}) - fit.predict({"treatment": 0})
    return df.select(
        *RESPONDENT_KEY,
        ops.is_complete(df, [BINARY_OUTCOME_COL, *FACTOR_COLS]).alias("in_model"),
        fit.predict().alias("probability"),
        when(ops.is_complete(df, ["treatment"]), treatment_effect).alias("effect"),
    )
