"""Diagnostic queries that check the study's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.functions import distributions, with_p_values
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RECODED_SQL
from tallyfit.study.coding import (
    CONTROL_COLS,
    REQUIRED_COLS,
    FACTOR_COLS,
    OUTCOME_COL,
    ROUND_COL,
    WEIGHT_COL,
)


def treatment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the controls predict treatment assignment, per survey round and country.

    A causal interpretation requires that they do not, so a small ``p_value`` warns of imbalance.
    """
    sample_df = inputs.union_rounds(
        spark, data_dir, inputs.model_sample, ["cntry", *FACTOR_COLS]
    )
    fits_df = models.ols_by(
        sample_df.filter("cntry IS NOT NULL"),
        "treatment",
        CONTROL_COLS,
        [ROUND_COL, "cntry"],
    )
    tests_df = fits_df.selectExpr(
        ROUND_COL,
        "cntry",
        "n",
        "r_squared",
        "model_rank - 1 AS df1",
        "n - model_rank AS df2",
    ).selectExpr("*", "try_divide(r_squared * df2, (1 - r_squared) * df1) AS f")
    return with_p_values(tests_df, p_value=distributions.f_sf("f", "df1", "df2"))


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective sample size per survey round and country.

    Unequal weights reduce precision (Kish 1965); ``design_effect`` is the variance multiplier.
    """
    sample_df = inputs.union_rounds(
        spark, data_dir, inputs.analytic_sample, ["cntry", WEIGHT_COL]
    )
    effective_n_expr = "try_divide(weight_sum * weight_sum, weight_squares)"
    return ops.weighted_total(sample_df, WEIGHT_COL, [ROUND_COL, "cntry"]).selectExpr(
        "* EXCEPT (weight_sum, weight_squares)",
        f"{effective_n_expr} AS effective_n",
        f"n_weighted / {effective_n_expr} AS design_effect",
    )


EFFECTIVE_SAMPLE_SIZES_SQL = f"""{RECODED_SQL}
SELECT survey_round, cntry, count(*) AS n, count(w) AS n_weighted,
       count(w) / (1 + var_pop(w) / avg(w) ** 2) AS effective_n,
       1 + var_pop(w) / avg(w) ** 2 AS design_effect
FROM recoded WHERE insample GROUP BY ALL
"""


def deletion_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows kept and dropped by listwise deletion per factor level."""
    flagged_df = ops.mark_complete(
        inputs.recoded(spark, data_dir), REQUIRED_COLS, "insample"
    )
    return ops.crosstabs(flagged_df, "insample", FACTOR_COLS)


DELETION_SHARES_SQL = f"""{RECODED_SQL}
SELECT factor, level, insample, count(*) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY factor, level) AS pct
FROM (SELECT insample, treatment, child, geschlecht, alter_gr, bildung, urban FROM recoded3)
UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE insample)))
GROUP BY factor, level, insample
"""


def ols_interviewer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model 2 with interviewer fixed effects to check robustness and identify outliers."""
    sample_df = inputs.model_sample(spark, data_dir)
    return models.ols_with_group_effects(sample_df, OUTCOME_COL, FACTOR_COLS, "intnum")
