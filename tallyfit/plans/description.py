"""Queries that profile columns and compare group means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import operators as ops
from tallyfit.plans import inputs
from tallyfit.study.coding import ROUND_3, WEIGHT_COL
from tallyfit.study.schemas import ITEMS


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, survey round and country to detect skipped questions."""
    counts_by_round = {
        survey_round: ops.missing_count(df, by=["cntry"])
        for survey_round, df in inputs.load_all_respondents(spark, data_dir).items()
    }
    return ops.stack_tables(counts_by_round, "survey_round")


MISSING_COUNTS_SQL = """
WITH flags3 AS (
    SELECT cntry, COLUMNS(* EXCLUDE (cntry, age, pspwght)) IS NULL,
           coalesce(isnan(COLUMNS('^(age|pspwght)$')), true)
    FROM survey_round3
), flags9 AS (
    SELECT cntry, COLUMNS(* EXCLUDE (cntry, pspwght)) IS NULL,
           coalesce(isnan(pspwght), true) AS pspwght
    FROM survey_round9
), long AS (
    SELECT 3 AS survey_round, *
    FROM (UNPIVOT flags3 ON COLUMNS(* EXCLUDE cntry) INTO NAME var_name VALUE lacking)
    UNION ALL
    SELECT 9, * FROM (UNPIVOT flags9 ON COLUMNS(* EXCLUDE cntry) INTO NAME var_name VALUE lacking)
)
SELECT survey_round, cntry, var_name, count(*) AS n_rows, count(*) FILTER (lacking) AS n_missing
FROM long GROUP BY ALL
"""


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of the raw numeric variables."""
    return ops.summarize(
        inputs.load_respondents(spark, data_dir), ["aftjbyc", "age", WEIGHT_COL, *ITEMS]
    )


# This query and the next append an all-NULL row so that empty input still returns every variable.
NUMERIC_SUMMARIES_SQL = """
WITH long AS (
    SELECT var_name, CASE WHEN isfinite(v) THEN v END AS v
    FROM (SELECT COLUMNS('^(aftjbyc|age|pspwght|item..)$')::DOUBLE
          FROM (FROM survey_round3 UNION ALL BY NAME SELECT NULL AS age))
    UNPIVOT INCLUDE NULLS (v FOR var_name IN (COLUMNS(*)))
)
SELECT var_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min_value,
       max(v) AS max_value
FROM long GROUP BY ALL
"""


def summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, mean, range and missing count of the raw predictors and weight."""
    return ops.profile(
        inputs.load_respondents(spark, data_dir), [*ROUND_3.profiled, WEIGHT_COL]
    )


QUARTILE_PROFILE_SQL = """
WITH long AS (
    SELECT var_name, CASE WHEN isfinite(v) THEN v END AS v
    FROM (SELECT COLUMNS('^(gndr|age|edulvla|domicil|bthcld|pspwght)$')::DOUBLE
          FROM (FROM survey_round3 UNION ALL BY NAME SELECT NULL AS age))
    UNPIVOT INCLUDE NULLS (v FOR var_name IN (COLUMNS(*)))
)
SELECT var_name, count(v) AS n, count(*) - 1 - count(v) AS n_missing, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM long GROUP BY ALL
"""


def summary_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and weight quartiles per country with mergeable sketches (0.1% rank error)."""
    respondents_df = inputs.load_respondents(spark, data_dir)
    return ops.approximate_quartiles(respondents_df, ["age", WEIGHT_COL], by=["cntry"])


def codebook_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column to determine which can be tabulated."""
    counts_by_round = {
        survey_round: ops.approximate_distinct(df)
        for survey_round, df in inputs.load_all_respondents(spark, data_dir).items()
    }
    return ops.stack_tables(counts_by_round, "survey_round")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw answer per residence type."""
    return ops.group_mean(
        inputs.load_respondents(spark, data_dir, 9), "aftjbyc", ["domicil"]
    )


MEANS_BY_RESIDENCE_SQL = """
SELECT domicil, count(*) AS n_rows, count(aftjbyc) AS n, avg(aftjbyc) AS mean
FROM survey_round9 GROUP BY ALL
"""


def group_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw answer per residence type with 95% CIs, to find types to merge."""
    complete_df = ops.complete_cases(
        inputs.load_respondents(spark, data_dir), ["aftjbyc", "domicil"]
    )
    return ops.group_mean(complete_df, "aftjbyc", ["domicil"], interval=True).drop(
        "n_rows"
    )
