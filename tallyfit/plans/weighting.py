"""Queries on survey weights: totals, shares, and the weighted answer distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import models, sources
from tallyfit import operators as ops
from tallyfit.functions import weight_or_zero
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RECODED_SQL, RESPONDENT_KEY
from tallyfit.session import checkpointed, run_concurrently, new_work_folder
from tallyfit.study.coding import CODING_SCHEMES, OUTCOME_COL, ROUND_COL, WEIGHT_COL

_ANSWER_LABEL = f"{OUTCOME_COL}_label AS answer_label"
_ANSWER_LABEL_SQL = "['sehr dafür', 'dafür', 'unentschieden', 'dagegen', 'sehr dagegen'][trad_family + 1]"


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent with the total weight of their country."""
    weight = weight_or_zero(WEIGHT_COL).alias("weight")
    df = inputs.load_respondents(spark, data_dir).select(*RESPONDENT_KEY, weight)
    return ops.group_total(df, "weight", ["cntry"])


COUNTRY_WEIGHT_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, coalesce(w, 0) AS weight, sum(weight) OVER (PARTITION BY cntry) AS total
FROM recoded3
"""


def group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each respondent's weight as a percentage of their interviewer's total."""
    weight = weight_or_zero(WEIGHT_COL).alias("weight")
    df = inputs.load_respondents(spark, data_dir).select(
        *RESPONDENT_KEY, "intnum", weight
    )
    return ops.group_share(df, "weight", ["intnum"])


SHARE_OF_INTERVIEWER_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, intnum, coalesce(w, 0) AS weight,
       100 * weight / nullif(sum(weight) OVER (PARTITION BY intnum), 0) AS pct
FROM recoded3
"""


def weighted_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights by answer and treatment in the analytic sample."""
    sample_df = inputs.analytic_sample(spark, data_dir)
    return ops.weighted_total(sample_df, WEIGHT_COL, [OUTCOME_COL, "treatment"]).drop(
        "weight_squares"
    )


WEIGHT_SUMS_SQL = f"""{RECODED_SQL}
SELECT trad_family, treatment, count(*) AS n, count(w) AS n_weighted,
       coalesce(sum(w), 0) AS weight_sum
FROM sample3 GROUP BY ALL
"""


def reshape_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weighted answer table to weight sum, total and percentage columns per treatment."""
    totals_df = weighted_total(spark, data_dir).filter("treatment IS NOT NULL")
    long_df = ops.with_shares(totals_df, ["treatment"]).selectExpr(
        OUTCOME_COL, "treatment", "weight_sum AS n", "total", "pct"
    )
    return ops.widen(
        long_df,
        [OUTCOME_COL],
        "treatment",
        ["n", "total", "pct"],
        naming="{value}{level}",
    )


WIDE_WEIGHT_SUMS_SQL = f"""{RECODED_SQL}, long AS (
    SELECT trad_family, treatment, coalesce(sum(w), 0) AS n,
           sum(n) OVER (PARTITION BY treatment) AS total, 100 * n / nullif(total, 0) AS pct
    FROM sample3 GROUP BY trad_family, treatment
)
SELECT trad_family, a.n AS n0, a.total AS total0, a.pct AS pct0,
       b.n AS n1, b.total AS total1, b.pct AS pct1
FROM (FROM long WHERE treatment = 0) a FULL JOIN (FROM long WHERE treatment = 1) b
USING (trad_family)
"""


def weighted_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted and unweighted answer percentages within each treatment group."""
    sample_df = inputs.analytic_sample(spark, data_dir)
    crosstab_df = ops.crosstab(
        sample_df, OUTCOME_COL, "treatment", weight=WEIGHT_COL, missing=False
    )
    pct_exprs = ["col_pct AS pct", "unweighted_col_pct AS unweighted_pct"]
    return crosstab_df.selectExpr(
        OUTCOME_COL, "treatment", "n", "weighted_n", *pct_exprs
    )


WEIGHTED_PERCENTAGES_SQL = f"""{RECODED_SQL}
SELECT trad_family, treatment, n, weight * sum(n) OVER () / sum(weight) OVER () AS weighted_n,
       100 * weight / sum(weight) OVER (PARTITION BY treatment) AS pct,
       100.0 * n / sum(n) OVER (PARTITION BY treatment) AS unweighted_pct
FROM (SELECT trad_family, treatment, count(*) AS n, sum(w) AS weight
      FROM sample3 WHERE treatment IS NOT NULL AND w IS NOT NULL GROUP BY ALL)
"""


def survey_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted answer shares per treatment, with design-based standard errors and 95% CIs."""
    sample_df = inputs.analytic_sample(spark, data_dir)
    return ops.survey_proportion(sample_df, OUTCOME_COL, ["treatment"], WEIGHT_COL)


def distribution_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for weighted answers by round and treatment (sex of the person judged)."""
    columns = [OUTCOME_COL, "treatment", WEIGHT_COL]
    sample_df = inputs.union_rounds(spark, data_dir, inputs.analytic_sample, columns)
    shares_df = ops.survey_proportion(
        sample_df, OUTCOME_COL, [ROUND_COL, "treatment"], WEIGHT_COL
    )
    return models.distribution_chart(shares_df, OUTCOME_COL, "treatment").selectExpr(
        ROUND_COL,
        "treatment",
        OUTCOME_COL,
        "treatment_label",
        _ANSWER_LABEL,
        "pct",
        "bar_position",
    )


DISTRIBUTION_BARS_SQL = f"""{RECODED_SQL}
SELECT survey_round, treatment, trad_family, ['Mann', 'Frau'][treatment + 1] AS treatment_label,
       {_ANSWER_LABEL_SQL} AS answer_label,
       100 * sum(w) / sum(sum(w)) OVER (PARTITION BY survey_round, treatment) AS pct,
       trad_family + [-0.2, 0.2][treatment + 1]::DOUBLE AS bar_position
FROM recoded WHERE insample AND treatment IS NOT NULL AND w IS NOT NULL
GROUP BY survey_round, treatment, trad_family
"""


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's answer distribution as Parquet and CSV, and read both outputs back.

    After the initial write, the latest survey round is rewritten on its own to simulate a
    correction. This overwrites its partition and leaves the other partition unchanged.
    """
    columns = ["cntry", "treatment", OUTCOME_COL, WEIGHT_COL]
    df = inputs.union_rounds(spark, data_dir, inputs.recoded, columns)
    complete_df = ops.complete_cases(df, ["treatment", OUTCOME_COL])
    group_cols = [ROUND_COL, "cntry", "treatment"]
    shares_df = ops.decode(
        ops.survey_proportion(complete_df, OUTCOME_COL, group_cols, WEIGHT_COL),
        [OUTCOME_COL],
    )
    result_df = checkpointed(
        shares_df.selectExpr(*group_cols, OUTCOME_COL, _ANSWER_LABEL, "n", "pct")
    )
    output_dir = new_work_folder(spark, "results")

    def write_and_read_back(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        for batch_df in (
            result_df,
            result_df.filter(f"{ROUND_COL} = {max(CODING_SCHEMES)}"),
        ):
            sources.write_results(batch_df, path, file_format, [ROUND_COL])
        return sources.read_results(spark, path, result_df.schema, file_format)

    formats = ["parquet", "csv"]
    dfs_by_format = dict(
        zip(formats, run_concurrently(spark, write_and_read_back, formats))
    )
    return ops.stack_tables(dfs_by_format, "file_format")


PUBLISHED_DISTRIBUTION_SQL = f"""{RECODED_SQL}
SELECT unnest(['parquet', 'csv']) AS file_format, * FROM (
    SELECT survey_round, cntry, treatment, trad_family, {_ANSWER_LABEL_SQL} AS answer_label,
           count(*) AS n,
           100 * sum(w) / sum(sum(w)) OVER (PARTITION BY survey_round, cntry, treatment) AS pct
    FROM recoded WHERE trad_family + treatment + w IS NOT NULL
    GROUP BY survey_round, cntry, treatment, trad_family
)
"""
