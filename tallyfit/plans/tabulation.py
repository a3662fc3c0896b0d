"""Queries that count respondents in one-way and two-way tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyfit import operators as ops
from tallyfit.functions import whole_number
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RECODED_SQL
from tallyfit.study.coding import CONTROL_COLS, OUTCOME_COL, ROUND_3


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw answer counts and cumulative percentages, with and without missing values."""
    return ops.frequency(inputs.load_respondents(spark, data_dir), "aftjbyc")


ANSWER_FREQUENCY_SQL = """
SELECT aftjbyc, n, 100.0 * n / sum(n) OVER () AS pct,
       100.0 * sum(n) OVER so_far / sum(n) OVER () AS cum_pct,
       100.0 * valid / sum(valid) OVER () AS valid_pct,
       CASE WHEN valid > 0 THEN 100.0 * sum(valid) OVER so_far / sum(valid) OVER () END
           AS valid_cum_pct
FROM (SELECT aftjbyc, count(*) AS n, nullif(count(aftjbyc), 0) AS valid
      FROM survey_round3 GROUP BY ALL)
WINDOW so_far AS (ORDER BY aftjbyc NULLS LAST)
"""


def frequency_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency tables for all control variables in one scan."""
    frequencies_df = ops.frequencies(inputs.recoded(spark, data_dir), CONTROL_COLS)
    return frequencies_df.drop("valid_pct", "valid_cum_pct")


_CONTROLS_SQL = f"""{RECODED_SQL}, controls AS (
    FROM (SELECT trad_family, child, geschlecht, alter_gr, bildung, urban FROM recoded3)
    UNPIVOT INCLUDE NULLS (level FOR factor IN (child, geschlecht, alter_gr, bildung, urban))
)"""

CONTROL_FREQUENCIES_SQL = f"""{_CONTROLS_SQL}
SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY factor) AS pct,
       100.0 * sum(n) OVER (PARTITION BY factor ORDER BY level NULLS LAST)
           / sum(n) OVER (PARTITION BY factor) AS cum_pct
FROM (SELECT factor, level, count(*) AS n FROM controls GROUP BY ALL)
"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest ages with their band and count, for spot-checking the binning."""
    age_counts_df = ops.count_by(
        inputs.load_respondents(spark, data_dir), [whole_number("age").alias("alter")]
    )
    binned_df = ops.recode(
        age_counts_df, [replace(ROUND_3.rules["alter_gr"], source="alter")]
    )
    return ops.first_rows(binned_df.select("alter", "alter_gr", "n"), ["alter"], 20)


LOWEST_AGES_SQL = f"""{RECODED_SQL}
SELECT (row_number() OVER (ORDER BY "alter" NULLS LAST))::INT AS row_no, "alter",
       CASE WHEN "alter" IS NOT NULL THEN min(alter_gr) END AS alter_gr, count(*) AS n
FROM recoded3 GROUP BY "alter" ORDER BY row_no LIMIT 20
"""


def crosstab_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the raw answer by education, with row, column and grand totals."""
    return ops.crosstab_totals(
        inputs.load_respondents(spark, data_dir), "aftjbyc", "edulvla"
    )


COUNTS_WITH_TOTALS_SQL = """
SELECT 'cell' AS kind, aftjbyc, edulvla, count(*) AS n FROM survey_round3 GROUP BY ALL
UNION ALL SELECT 'row_total', aftjbyc, NULL, count(*) FROM survey_round3 GROUP BY aftjbyc
UNION ALL SELECT 'column_total', NULL, edulvla, count(*) FROM survey_round3 GROUP BY edulvla
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM survey_round3
"""


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the raw answer by education, with column, row and cell percentages."""
    crosstab_df = ops.crosstab(
        inputs.load_respondents(spark, data_dir, 9), "aftjbyc", "eisced"
    )
    return crosstab_df.select(
        "aftjbyc", "eisced", "n", "col_pct", "row_pct", "cell_pct", "valid_col_pct"
    )


CROSS_PERCENTAGES_SQL = """
SELECT aftjbyc, eisced, n,
       100.0 * n / sum(n) OVER (PARTITION BY eisced) AS col_pct,
       100.0 * n / sum(n) OVER (PARTITION BY aftjbyc) AS row_pct,
       100.0 * n / sum(n) OVER () AS cell_pct,
       100.0 * valid / sum(valid) OVER (PARTITION BY eisced) AS valid_col_pct
FROM (SELECT aftjbyc, eisced, count(*) AS n,
             CASE WHEN aftjbyc IS NOT NULL AND eisced IS NOT NULL THEN count(*) END AS valid
      FROM survey_round9 GROUP BY aftjbyc, eisced)
"""


def crosstab_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the outcome by each control in one scan, with rounded column percentages."""
    return ops.crosstabs(
        inputs.recoded(spark, data_dir), OUTCOME_COL, CONTROL_COLS, decimals=1
    )


OUTCOME_BY_CONTROLS_SQL = f"""{_CONTROLS_SQL}, tenths AS (
    SELECT factor, level, trad_family, count(*) AS n,
           sum(n) OVER (PARTITION BY factor, level) AS total,
           1000 * n // total AS whole, 2 * (1000 * n % total) AS twice_rest
    FROM controls GROUP BY factor, level, trad_family
)
SELECT factor, level, trad_family, n,
       (whole + (twice_rest > total OR twice_rest = total AND whole % 2 = 1)::INT) / 10 AS pct
FROM tenths
"""


def pivot_wider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents per country and raw answer, pivoted to one column per education code."""
    education_codes = ["1", "2", "3", "4", "5"]
    counts_df = ops.count_by(
        inputs.load_respondents(spark, data_dir),
        [
            "cntry",
            "aftjbyc",
            expr("IF(edulvla NOT BETWEEN 1 AND 5, 0, edulvla) AS code"),
        ],
    )
    labelled_df = counts_df.withColumn(
        "code", expr("IF(code = 0, 'other', string(code))")
    )
    levels = [*education_codes, "other", None]
    return ops.widen(
        labelled_df, ["cntry", "aftjbyc"], "code", ["n"], levels, "edulvla_{level}"
    )


WIDE_COUNTS_SQL = """
SELECT cntry, aftjbyc,
       nullif(count(*) FILTER (edulvla = 1), 0) AS edulvla_1,
       nullif(count(*) FILTER (edulvla = 2), 0) AS edulvla_2,
       nullif(count(*) FILTER (edulvla = 3), 0) AS edulvla_3,
       nullif(count(*) FILTER (edulvla = 4), 0) AS edulvla_4,
       nullif(count(*) FILTER (edulvla = 5), 0) AS edulvla_5,
       nullif(count(*) FILTER (edulvla NOT BETWEEN 1 AND 5), 0) AS edulvla_other,
       nullif(count(*) FILTER (edulvla IS NULL), 0) AS edulvla_missing
FROM survey_round3 GROUP BY ALL
"""
