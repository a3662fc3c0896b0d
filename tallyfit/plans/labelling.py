"""Queries that use the dictionary of variable and value labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import operators as ops
from tallyfit import sources
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RESPONDENT_KEY
from tallyfit.session import run_concurrently, new_work_folder
from tallyfit.study.coding import CODING_SCHEMES


def as_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode four coded columns to their labels; missing and undeclared codes become NULL."""
    columns = ["aftjbyc", "edulvla", "domicil", "mnactic"]
    df = inputs.with_value_labels(spark, data_dir, 3, [*RESPONDENT_KEY, *columns])
    for column in columns:
        df = ops.as_factor(df, column)
    return ops.decode(df, columns).drop(*columns)


_LEVELS_SQL = """
WITH levels AS (
    SELECT survey_round, var_name, value_code AS code,
           coalesce(value_label, value_code::VARCHAR) AS label,
           (row_number() OVER (PARTITION BY survey_round, var_name ORDER BY sort_order, value_code)
            - 1)::INT AS place
    FROM value_labels WHERE NOT is_missing
)
"""

ANSWER_LABELS_SQL = f"""{_LEVELS_SQL}
SELECT idno, cntry, a.label AS aftjbyc_label, e.label AS edulvla_label, d.label AS domicil_label,
       m.label AS mnactic_label
FROM survey_round3
LEFT JOIN levels a ON a.survey_round = 3 AND a.var_name = 'aftjbyc' AND a.code = aftjbyc
LEFT JOIN levels e ON e.survey_round = 3 AND e.var_name = 'edulvla' AND e.code = edulvla
LEFT JOIN levels d ON d.survey_round = 3 AND d.var_name = 'domicil' AND d.code = domicil
LEFT JOIN levels m ON m.survey_round = 3 AND m.var_name = 'mnactic' AND m.code = mnactic
"""


def factor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two labelled columns as both stored codes and positions in the declared level order."""
    df = inputs.with_value_labels(
        spark, data_dir, 9, [*RESPONDENT_KEY, "eisced", "mnactic"]
    )
    return df.select(
        *RESPONDENT_KEY,
        "eisced",
        ops.level_position(ops.as_factor(df, "eisced"), "eisced").alias(
            "eisced_position"
        ),
        "mnactic",
        ops.level_position(ops.as_factor(df, "mnactic"), "mnactic").alias(
            "mnactic_position"
        ),
    )


LEVEL_POSITIONS_SQL = f"""{_LEVELS_SQL}
SELECT idno, cntry, eisced, e.place AS eisced_position, mnactic, m.place AS mnactic_position
FROM survey_round9
LEFT JOIN levels e ON e.survey_round = 9 AND e.var_name = 'eisced' AND e.code = eisced
LEFT JOIN levels m ON m.survey_round = 9 AND m.var_name = 'mnactic' AND m.code = mnactic
"""


def label_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both respondent tables with their labels, then read back and summarise the labels."""
    output_dir = new_work_folder(spark, "labelled")

    def write_and_describe(round_number: int) -> DataFrame:
        path = sources.table_path(output_dir, f"survey_round{round_number}")
        sources.write_results(
            inputs.with_all_labels(spark, data_dir, round_number), path
        )
        return ops.describe_labels(spark.read.parquet(path))

    label_summaries = run_concurrently(spark, write_and_describe, CODING_SCHEMES)
    return ops.stack_tables(dict(zip(CODING_SCHEMES, label_summaries)), "survey_round")


COLUMN_LABELS_SQL = """
WITH stored AS (
    SELECT 3 AS survey_round, column_name AS var_name,
           (SELECT count(*) FROM survey_round3) AS n_rows
    FROM (DESCRIBE survey_round3)
    UNION ALL
    SELECT 9, column_name, (SELECT count(*) FROM survey_round9) FROM (DESCRIBE survey_round9)
)
SELECT survey_round, var_name, var_label, count(value_code)::INT AS n_codes,
       coalesce(string_agg(value_code || '=' || coalesce(value_label, ''), '; '
                           ORDER BY sort_order, value_code), '') AS code_list,
       n_rows
FROM stored
LEFT JOIN variable_labels USING (survey_round, var_name)
LEFT JOIN value_labels USING (survey_round, var_name)
GROUP BY ALL
"""


def order_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers by main activity in declared level order, then country and respondent ID."""
    columns = ["mnactic", "cntry", "idno"]
    df = inputs.with_value_labels(spark, data_dir, 3, columns)
    return ops.number_rows(ops.as_factor(df, "mnactic", keep_others=True), columns)


NUMBERED_BY_LEVEL_SQL = f"""{_LEVELS_SQL}
SELECT row_number() OVER (ORDER BY place NULLS LAST, mnactic NULLS LAST, cntry NULLS LAST,
                                   idno NULLS LAST) AS row_no,
       mnactic, cntry, idno
FROM survey_round3
LEFT JOIN levels ON survey_round = 3 AND var_name = 'mnactic' AND code = mnactic
"""


def undeclared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and countries for each code that the dictionary omits or marks as missing."""
    codes_by_round = {
        round_number: ops.undeclared_codes(
            inputs.with_value_labels(spark, data_dir, round_number), "cntry"
        )
        for round_number in CODING_SCHEMES
    }
    return ops.stack_tables(codes_by_round, "survey_round").withColumnRenamed(
        "n_groups", "n_countries"
    )


UNDECLARED_CODES_SQL = """
WITH stored AS (
    SELECT 3 AS survey_round, * FROM (
        UNPIVOT (SELECT cntry, COLUMNS('^(aftjbyc|icsbfm|gndr|edulvla|domicil|chldhm)$'),
                        COLUMNS('^(bthcld|mnactic|item..)$') FROM survey_round3)
        ON COLUMNS(* EXCLUDE cntry) INTO NAME var_name VALUE value_code)
    UNION ALL
    SELECT 9, * FROM (
        UNPIVOT (SELECT cntry, COLUMNS('^(aftjbyc|admge|gndr|agea|eisced|domicil)$'),
                        COLUMNS('^(bthcld|mnactic|item..)$') FROM survey_round9)
        ON COLUMNS(* EXCLUDE cntry) INTO NAME var_name VALUE value_code)
)
SELECT survey_round, var_name, value_code,
       CASE WHEN is_missing THEN 'missing_code' ELSE 'undeclared' END AS problem,
       count(*) AS n, count(DISTINCT cntry) AS n_countries
FROM (FROM stored SEMI JOIN value_labels USING (survey_round, var_name))
LEFT JOIN value_labels USING (survey_round, var_name, value_code)
WHERE is_missing IS NOT FALSE
GROUP BY ALL
"""


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw predictors: labels, ranges, counts, and either frequencies or percentiles."""
    columns = CODING_SCHEMES[3].profiled
    return ops.codebook(inputs.with_all_labels(spark, data_dir, 3, columns), columns)


# Append an all-NULL row so that every variable appears in the result even if the table is empty.
CODEBOOK_SQL = """
WITH long AS (
    SELECT var_name, CASE WHEN isfinite(v) THEN v END AS v
    FROM (SELECT COLUMNS('^(gndr|age|edulvla|domicil|bthcld)$')::DOUBLE
          FROM (FROM survey_round3 UNION ALL BY NAME SELECT NULL AS age))
    UNPIVOT INCLUDE NULLS (v FOR var_name IN (gndr, age, edulvla, domicil, bthcld))
), overview AS (
    SELECT var_name, count(*) - 1 - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
           min(v) AS min_value, max(v) AS max_value, count(v) AS n,
           list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted
    FROM long GROUP BY ALL
), entries AS (
    SELECT var_name, 'count' AS entry, v AS point, count(*)::DOUBLE AS amount
    FROM long
    WHERE v IS NOT NULL AND var_name IN (SELECT var_name FROM overview WHERE n_distinct <= 9)
    GROUP BY ALL
    UNION ALL
    SELECT var_name, 'percentile', p,
           CASE WHEN n * p % 100 = 0 THEN (sorted[n * p // 100] + sorted[n * p // 100 + 1]) / 2
                ELSE sorted[n * p // 100 + 1] END
    FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS p FROM overview WHERE n_distinct > 9)
    UNION ALL
    SELECT var_name, 'none', NULL, NULL FROM overview WHERE n = 0
)
SELECT e.*, value_label, var_label, n_missing, n_distinct, min_value, max_value
FROM entries e
JOIN overview o ON o.var_name = e.var_name
LEFT JOIN variable_labels l ON l.survey_round = 3 AND l.var_name = e.var_name
LEFT JOIN value_labels c
    ON c.survey_round = 3 AND c.var_name = e.var_name AND entry = 'count' AND value_code = point
"""
