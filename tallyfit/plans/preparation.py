"""Queries that select, recode and harmonise respondents."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit import models
from tallyfit import operators as ops
from tallyfit.functions import finite, whole_number
from tallyfit.plans import inputs
from tallyfit.plans.inputs import RECODED_SQL, RESPONDENT_KEY
from tallyfit.session import new_work_folder
from tallyfit.study import archive
from tallyfit.study.coding import (
    BINARY_OUTCOME_COL,
    CODING_SCHEMES,
    REQUIRED_COLS,
    FACTOR_COLS,
    TARGET_COUNTRY,
    INTERACTION_MODEL,
    OUTCOME_COL,
    RETIRED_CODE,
    ROUND_3,
    ROUND_3_KEPT_CODES,
    WEIGHT_COL,
)


def filter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select men in the target country, filtering on a string value and on a factor label."""
    country_df = ops.keep_level(
        inputs.recoded(spark, data_dir), "cntry", TARGET_COUNTRY
    )
    return ops.keep_level(country_df, "geschlecht", "Mann").select(
        *RESPONDENT_KEY,
        "geschlecht",
        "aftjbyc",
        "icsbfm",
        "edulvla",
        "domicil",
        "chldhm",
        "bthcld",
    )


MEN_OF_HOME_COUNTRY_SQL = """
SELECT idno, cntry, 0 AS geschlecht, aftjbyc, icsbfm, edulvla, domicil, chldhm, bthcld
FROM survey_round3 WHERE cntry = 'AT' AND gndr = 1
"""


def exclude_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude retired respondents, once dropping and once keeping rows with a NULL main activity."""
    df = inputs.load_respondents(spark, data_dir).select(*RESPONDENT_KEY, "mnactic")
    is_retired = col("mnactic") == RETIRED_CODE
    filtered_by_rule = {
        "drop_unknown": ops.exclude_rows(df, is_retired),
        "keep_unknown": ops.exclude_rows(df, is_retired, keep_unknown=True),
    }
    return ops.stack_tables(filtered_by_rule, "rule")


NOT_RETIRED_SQL = """
SELECT 'drop_unknown' AS rule, idno, cntry, mnactic FROM survey_round3 WHERE mnactic <> 6
UNION ALL
SELECT 'keep_unknown', idno, cntry, mnactic FROM survey_round3 WHERE mnactic IS DISTINCT FROM 6
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the respondent ID and the source columns required by the coding scheme."""
    return inputs.load_respondents(spark, data_dir).select("idno", *ROUND_3.required)


STUDY_COLUMNS_SQL = """
SELECT idno, cntry, aftjbyc, icsbfm, chldhm, gndr, age, edulvla, domicil, bthcld, pspwght
FROM survey_round3
"""


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive chained columns: integer age and its band, and the recoded outcome's numeric score."""
    df = ROUND_3.recode(inputs.load_respondents(spark, data_dir), [OUTCOME_COL])
    df = df.withColumns(
        {
            "alter": whole_number("age"),
            "trad_family_num": ops.level_position(df, OUTCOME_COL),
        }
    )
    df = ops.recode(df, [replace(ROUND_3.rules["alter_gr"], source="alter")])
    return df.select(*RESPONDENT_KEY, "alter", "alter_gr", "trad_family_num")


DERIVED_COLUMNS_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, "alter", CASE WHEN "alter" IS NOT NULL THEN alter_gr END AS alter_gr,
       trad_family AS trad_family_num
FROM recoded3
"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-to-one recodes; unmatched codes become NULL except in the ``_kept`` columns."""
    rule_names = [OUTCOME_COL, "treatment", "geschlecht", "child"]
    rules = [ROUND_3.rules[name] for name in rule_names]
    rules += [
        replace(rule, name=f"{rule.name}_kept", keep_unmatched=True) for rule in rules
    ]
    df = ops.recode(inputs.load_respondents(spark, data_dir), rules)
    return df.select(*RESPONDENT_KEY, *(rule.name for rule in rules))


RECODED_VALUES_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, trad_family, treatment, geschlecht, child,
       coalesce(trad_family, aftjbyc) AS trad_family_kept,
       coalesce(treatment, half) AS treatment_kept,
       coalesce(geschlecht, gndr) AS geschlecht_kept,
       coalesce(child, has_child) AS child_kept
FROM recoded3
"""


def collapse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse education and residence to three categories each, using each round's coding scheme."""
    dfs_by_round = {}
    for round_number, scheme in CODING_SCHEMES.items():
        df = scheme.recode(
            inputs.load_respondents(spark, data_dir, round_number), ["bildung", "urban"]
        )
        education_expr = f"{scheme.source('bildung')} AS education"
        dfs_by_round[round_number] = df.selectExpr(
            *RESPONDENT_KEY, education_expr, "bildung", "domicil", "urban"
        )
    return ops.stack_tables(dfs_by_round, "survey_round")


COLLAPSED_CATEGORIES_SQL = f"""{RECODED_SQL}
SELECT survey_round, idno, cntry, education, bildung, domicil, urban FROM recoded
"""


def bin_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin age into bands, once with an open-ended top band and once with one that ends at 99."""
    bounded_rule = replace(ROUND_3_KEPT_CODES.rules["alter_gr"], name="alter_gr_kept")
    df = ops.recode(
        inputs.load_respondents(spark, data_dir),
        [ROUND_3.rules["alter_gr"], bounded_rule],
    )
    return ops.decode(df, ["alter_gr"]).select(
        *RESPONDENT_KEY,
        whole_number("age").alias("alter"),
        "alter_gr",
        "alter_gr_label",
        col("alter_gr_kept").try_cast("int").alias("alter_gr_kept"),
    )


AGE_BANDS_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, "alter", alter_gr,
       ['15-29 Jahre', '30-44 Jahre', '45-59 Jahre', '>=60 Jahre'][alter_gr + 1] AS alter_gr_label,
       CASE WHEN age >= 100 THEN "alter" ELSE alter_gr END AS alter_gr_kept
FROM recoded3
"""


def dichotomize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the labelled 0/1 disapproval outcome used by the binary models."""
    rule = ROUND_3.rules[BINARY_OUTCOME_COL]
    negative, positive = rule.levels
    answers_df = inputs.load_respondents(spark, data_dir).select(
        *RESPONDENT_KEY, rule.source
    )
    labels = (negative.label, positive.label)
    df = ops.dichotomize(
        answers_df, rule.source, rule.name, positive.values, negative.values, labels
    )
    return ops.decode(df, [rule.name])


BINARY_OUTCOME_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, aftjbyc, trad_family_bin,
       ['nicht dagegen', 'dagegen'][trad_family_bin + 1] AS trad_family_bin_label
FROM recoded3
"""


def mark_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag complete cases for the analytic sample and the full model, without dropping any rows."""
    df = ops.mark_complete(inputs.recoded(spark, data_dir), REQUIRED_COLS, "insample")
    n_missing = ops.missing_in_row(df, [OUTCOME_COL, *FACTOR_COLS])
    return df.select(
        *RESPONDENT_KEY,
        "insample",
        (n_missing == 0).alias("in_model"),
        n_missing.alias("n_missing"),
    )


COMPLETENESS_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, insample, n_missing = 0 AS in_model, CAST(n_missing AS INT) AS n_missing
FROM (
    SELECT *, 7 - list_count([trad_family, treatment, child, geschlecht, alter_gr, bildung, urban])
              AS n_missing
    FROM recoded3
)
"""


def listwise_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytic sample for all countries."""
    return inputs.analytic_sample(spark, data_dir).select(
        *RESPONDENT_KEY,
        OUTCOME_COL,
        BINARY_OUTCOME_COL,
        *FACTOR_COLS,
        finite(WEIGHT_COL).alias(WEIGHT_COL),
    )


ANALYTIC_SAMPLE_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, trad_family, trad_family_bin, treatment, child, geschlecht, alter_gr, bildung,
       urban, finite_weight AS pspwght
FROM sample3
"""


def harmonize_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both survey rounds as one labelled analytic table and read it back."""
    output_dir = new_work_folder(spark, "harmonized")
    return archive.harmonize_rounds(
        inputs.load_all_respondents(spark, data_dir), output_dir
    )


HARMONIZED_SQL = f"""{RECODED_SQL}
SELECT survey_round, idno, cntry, trad_family, trad_family_bin, treatment, child, geschlecht,
       "alter", alter_gr, bildung, urban, finite_weight AS pspwght
FROM recoded
"""


def recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source value and recoded level, flagging unmapped values."""
    rules = [ROUND_3.rules[name] for name in FACTOR_COLS]
    return ops.recode_audit(inputs.load_respondents(spark, data_dir), rules).selectExpr(
        "factor",
        "int(source_value) AS source_value",
        "int(level) AS level",
        "n",
        "unmapped",
    )


RECODE_PAIRS_SQL = f"""{RECODED_SQL}, pairs(factor, source_value, level) AS (
    SELECT 'treatment', half, treatment FROM recoded3
    UNION ALL SELECT 'child', has_child, child FROM recoded3
    UNION ALL SELECT 'geschlecht', gndr, geschlecht FROM recoded3
    UNION ALL SELECT 'alter_gr', "alter", alter_gr FROM recoded3
    UNION ALL SELECT 'bildung', education, bildung FROM recoded3
    UNION ALL SELECT 'urban', domicil, urban FROM recoded3
)
SELECT *, count(*) AS n, source_value IS NOT NULL AND level IS NULL AS unmapped
FROM pairs GROUP BY ALL
"""


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents remaining after each sample filter, per survey round."""
    sizes_by_round = {}
    for round_number in CODING_SCHEMES:
        df = inputs.recoded(spark, data_dir, round_number)
        in_target_country = col("cntry") == TARGET_COUNTRY
        filter_steps = {
            "n_country": in_target_country,
            "n_sample": ops.is_complete(df, REQUIRED_COLS),
            "n_model": ops.is_complete(df, FACTOR_COLS),
        }
        not_retired = in_target_country & (col("mnactic") != RETIRED_CODE)
        sizes_by_round[round_number] = ops.sample_size(
            df, filter_steps, {"n_not_retired": not_retired}
        )
    return ops.stack_tables(sizes_by_round, "survey_round").select(
        "survey_round", "n_loaded", "n_country", "n_not_retired", "n_sample", "n_model"
    )


SAMPLE_SIZES_SQL = f"""{RECODED_SQL}
SELECT survey_round, count(received_at) AS n_loaded,
       count(*) FILTER (cntry = 'AT') AS n_country,
       count(*) FILTER (cntry = 'AT' AND mnactic <> 6) AS n_not_retired,
       count(*) FILTER (cntry = 'AT' AND insample) AS n_sample,
       count(treatment + geschlecht + alter_gr + urban) FILTER (cntry = 'AT' AND insample)
           AS n_model
FROM (VALUES (3), (9)) AS listed(survey_round) LEFT JOIN recoded USING (survey_round)
GROUP BY ALL
"""


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each factor as 0/1 indicators, using its first level as the reference category."""
    return models.design_columns(
        inputs.recoded(spark, data_dir), FACTOR_COLS, keep=RESPONDENT_KEY
    )


INDICATORS_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, treatment AS treatment_1, child AS child_1, geschlecht AS geschlecht_1,
       (alter_gr = 1)::INT AS alter_gr_1, (alter_gr = 2)::INT AS alter_gr_2,
       (alter_gr = 3)::INT AS alter_gr_3,
       (bildung = 1)::INT AS bildung_1, (bildung = 2)::INT AS bildung_2,
       (urban = 1)::INT AS urban_1, (urban = 2)::INT AS urban_2
FROM recoded3
"""


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicators, the treatment-by-child interaction and all interactions with sex."""
    terms = [*INTERACTION_MODEL, *models.cross(FACTOR_COLS, "geschlecht")]
    return models.design_columns(
        inputs.recoded(spark, data_dir), terms, keep=RESPONDENT_KEY
    )


PRODUCT_TERMS_SQL = f"""
SELECT *, treatment_1 * child_1 AS treatment_1_x_child_1,
       COLUMNS('^(treatment|child|alter_gr|bildung|urban)_.$') * geschlecht_1
           AS "\\0_x_geschlecht_1"
FROM ({INDICATORS_SQL})
"""
