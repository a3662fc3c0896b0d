"""Load and prepare the queries' input tables from a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit import operators as ops
from tallyfit.sources import read_table
from tallyfit.study.coding import CODING_SCHEMES, ROUND_COL, VALID_RANGES

RESPONDENT_KEY = ("idno", "cntry")


def load_respondents(
    spark: SparkSession, data_dir: str, survey_round: int = 3
) -> DataFrame:
    """Load the raw interview records of a survey round."""
    return read_table(spark, data_dir, f"survey_round{survey_round}")


def load_all_respondents(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Load the raw interview records of every survey round, keyed by round number."""
    return {
        survey_round: load_respondents(spark, data_dir, survey_round)
        for survey_round in CODING_SCHEMES
    }


def union_rounds(
    spark: SparkSession,
    data_dir: str,
    loader: Callable[..., DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Union the selected columns from ``loader`` across all survey rounds, adding a round column."""
    tables = {
        survey_round: loader(spark, data_dir, survey_round).select(*columns)
        for survey_round in CODING_SCHEMES
    }
    return ops.stack_tables(tables, ROUND_COL)


def recoded(spark: SparkSession, data_dir: str, survey_round: int = 3) -> DataFrame:
    """Load all interview records of a survey round and add the study's factors."""
    return CODING_SCHEMES[survey_round].recode(
        load_respondents(spark, data_dir, survey_round)
    )


def analytic_sample(
    spark: SparkSession, data_dir: str, survey_round: int = 3
) -> DataFrame:
    """Load the recoded records with non-missing outcome, education and child status."""
    return CODING_SCHEMES[survey_round].analytic_sample(
        load_respondents(spark, data_dir, survey_round)
    )


def model_sample(
    spark: SparkSession, data_dir: str, survey_round: int = 3
) -> DataFrame:
    """Load the recoded records with no missing values in the outcome or any factor."""
    return CODING_SCHEMES[survey_round].model_sample(
        load_respondents(spark, data_dir, survey_round)
    )


def load_numeric_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recoded round 3 records whose age and attitude items are all in their valid range."""
    range_checks = (
        f"{name} BETWEEN {low} AND {high}" for name, (low, high) in VALID_RANGES.items()
    )
    return recoded(spark, data_dir).filter(" AND ".join(range_checks))


def with_value_labels(
    spark: SparkSession,
    data_dir: str,
    survey_round: int = 3,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Load the selected columns of a survey round with their value labels attached."""
    respondents_df = load_respondents(spark, data_dir, survey_round).select(*columns)
    value_labels_df = read_table(spark, data_dir, "value_labels").filter(
        f"{ROUND_COL} = {survey_round}"
    )
    return ops.attach_value_labels(respondents_df, value_labels_df)


def with_all_labels(
    spark: SparkSession,
    data_dir: str,
    survey_round: int = 3,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Like ``with_value_labels``, but also attach the variable labels."""
    labelled_df = with_value_labels(spark, data_dir, survey_round, columns)
    variable_labels_df = read_table(spark, data_dir, "variable_labels").filter(
        f"{ROUND_COL} = {survey_round}"
    )
    return ops.attach_variable_labels(labelled_df, variable_labels_df)


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of delivered ``.dta`` files."""
    return read_table(spark, data_dir, "survey_files")


# CTEs shared by most reference queries: ``recoded`` holds both survey rounds, ``recoded3`` only
# round 3, and ``sample3`` its analytic sample. ``w`` is the weight if usable, otherwise NULL.
RECODED_SQL = """
WITH stacked AS (
    SELECT 3 AS survey_round, idno, cntry, aftjbyc, icsbfm AS half, chldhm AS has_child, gndr, age,
           edulvla AS education, domicil, pspwght, mnactic, intnum, interviewed_at, received_at,
           CASE WHEN edulvla IN (1, 2) THEN 0 WHEN edulvla = 3 THEN 1
                WHEN edulvla IN (4, 5) THEN 2 END AS bildung
    FROM survey_round3
    UNION ALL
    SELECT 9, idno, cntry, aftjbyc, admge, bthcld, gndr, agea,
           eisced, domicil, pspwght, mnactic, intnum, interviewed_at, received_at,
           CASE WHEN eisced BETWEEN 1 AND 4 THEN 0 WHEN eisced IN (5, 6) THEN 1
                WHEN eisced IN (7, 8) THEN 2 END
    FROM survey_round9
), recoded AS (
    SELECT *,
           CASE WHEN aftjbyc BETWEEN 1 AND 5 THEN 5 - aftjbyc END AS trad_family,
           CAST(trad_family >= 3 AS INT) AS trad_family_bin,
           CASE half WHEN 2 THEN 0 WHEN 1 THEN 1 END AS treatment,
           CASE has_child WHEN 2 THEN 0 WHEN 1 THEN 1 END AS child,
           CASE gndr WHEN 1 THEN 0 WHEN 2 THEN 1 END AS geschlecht,
           TRY_CAST(trunc(age) AS INT) AS "alter",
           CASE WHEN isfinite(age) THEN CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1
                                             WHEN age < 60 THEN 2 ELSE 3 END END AS alter_gr,
           CASE WHEN domicil = 1 THEN 0 WHEN domicil IN (2, 3) THEN 1
                WHEN domicil IN (4, 5) THEN 2 END AS urban,
           CASE WHEN isfinite(pspwght) THEN pspwght END AS finite_weight,
           CASE WHEN finite_weight > 0 THEN finite_weight END AS w,
           trad_family + bildung + child IS NOT NULL AS insample
    FROM stacked
), recoded3 AS (SELECT * FROM recoded WHERE survey_round = 3
), sample3 AS (SELECT * FROM recoded3 WHERE insample)
"""
