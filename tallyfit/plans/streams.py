"""Queries that stream the latest survey round's interviews and return the resulting output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfit import sources, streaming
from tallyfit.plans.inputs import RECODED_SQL
from tallyfit.session import new_work_folder
from tallyfit.study import fieldwork
from tallyfit.study.coding import ROUND_9, CodingScheme
from tallyfit.study.schemas import interview_schema

StreamJob = Callable[[DataFrame, CodingScheme, str], StreamingQuery]


def _run_available_now(spark: SparkSession, data_dir: str, job: StreamJob) -> str:
    """Run a streaming job over all available interviews and return its output directory."""
    input_path = sources.table_path(data_dir, "survey_round9")
    output_dir = new_work_folder(spark, "stream")
    interviews_df = streaming.read_stream(
        spark, input_path, interview_schema(ROUND_9.survey_round)
    )
    job(interviews_df, ROUND_9, output_dir).awaitTermination()
    return output_dir


def stream_analytic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytic sample incrementally, appending interviews as they arrive."""
    output_dir = _run_available_now(spark, data_dir, fieldwork.keep_analytic_sample)
    return spark.read.parquet(streaming.table_folder(output_dir))


ARRIVED_SAMPLE_SQL = f"""{RECODED_SQL}
SELECT idno, cntry, received_at, trad_family, treatment, child, geschlecht, alter_gr, bildung,
       urban, finite_weight AS pspwght
FROM recoded WHERE survey_round = 9 AND insample
"""


def stream_weighted_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current weighted answer distribution by country and treatment."""
    return streaming.stored_table(
        spark, _run_available_now(spark, data_dir, fieldwork.keep_distribution)
    )


CURRENT_DISTRIBUTION_SQL = f"""{RECODED_SQL}
SELECT cntry, treatment, trad_family, count(*) AS n, sum(w) AS weight_sum,
       100 * weight_sum / sum(weight_sum) OVER (PARTITION BY cntry, treatment) AS pct
FROM recoded WHERE survey_round = 9 AND insample AND treatment + w IS NOT NULL
GROUP BY cntry, treatment, trad_family
"""


def stream_daily_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, in-sample and late-arriving records per country and interview day."""
    output_dir = _run_available_now(spark, data_dir, fieldwork.keep_daily_sample_size)
    return streaming.stored_table(spark, output_dir)


DAILY_SAMPLE_SIZES_SQL = f"""{RECODED_SQL}
SELECT cntry, make_timestamp(epoch_us(interviewed_at))::DATE AS interview_day, count(*) AS n_rows,
       count(*) FILTER (insample) AS n_sample,
       count(*) FILTER (epoch_us(received_at) - epoch_us(interviewed_at) > 168 * 3600000000)
           AS n_late
FROM recoded WHERE survey_round = 9 GROUP BY ALL
"""


def stream_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction model's current coefficient estimates."""
    output_dir = _run_available_now(spark, data_dir, fieldwork.keep_interaction_model)
    return streaming.stored_table(spark, output_dir).select(
        "term", "estimate", "std_error", "n"
    )


def stream_latest_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per respondent from a stream with duplicates and corrections."""
    output_dir = _run_available_now(spark, data_dir, fieldwork.keep_latest_respondents)
    latest_df = streaming.stored_table(spark, output_dir)
    return latest_df.select(
        "cntry", "idno", "received_at", "aftjbyc", "admge", "n_received"
    )


LATEST_RESPONDENTS_SQL = """
SELECT cntry, idno, received_at, aftjbyc, admge,
       count(*) OVER (PARTITION BY cntry, idno) AS n_received
FROM survey_round9 WHERE cntry IS NOT NULL AND idno IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cntry, idno
    ORDER BY received_at DESC, aftjbyc DESC NULLS LAST, admge DESC NULLS LAST
) = 1
"""
