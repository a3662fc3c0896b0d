"""Streaming jobs that update the study's tables as interviews and files arrive.

Each job takes a streaming DataFrame and an output directory and returns the running query. When
restarted with the same directory, it resumes from its checkpoint with exactly-once semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tallyfit import models, sources, streaming
from tallyfit import operators as ops
from tallyfit.functions import finite, has_usable_weight, utc_date
from tallyfit.session import cached
from tallyfit.study.coding import (
    REQUIRED_COLS,
    FACTOR_COLS,
    INTERACTION_MODEL,
    OUTCOME_COL,
    WEIGHT_COL,
    CodingScheme,
)
from tallyfit.study.schemas import record_schema

LATE_AFTER_HOURS = 168
RESPONDENT_KEY = ("cntry", "idno")
_LATEST_EDITION_RULE = streaming.MergeRule(
    ["batch_id"], newest_by=["edition", "file_id"]
)


def keep_analytic_sample(
    interviews: DataFrame, coding: CodingScheme, output: str, every: str | None = None
) -> StreamingQuery:
    """Recode the interviews and append those in the analytic sample to a Parquet table."""
    sample_df = coding.analytic_sample(interviews).select(
        "idno",
        "cntry",
        "received_at",
        OUTCOME_COL,
        *FACTOR_COLS,
        finite(WEIGHT_COL).alias(WEIGHT_COL),
    )
    return streaming.append_rows(sample_df, output, every)


def keep_distribution(
    interviews: DataFrame, coding: CodingScheme, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the weighted answer distribution by country and treatment."""
    group_cols = ["cntry", "treatment"]
    sample_df = coding.analytic_sample(interviews).filter("treatment IS NOT NULL")
    totals_df = ops.weighted_total(
        sample_df.filter(has_usable_weight(WEIGHT_COL)),
        WEIGHT_COL,
        [*group_cols, OUTCOME_COL],
    )

    def compute_shares(df: DataFrame) -> DataFrame:
        return ops.with_shares(df, group_cols).select(
            *group_cols, OUTCOME_COL, "n", "weight_sum", "pct"
        )

    return streaming.publish_view(totals_df, output, compute_shares, every)


def keep_daily_sample_size(
    interviews: DataFrame, coding: CodingScheme, output: str, every: str | None = None
) -> StreamingQuery:
    """Count total, analytic-sample and late-arriving records per country and UTC interview date."""
    recoded_df = coding.recode(interviews, REQUIRED_COLS)
    delay_micros_sql = "unix_micros(received_at) - unix_micros(interviewed_at)"
    counts_df = recoded_df.groupBy(
        "cntry", utc_date("interviewed_at").alias("interview_day")
    ).agg(
        expr("count(*) AS n_rows"),
        count_if(ops.is_complete(recoded_df, REQUIRED_COLS)).alias("n_sample"),
        expr(
            f"count_if({delay_micros_sql} > {LATE_AFTER_HOURS * 3600 * 10**6}) AS n_late"
        ),
    )
    return streaming.publish_view(counts_df, output, every=every)


def keep_interaction_model(
    interviews: DataFrame, coding: CodingScheme, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the interaction model's coefficient table, matching a batch fit on all rows so far.

    The streaming state holds counts per answer pattern, so refitting never rereads old interviews.
    """
    model_cols = [OUTCOME_COL, *FACTOR_COLS]
    pattern_counts_df = ops.count_by(coding.model_sample(interviews), model_cols)

    def refit_model(counts_df: DataFrame) -> DataFrame:
        sample = models.tally(counts_df, model_cols, count="n")
        return models.ols(sample, OUTCOME_COL, INTERACTION_MODEL).coefficients()

    return streaming.publish_view(pattern_counts_df, output, refit_model, every)


def keep_latest_respondents(
    interviews: DataFrame, coding: CodingScheme, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest full record for each respondent, with a count of the records received.

    Ties are broken by the higher answer, then the higher raw treatment code, then the remaining
    columns, so the result is independent of arrival order. Records with a null key are quarantined
    under ``without_key``. Deduplication uses the stored table rather than streaming state.
    """
    table = streaming.StoredTable(
        interviews.sparkSession, streaming.table_folder(output)
    )
    ordering_cols = [
        "received_at",
        coding.source(OUTCOME_COL),
        coding.source("treatment"),
    ]
    has_key = ops.is_complete(interviews, RESPONDENT_KEY)
    merge_rule = streaming.MergeRule(
        RESPONDENT_KEY, ordering_cols, summed=["n_received"]
    )

    def upsert_batch(batch_df: DataFrame, increment: int) -> None:
        quarantine_path = sources.partition_path(
            f"{output}/without_key", increment=increment
        )
        with cached(batch_df) as records_df:
            sources.write_results(records_df.filter(~has_key), quarantine_path)
            valid_df = records_df.filter(has_key).selectExpr("*", "1L AS n_received")
            table.upsert(valid_df, increment, merge_rule)

    return streaming.for_each_increment(interviews, output, upsert_batch, every)


def upsert_latest_editions(
    files_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest readable edition of each delivered batch, regardless of arrival order.

    The table has one row per ``batch_id`` with its records nested, so a new edition fully replaces
    the previous one, even if it is empty. Unreadable files are listed under ``unreadable_files``.
    """
    table = streaming.StoredTable(files_df.sparkSession, streaming.table_folder(output))

    def upsert_batch(batch_df: DataFrame, increment: int) -> None:
        unreadable_path = sources.partition_path(
            f"{output}/unreadable_files", increment=increment
        )
        with cached(
            sources.decode_files(batch_df, records=record_schema())
        ) as decoded_df:
            sources.write_results(
                decoded_df.filter("problem IS NOT NULL").drop("records"),
                unreadable_path,
            )
            table.upsert(
                sources.newest_editions(decoded_df), increment, _LATEST_EDITION_RULE
            )

    return streaming.for_each_increment(files_df, output, upsert_batch, every)


def read_current_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by ``upsert_latest_editions``, exploded to one row per record."""
    batches_df = streaming.stored_table(spark, output)
    return sources.explode_records(
        batches_df, ["batch_id", "file_id", "survey_round", "edition"]
    )
