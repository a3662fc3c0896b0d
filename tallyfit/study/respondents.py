"""Build the deduplicated respondents table that the analysis requires from all ingested data."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from tallyfit import operators as ops
from tallyfit import sources
from tallyfit.errors import StorageError
from tallyfit.functions import finite
from tallyfit.session import (
    RowCounter,
    cached,
    checkpointed,
    run_concurrently,
    create_local_df,
)
from tallyfit.streaming import MergeRule
from tallyfit.study.coding import (
    CODING_SCHEMES,
    REQUIRED_COLS,
    FACTOR_COLS,
    OUTCOME_COL,
    ROUND_COL,
    WEIGHT_COL,
    CodingScheme,
)
from tallyfit.study.fieldwork import RESPONDENT_KEY
from tallyfit.variables import require_columns

_DEDUP_COUNT_EXPRS = (
    "coalesce(sum(n_records - 1), 0) AS n_superseded",
    "count(*) AS n_kept",
)


def _get_answer_columns(coding: CodingScheme) -> list[str]:
    """Return the source columns to archive, in tie-breaking order."""
    return [*map(coding.source, (OUTCOME_COL, *FACTOR_COLS)), WEIGHT_COL]


def _union_sources(
    interviews_df: DataFrame, latest_files_df: DataFrame, coding: CodingScheme
) -> DataFrame:
    require_columns(
        interviews_df, [*RESPONDENT_KEY, "received_at", *_get_answer_columns(coding)]
    )
    round_files_df = latest_files_df.filter(col(ROUND_COL) == coding.survey_round)
    file_records_df = round_files_df.selectExpr(
        "file_id", "delivered_at AS received_at", "inline(records)"
    )
    answer_cols = (finite(name).alias(name) for name in _get_answer_columns(coding))
    columns = [*RESPONDENT_KEY, "file_id", "received_at", *answer_cols]
    interview_records_df = interviews_df.withColumn("file_id", lit(None).cast("bigint"))
    return interview_records_df.select(columns).union(file_records_df.select(columns))


def _deduplicate_respondents(combined_df: DataFrame, coding: CodingScheme) -> DataFrame:
    merge_rule = MergeRule(
        RESPONDENT_KEY,
        ["received_at", *_get_answer_columns(coding), "file_id"],
        ["n_records"],
    )
    keyed_df = ops.complete_cases(combined_df, RESPONDENT_KEY).selectExpr(
        "*", "1L AS n_records"
    )
    respondents_df = coding.recode(merge_rule.apply(keyed_df))
    return respondents_df.select(
        *(
            *RESPONDENT_KEY,
            "file_id",
            "received_at",
            "n_records",
            OUTCOME_COL,
            *FACTOR_COLS,
            WEIGHT_COL,
        ),
        ops.is_complete(respondents_df, REQUIRED_COLS).alias("in_sample"),
    )


def _reconcile_record_counts(
    input_counter: RowCounter, output_counts: Mapping[str, int]
) -> DataFrame:
    """Check that a survey round's input and output counts match, and return them as one row."""
    counts = {
        "n_pooled": input_counter.count(expected=sum(output_counts.values())),
        **output_counts,
    }
    if counts["n_pooled"] != sum(output_counts.values()):
        raise StorageError(
            f"the records do not add up; did the input change meanwhile? {counts}"
        )
    return create_local_df(
        input_counter.rows.sparkSession, [counts], dict.fromkeys(counts, pa.int64())
    )


def build_archive(
    interviews: Mapping[int, DataFrame], files_df: DataFrame, output_dir: str
) -> DataFrame:
    """Union each survey round's interviews with its latest files and deduplicate by respondent.

    Keeps the most recently received record, breaking ties by highest answer values, then by highest
    ``file_id``. Writes four tables under ``output_dir``, partitioned by survey round: the recoded
    and labelled ``respondents`` (also returned), ``without_key`` for records with a missing key,
    ``unreadable_files``, and ``account``, an audit table of input, rejected, superseded and kept
    record counts. A rerun overwrites the given rounds.
    """
    answer_cols = dict.fromkeys(
        name
        for round_num in interviews
        for name in _get_answer_columns(CODING_SCHEMES[round_num])
    )
    schema = ", ".join(
        ["cntry string", "idno bigint", *(f"{name} double" for name in answer_cols)]
    )
    round_files_df = files_df.filter(col(ROUND_COL).isin(*interviews))
    with cached(sources.decode_files(round_files_df, records=schema)) as decoded_df:
        file_metadata_df = checkpointed(decoded_df.drop("records"))
        sources.list_unreadable(
            file_metadata_df, list(interviews), f"{output_dir}/unreadable_files"
        )
        latest_files_df = sources.newest_editions(decoded_df, file_metadata_df)
        combined_dfs = {
            n: _union_sources(df, latest_files_df, CODING_SCHEMES[n])
            for n, df in interviews.items()
        }
        input_counters = {
            round_num: RowCounter(df) for round_num, df in combined_dfs.items()
        }
        dedup_metrics = {round_num: Observation() for round_num in combined_dfs}
        deduped_dfs = {}
        for round_num, counter in input_counters.items():
            latest_df = _deduplicate_respondents(
                counter.rows, CODING_SCHEMES[round_num]
            )
            deduped_dfs[round_num] = latest_df.observe(
                dedup_metrics[round_num], *map(expr, _DEDUP_COUNT_EXPRS)
            )
        respondents_df = sources.write_partitions(
            deduped_dfs, f"{output_dir}/respondents", ROUND_COL
        )

        def write_rejects_and_reconcile(round_num: int) -> DataFrame:
            combined_df = combined_dfs[round_num]
            reject_metrics = Observation()
            path = sources.partition_path(
                f"{output_dir}/without_key", survey_round=round_num
            )
            rejected_df = combined_df.filter(
                ~ops.is_complete(combined_df, RESPONDENT_KEY)
            )
            sources.write_results(
                rejected_df.observe(reject_metrics, expr("count(*) AS n_set_apart")),
                path,
            )
            return _reconcile_record_counts(
                input_counters[round_num],
                reject_metrics.get | dedup_metrics[round_num].get,
            )

        audit_dfs = dict(
            zip(
                combined_dfs,
                run_concurrently(
                    files_df.sparkSession, write_rejects_and_reconcile, combined_dfs
                ),
            )
        )
        sources.write_partitions(audit_dfs, f"{output_dir}/account", ROUND_COL)
    return respondents_df
