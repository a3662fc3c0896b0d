"""Tests on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tallyfit import operators as ops
from tallyfit import streaming
from tallyfit.operators import describe
from tallyfit.study import fieldwork
from tallyfit.study.coding import ROUND_9
from tallyfit.study.schemas import interview_schema
from tallyfit.variables import ValueLabel, Variable
from tests.helpers import INF, NAN, assert_rows_equal, create_df, get_physical_plan
from tests.made_up import START_TIME, write_parquet


def test_distinguishes_undeclared_codes_from_missing_codes(spark):
    rows = [(1, "a"), (None, "a"), (6, "a"), (6, "a"), (6, "b"), (8, None), (8, "b")]
    answer = Variable(
        "answer", dictionary=(ValueLabel(1, "yes"), ValueLabel(8, "unsure", True))
    )
    result_df = ops.undeclared_codes(
        ops.annotate(create_df(spark, "answer int, land string", rows), [answer]),
        "land",
    )
    assert_rows_equal(
        result_df,
        [("answer", 6, "undeclared", 3, 2), ("answer", 8, "missing_code", 2, 1)],
    )


def test_first_rows_follow_factor_level_order_with_nulls_last(spark):
    df = ops.as_factor(
        create_df(spark, "x int", [None, 1, 2, 3, 3, None]), "x", [3, 1, 2]
    )
    assert_rows_equal(
        ops.first_rows(df, ["x"], 5), [(1, 3), (2, 3), (3, 1), (4, 2), (5, None)]
    )


def test_summaries_use_only_finite_values(spark):
    rows = [
        (2.0, 7, None),
        (4.0, None, None),
        (9.0, None, None),
        (NAN, None, None),
        (INF, None, None),
    ]
    summary_df = ops.summarize(
        create_df(spark, "a double, b int, c int", rows), ["a", "b", "c"]
    )
    expected = [
        ("a", 3, 5, 13**0.5, 2, 9),
        ("b", 1, 7, None, 7, 7),
        ("c", 0, None, None, None, None),
    ]
    assert_rows_equal(summary_df, expected)


def test_sketches_of_skewed_blocks_merge_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(describe, "SPLITS_PER_BLOCK", 2)
    df = spark.range(0, 90_000, numPartitions=3).union(
        spark.range(90_000, 100_000, numPartitions=7)
    )
    quartiles_df = ops.approximate_quartiles(df, ["id"])
    distinct_counts_df = ops.approximate_distinct(df)
    assert quartiles_df.first()[1:] == pytest.approx(
        (100_000, 25_000, 50_000, 75_000), abs=100
    )
    assert abs(distinct_counts_df.first().n_distinct - 100_000) < 3_000
    assert "Coalesce" not in get_physical_plan(quartiles_df) + get_physical_plan(
        distinct_counts_df
    )
    assert_rows_equal(ops.approximate_distinct(df.limit(0)), [("id", 0, 0, 0)])
    assert_rows_equal(
        ops.approximate_quartiles(df.limit(0), ["id"]), [("id", 0, None, None, None)]
    )


def run_streaming_job(spark, folder, job, batches):
    for batch_id, records in enumerate(batches):
        write_parquet(
            records, interview_schema(9), folder / "in" / f"{batch_id}.parquet"
        )
    interviews_df = streaming.read_stream(spark, f"{folder}/in", interview_schema(9), 1)
    job(interviews_df, ROUND_9, f"{folder}/out").awaitTermination()
    return streaming.stored_table(spark, f"{folder}/out")


def test_record_is_late_only_when_delay_exceeds_one_week(spark, tmp_path):
    delays = [
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
        timedelta(hours=-1),
    ]
    records = [
        {"cntry": "AT", "interviewed_at": START_TIME, "received_at": START_TIME + d}
        for d in delays
    ]
    counts_df = run_streaming_job(
        spark, tmp_path, fieldwork.keep_daily_sample_size, [records]
    )
    assert_rows_equal(counts_df, [("AT", START_TIME.date(), 3, 0, 1)])


def test_latest_record_ties_break_by_highest_answer_then_highest_ballot_group(
    spark, tmp_path
):
    def make_record(idno, day_offset, answer, ballot_group):
        received_at = START_TIME + timedelta(days=day_offset)
        return {
            "cntry": "AT",
            "idno": idno,
            "received_at": received_at,
            "aftjbyc": answer,
            "admge": ballot_group,
        }

    first_batch = [
        make_record(1, 1, None, None),
        make_record(2, 0, 4, 1),
        make_record(3, 0, 2, 1),
        make_record(4, 0, None, 2),
    ]
    second_batch = [
        make_record(1, 0, 5, 2),
        make_record(2, 0, 3, 2),
        make_record(3, 0, 2, 2),
        make_record(4, 0, 1, None),
    ]
    latest_df = run_streaming_job(
        spark, tmp_path, fieldwork.keep_latest_respondents, [first_batch, second_batch]
    )
    expected = [(1, None, None, 2), (2, 4, 1, 2), (3, 2, 2, 2), (4, 1, None, 2)]
    assert_rows_equal(
        latest_df.select("idno", "aftjbyc", "admge", "n_received"), expected
    )
