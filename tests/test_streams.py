"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfit import streaming
from tallyfit.errors import StorageError
from tallyfit.session import run_concurrently
from tallyfit.sources.folder import Folder
from tallyfit.study import fieldwork
from tallyfit.study.coding import ROUND_9
from tallyfit.study.schemas import interview_schema
from tests import made_up
from tests.helpers import assert_rows_equal, create_df, collect_rows

INTERVIEWS = made_up.convert_to_round_9(made_up.awkward_interviews(5))
SCHEMA = interview_schema(9)
STREAMING_TABLE_JOBS = [
    fieldwork.keep_distribution,
    fieldwork.keep_daily_sample_size,
    fieldwork.keep_interaction_model,
    fieldwork.keep_latest_respondents,
]


@pytest.fixture
def crashing_commits(monkeypatch):
    """Fail the second commit just before its manifest is written, and its retry just after."""
    original_create_text = Folder.create_text
    call_counter = count(1)

    def create_or_crash(folder, name, text):
        call_number = next(call_counter)
        if call_number != 2:
            original_create_text(folder, name, text)
        if call_number in (2, 3):
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(Folder, "create_text", create_or_crash)


def run_incremental_and_single_batch(
    spark, folder, records, schema, start_query, crashes
):
    """Process three files incrementally with restarts, then as one batch; return both output paths."""

    def process_available(output_name, files_per_batch=1):
        stream_df = streaming.read_stream(
            spark, f"{folder}/in", schema, files_per_batch
        )
        start_query(stream_df, f"{folder}/{output_name}").awaitTermination()

    for part in (0, 1):
        made_up.write_parquet(
            records[part::3], schema, folder / "in" / f"{part}.parquet"
        )
    for _ in range(crashes):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            process_available("pieces")
    process_available("pieces")
    made_up.write_parquet(records[2::3], schema, folder / "in" / "2.parquet")
    process_available("pieces")
    process_available("pieces")
    process_available("whole", files_per_batch=None)
    return f"{folder}/pieces", f"{folder}/whole"


@pytest.mark.usefixtures("crashing_commits")
@pytest.mark.parametrize("job", STREAMING_TABLE_JOBS, ids=lambda job: job.__name__)
def test_stored_tables_recover_from_commit_failures(spark, tmp_path, job):
    incremental_path, single_batch_path = run_incremental_and_single_batch(
        spark,
        tmp_path,
        INTERVIEWS,
        SCHEMA,
        lambda rows, output_path: job(rows, ROUND_9, output_path),
        crashes=2,
    )
    expected = collect_rows(streaming.stored_table(spark, single_batch_path))
    assert_rows_equal(streaming.stored_table(spark, incremental_path), expected)
    if job is fieldwork.keep_latest_respondents:
        null_key_count = sum(
            r["cntry"] is None or r["idno"] is None for r in INTERVIEWS
        )
        assert (
            spark.read.parquet(f"{incremental_path}/without_key").count()
            == null_key_count
            > 0
        )


def test_append_only_analytic_sample_resumes_after_restart(spark, tmp_path):
    def start_query(rows, output_path):
        return fieldwork.keep_analytic_sample(rows, ROUND_9, output_path)

    output_paths = run_incremental_and_single_batch(
        spark, tmp_path, INTERVIEWS, SCHEMA, start_query, crashes=0
    )
    incremental_df, single_batch_df = (
        spark.read.parquet(streaming.table_folder(path)) for path in output_paths
    )
    assert_rows_equal(incremental_df, collect_rows(single_batch_df))


def test_small_state_caps_shuffle_partitions_without_changing_session_conf(
    spark, tmp_path
):
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.set(partitions_key, 5_000)
    made_up.write_parquet(INTERVIEWS, SCHEMA, tmp_path / "in.parquet")
    interviews_df = streaming.read_stream(session, f"{tmp_path}/in.parquet", SCHEMA)

    def start_query(output_name):
        return fieldwork.keep_daily_sample_size(
            interviews_df, ROUND_9, f"{tmp_path}/{output_name}"
        )

    for query in run_concurrently(session, start_query, ["first", "second"]):
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions <= 64
    assert session.conf.get(partitions_key) == "5000"


def test_running_stream_picks_up_new_files(spark, tmp_path):
    made_up.write_parquet(INTERVIEWS[:100], SCHEMA, tmp_path / "in" / "first.parquet")
    made_up.write_parquet(INTERVIEWS[100:], SCHEMA, tmp_path / "second.parquet")
    interviews_df = streaming.read_stream(spark, f"{tmp_path}/in", SCHEMA)
    output_path = f"{tmp_path}/out"
    query = fieldwork.keep_daily_sample_size(
        interviews_df, ROUND_9, output_path, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "in" / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    total_df = streaming.stored_table(spark, output_path).selectExpr("sum(n_rows)")
    assert_rows_equal(total_df, [(len(INTERVIEWS),)])


SUM_BY_KEY = streaming.MergeRule(["k"], newest_by=["increment"], summed=["v"])


def add(spark, table, batch_id, rows):
    updates_df = create_df(spark, "k int, v long", rows).selectExpr(
        "*", f"{batch_id} AS increment"
    )
    table.upsert(updates_df, batch_id, SUM_BY_KEY)


def count_stored_rows_by_increment(folder):
    """Count rows in the remaining data files, grouped by the increment (batch ID) that wrote them."""
    counts = Counter()
    for file in folder.glob("data/*/*.parquet"):
        counts[int(file.parent.name)] += pq.read_metadata(file).num_rows
    return counts


def test_sparse_upserts_avoid_full_rewrite_across_restarts(spark, tmp_path):
    expected = Counter(range(40_000))
    add(spark, streaming.StoredTable(spark, str(tmp_path)), 0, expected.items())
    for batch_id in range(1, 11):
        updates = Counter(range(batch_id, 40_000, 100))
        table = streaming.StoredTable(spark, str(tmp_path))
        add(spark, table, batch_id, updates.items())
        expected += updates
    assert_rows_equal(table.read().select("k", "v"), expected.items())
    assert count_stored_rows_by_increment(tmp_path) == {
        0: 40_000,
        **dict.fromkeys(range(1, 11), 400),
        9: 3_600,
    }
    assert table.superseded() == [
        f"{tmp_path}/data/{old_batch_id:012d}" for old_batch_id in range(1, 9)
    ]


def test_run_removes_only_its_own_superseded_files(spark, tmp_path):
    streaming.StoredTable(spark, str(tmp_path)).replace(spark.range(1), 0)
    table = streaming.StoredTable(spark, str(tmp_path))
    for batch_id in (1, 2, 3, 4):
        table.replace(spark.range(batch_id), batch_id)
    assert count_stored_rows_by_increment(tmp_path) == {0: 1, 3: 3, 4: 4}
    assert table.read().count() == 4


def test_upsert_skips_replayed_batch_and_rejects_older_batch(spark, tmp_path):
    table = streaming.StoredTable(spark, str(tmp_path))
    for batch_id, rows in ((0, [(1, 1)]), (1, []), (2, [(1, 1)]), (2, [(1, 1)])):
        add(spark, table, batch_id, rows)
    assert_rows_equal(table.read(), [(1, 2, 2)])
    with pytest.raises(StorageError, match="ahead of its stream"):
        add(spark, table, 0, [(5, 5)])


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(StorageError):
        streaming.stored_table(spark, str(tmp_path))
