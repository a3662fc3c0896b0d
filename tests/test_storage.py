"""Tests for result storage, the shared checkpoint directory, and fetch row limits."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from unittest.mock import Mock

import pytest

from tallyfit import session, sources
from tallyfit.errors import SizeLimitError, StorageError
from tallyfit.sources.folder import Folder, materialize_with_cleanup
from tests.helpers import assert_rows_equal, create_df

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "AT ",
    " ü",
    "\\N",
    "null",
    '"',
    '""',
    "a,b",
    "x\ny",
    "x\r\ny",
    "\\",
    "#",
]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_is_lossless_and_rerun_overwrites_one_partition(
    spark, tmp_path, file_format
):
    schema = "part int, text string, x double, t timestamp"
    timestamp = datetime(2018, 9, 1, 1, 2, 3, 456_789, timezone.utc)
    initial_rows = [
        (part, text, 1 / 3, timestamp) for part in (3, 9) for text in EDGE_CASE_STRINGS
    ]
    rerun_rows = [(9, "new", None, None)]
    for rows in (initial_rows, rerun_rows):
        df = create_df(spark, schema, rows)
        sources.write_results(df, str(tmp_path), file_format, ["part"])
    saved_df = sources.read_results(spark, str(tmp_path), df.schema, file_format)
    assert_rows_equal(
        saved_df, initial_rows[: len(EDGE_CASE_STRINGS)] + rerun_rows, tolerance=0
    )
    sources.write_results(df, str(tmp_path), file_format, ["part"], replacing=[3, 9])
    assert_rows_equal(
        sources.read_results(spark, str(tmp_path), df.schema, file_format), rerun_rows
    )


def test_partition_path_prevents_path_traversal():
    assert (
        sources.partition_path("/out/", country="../..", n=3)
        == "/out/country=..%2F../n=3"
    )


def test_row_counter_recounts_only_on_count_mismatch(spark, monkeypatch):
    df = create_df(spark, "k int", [1, 1, None])
    monkeypatch.setattr(df, "count", Mock(wraps=df.count))
    counter = session.RowCounter(df)
    counter.rows.distinct().collect()
    assert counter.count(expected=3) == 3 and not df.count.called
    assert counter.count(expected=2) == 3 and df.count.called


def mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_work_folders_use_configured_checkpoint_dir():
    cluster_session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    first = session.new_work_folder(cluster_session, "x")
    second = session.new_work_folder(cluster_session, "x")
    assert first != second and first.startswith("hdfs:///shared/x")
    cluster_session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_cluster_session({}))


def test_with_settings_applies_overrides_in_isolated_session(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(partitions_key)
    isolated_df = session.with_settings(spark.range(3), {partitions_key: 3})
    assert (
        isolated_df.sparkSession.conf.get(partitions_key),
        spark.conf.get(partitions_key),
    ) == ("3", original_value)
    timezone_key = "spark.sql.session.timeZone"
    assert isolated_df.sparkSession.conf.get(timezone_key) == spark.conf.get(
        timezone_key
    )
    assert_rows_equal(session.materialize(isolated_df, "numbers"), [(0,), (1,), (2,)])


def test_fetch_returns_all_rows_or_raises_over_limit(spark):
    assert session.fetch(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(SizeLimitError, match="more than 4 rows"):
        session.fetch(spark.range(5), 4, "rows")


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    existing_df = session.materialize(spark.range(3), "alone-earlier")

    def build_result():
        inner_df = materialize_with_cleanup(
            spark, lambda: session.materialize(existing_df, "alone-step"), "alone-inner"
        )
        return session.materialize(inner_df.selectExpr("id + 1 AS id"), "alone-step")

    assert_rows_equal(
        materialize_with_cleanup(spark, build_result, "alone-result"),
        [(1,), (2,), (3,)],
    )
    remaining_names = [
        name.rpartition("-")[0] for name in os.listdir(session.get_shared_folder(spark))
    ]
    assert sorted(name for name in remaining_names if "alone" in name) == [
        "alone-earlier",
        "alone-result",
    ]


def test_folder_location_resolves_default_filesystem_and_viewfs_mounts(spark, tmp_path):
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.defaultFS", "viewfs://located/")
    viewfs_session.conf.set(
        "fs.viewfs.mounttable.located.link./data", tmp_path.as_uri()
    )
    assert (
        Folder(viewfs_session, "/data/not yet/made").location()
        == f"file:{tmp_path}/not yet/made"
    )
    assert Folder(spark, str(tmp_path)).location() == f"file:{tmp_path}"
