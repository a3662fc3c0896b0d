"""Test that CLI commands write their output and leave no temporary files. Chat data is synthetic."""

from __future__ import annotations

import os

import pytest

from tallyfit.llm.cli import main
from tallyfit.session import get_shared_folder
from tests.helpers import assert_rows_equal, create_df
from tests.llm.test_conversation_trie import TURNS_SCHEMA


def run(spark, command, folder):
    files_before = set(os.listdir(get_shared_folder(spark)))
    main([command, "--input", str(folder), "--output", str(folder / "result")])
    assert set(os.listdir(get_shared_folder(spark))) == files_before
    return spark.read.parquet(str(folder / "result"))


def test_prefix_trie_writes_nodes_with_text(spark, tmp_path):
    rows = [
        (1, 0, "user", "hi there"),
        (2, 0, "user", "hi there"),
        (2, 1, "bot", "hello"),
    ]
    create_df(spark, TURNS_SCHEMA, rows).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    nodes_df = run(spark, "prefix-trie", tmp_path).select(
        "depth", "text", "n_convs", "saved_tokens"
    )
    assert_rows_equal(
        nodes_df, [(0, None, 2, 2), (1, "hi there", 2, 2), (2, "hello", 1, 0)]
    )


def test_collocations_writes_output(spark, tmp_path):
    docs_df = create_df(
        spark, "doc_id bigint, text string, lang string", [(1, "San Juan. " * 10, "es")]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        run(spark, "collocations", tmp_path).select("phrase", "a"), [("san juan", 10)]
    )


def test_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    (tmp_path / "result").write_text("earlier")
    with pytest.raises(SystemExit, match="1"):
        run(spark, "near-duplicates", tmp_path)
    assert "already exists" in capsys.readouterr().err
    assert (tmp_path / "result").read_text() == "earlier"
