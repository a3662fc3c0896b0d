"""Test that each pipeline stage catches its injected defects and leaves other documents unchanged."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tallyfit.llm import sentencepiece_codec
from tallyfit.session import get_shared_folder
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    collect_sorted_records,
    create_documents_df,
    replace_random_words,
    junk,
    generate_text,
)
from tests.made_up import write_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
# Column names that the stages and their operators use internally.
CONFLICTING_COLS = [
    "document",
    "row",
    "rank",
    "id",
    "block",
    "n_words",
    "n_removed",
    "matches",
    "distance",
]


def run(spark, folder, id_text_pairs, benchmark_items):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "n_chars": len(text or ""),
            "kept": "own",
        }
        for doc_id, text in id_text_pairs
    ]
    write_parquet(rows, DOCUMENTS_SCHEMA, folder / "documents.parquet")
    benchmark_rows = [
        {"item_id": item_id, "text": item}
        for item_id, item in enumerate(benchmark_items)
    ]
    write_parquet(
        benchmark_rows, "item_id bigint, text string", folder / "benchmark.parquet"
    )
    return collect_sorted_records(corpus_pipeline.run(spark, str(folder)))


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = dict(
        enumerate(generate_text(rng, n_words) for n_words in [40_000, *range(150, 200)])
    )
    item = generate_text(rng, 25)
    passage = generate_text(rng, 55)
    surrounding_texts = {
        100
        + i: (generate_text(rng, 80) + delimiter, delimiter + generate_text(rng, 80))
        for i, delimiter in enumerate("é;")
    }
    injected_docs = [
        *((doc_id, passage.join(parts)) for doc_id, parts in surrounding_texts.items()),
        *((110 + i, junk(rng)) for i in range(4)),
        (120, clean_texts[1]),
        (121, replace_random_words(rng, clean_texts[2], 2)),
        (3, clean_texts[3]),
        (None, clean_texts[4]),
        (130, f"{generate_text(rng, 90)} {item} {generate_text(rng, 90)}"),
        (135, f"{generate_text(rng, 20)} {passage}"),
        (140, None),
        (141, ""),
    ]
    existing_dirs = set(os.listdir(get_shared_folder(spark)))
    rows = run(spark, tmp_path, [*injected_docs, *clean_texts.items()], [item, "the"])
    new_dir_prefixes = (
        name.rpartition("-")[0]
        for name in set(os.listdir(get_shared_folder(spark))) - existing_dirs
    )
    assert sorted(new_dir_prefixes) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )
    expected = clean_texts | {
        doc_id: "".join(parts) for doc_id, parts in surrounding_texts.items()
    }
    assert [(row["doc_id"], row["text"]) for row in rows] == list(expected.items())
    for row in rows:
        assert (row["n_chars"], row["source"], row["kept"]) == (
            len(row["text"]),
            None,
            "own",
        )
        assert (
            row["n_tokens"] == len(row["token_ids"]) > 0
            and row["parity"]
            and row["round_trip"]
        )


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []


@pytest.fixture
def odd_rows():
    """Return edge-case rows that the first stage would drop, so later stages never see them in a full run."""
    long_text = generate_text(random.Random(2), 30_000)
    id_text_pairs = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    return [(*row, None, None, None, "own", *CONFLICTING_COLS) for row in id_text_pairs]


def run_single_stage(spark, folder, stage, rows):
    benchmark_rows = [
        {"item_id": 1, "text": generate_text(random.Random(3), 25)},
        {"item_id": None},
    ]
    write_parquet(
        benchmark_rows, "item_id bigint, text string", folder / "benchmark.parquet"
    )
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLS)]
    )
    return stage(spark, create_df(spark, schema, rows), str(folder))


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.keep_usual_documents, [0]),
        (corpus_pipeline.keep_one_of_each_group, [0, 1, 2, 3, 5]),
        (corpus_pipeline.cut_repeated_passages, range(6)),
        (corpus_pipeline.drop_benchmark_leaks, range(6)),
    ],
)
def test_single_stage_leaves_retained_edge_case_rows_unchanged(
    spark, tmp_path, odd_rows, stage, staying
):
    result_df = run_single_stage(spark, tmp_path, stage, odd_rows)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "kept",
        *CONFLICTING_COLS,
    ]
    assert_rows_equal(result_df, [odd_rows[i] for i in staying])


def test_encode_stage_tokenizes_every_row_with_text(spark, tmp_path, odd_rows):
    def encode_with_existing_output_cols(spark, docs_df, folder):
        existing_cols = dict.fromkeys(
            ["n_tokens", "token_ids", "parity", "round_trip"], docs_df["kept"]
        )
        return corpus_pipeline.encode_documents(
            spark, docs_df.withColumns(existing_cols), folder
        )

    encoded_df = run_single_stage(
        spark, tmp_path, encode_with_existing_output_cols, odd_rows
    )
    result_df = encoded_df.selectExpr(
        "doc_id", "n_tokens > 0", "parity AND round_trip", "document"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, bool(text), True, "document") for doc_id, text, *_ in odd_rows],
    )


def test_encode_stage_never_emits_token_ids_that_fail_verification(
    spark, tmp_path, monkeypatch
):
    docs_df = create_documents_df(spark, ["plain words", "Capital Words"])
    baseline = collect_sorted_records(
        corpus_pipeline.encode_documents(spark, docs_df, str(tmp_path))
    )
    # Inject a deliberately faulty encoder.
    faulty_encoder = sentencepiece_codec._load(None)
    faulty_encoder._normaliser = lambda text: " " + text.lower()
    monkeypatch.setattr(sentencepiece_codec, "_load", lambda *_: faulty_encoder)
    actual = collect_sorted_records(
        corpus_pipeline.encode_documents(spark, docs_df, str(tmp_path))
    )
    assert actual == [baseline[0], baseline[1] | {"parity": False}]
