"""Test word-window deduplication against a brute-force set of previously seen windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyfit.llm.substring_dedup import estimate_counts, remove_repeated_windows
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    collect_sorted_records,
    create_documents_df,
    generate_text,
    generate_texts_with_duplicates,
    words_of,
)


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for tokens in map(words_of, texts):
        removed = set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed
        )
        results.append((len(tokens), len(removed), kept_text))
    return results


def collect_results(df):
    return [
        (row["n_words"], row["n_removed"], row["kept_text"])
        for row in collect_sorted_records(df)
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (20, {}),
        (3, {"block_bytes": 4_000}),
        (1, {"block_bytes": 20_000}),
        (7, {"block_bytes": 9_000, "sketch_rows": 1, "counters_per_window": 0.01}),
    ],
)
def test_matches_brute_force_across_block_and_sketch_sizes(spark, window, options):
    texts = generate_texts_with_duplicates(window)
    result_df = remove_repeated_windows(
        create_documents_df(spark, texts), window, **options
    )
    assert collect_results(result_df) == brute_force_dedup(texts, window)


def test_detects_duplicates_at_end_of_long_text(spark):
    long_text = generate_text(random.Random(1), 150_000)
    texts = [long_text[-2_000:], long_text]
    assert collect_results(
        remove_repeated_windows(create_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 20)


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    keys = np.random.default_rng(1).integers(0, 200_000, 50_000).astype(np.uint32)
    counts = Counter(keys.tolist())
    capped_counts = np.array([min(counts[key], 2) for key in keys.tolist()])
    estimates = estimate_counts(keys, np.ones(len(keys), np.uint8), 3, 4)
    assert (estimates >= capped_counts).all()
    assert (estimates[capped_counts == 1] > 1).mean() < 0.02


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c", "x", 1),
        (5, "a b", None, 2),
        (5, "a b", None, 2),
        (9, None, "y", 3),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, block string, n_words int", rows
    )
    result_df = remove_repeated_windows(docs, window=2)
    assert result_df.columns == [
        "doc_id",
        "text",
        "block",
        "n_words",
        "n_removed",
        "kept_text",
    ]
    expected = [
        (None, "a b c", "x", 3, 2, "c"),
        (5, "a b", None, 2, 0, "a b"),
        (5, "a b", None, 2, 2, ""),
        (9, None, "y", 0, 0, ""),
    ]
    assert_rows_equal(result_df, expected)


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_results(remove_repeated_windows(create_documents_df(spark, []))) == []
    )
    assert collect_results(
        remove_repeated_windows(create_documents_df(spark, [None]))
    ) == [(0, 0, "")]


def test_rejects_non_integer_ids(spark):
    with pytest.raises(ValueError, match="integer"):
        remove_repeated_windows(
            create_df(spark, "doc_id string, text string", [("first", "a b")])
        )
