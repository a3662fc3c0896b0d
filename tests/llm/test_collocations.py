"""Test stripe-based collocation scoring against a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from tallyfit.llm.collocations import best_collocations, score_collocations
from tallyfit.llm.support import routing
from tallyfit.llm.support.ranking import top_n_per_group
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    generate_texts_with_duplicates,
)

SCHEMA = "lang string, text string"


def brute_force_collocations(rows, max_words=3, min_count=10):
    """Return the expected (language, rank, phrase, a, l, r, n, score) rows."""
    counts_by_lang, results = defaultdict(Counter), []
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for size in range(1, max_words + 1):
                ngrams = (
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        n = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase, a in freq.items() if len(phrase) > 1 and a >= min_count
        }
        subsumed = {
            longer[start : start + size]
            for longer in candidates
            for size in range(2, len(longer))
            for start in range(len(longer) - size + 1)
            if 100 * freq[longer] >= 50 * freq[longer[start : start + size]]
        }
        scored = []
        for phrase in candidates - subsumed:
            a, splits = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * a * a // (split[0] * split[1])
            )
            scored.append(
                (" ".join(phrase), a, left, right, n, 10**6 * a * a // (left * right))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return results


def generate_corpus(seed):
    rng = random.Random(seed)
    delimiter_text = (
        "New York.new\tyork,NEW york; new york: a!a? a\x0ba\x0ca\ra\na ｚ 😀 É é " * 12
    )
    texts = [
        *generate_texts_with_duplicates(seed, 60),
        *EDGE_CASE_TEXTS * 12,
        delimiter_text,
        generate_text(rng, 40_000),
    ]
    return [
        (rng.choice(["en", "en", "de", None, "und", "", "x y"]), text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "fan_out", "options"),
    [
        (3, 10, 1024, {}),
        (2, 1, 1024, {"chunk_bytes": 30_000, "max_stripe_width": 20}),
        (4, 3, 3, {"chunk_bytes": 20_000, "max_stripe_width": 5}),
    ],
)
def test_matches_brute_force_across_stripe_and_fan_out_settings(
    spark, monkeypatch, max_words, min_count, fan_out, options
):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", fan_out)
    rows = generate_corpus(max_words)
    docs_df = create_df(spark, SCHEMA, rows).repartition(5)
    result_df = best_collocations(
        score_collocations(docs_df, max_words, min_count, **options), 10**6
    )
    assert_rows_equal(result_df, brute_force_collocations(rows, max_words, min_count))


def test_score_is_exact_when_product_overflows_int64(spark):
    docs_df = spark.range(320).selectExpr(
        "'en' AS lang", "repeat('a b. ', 10000) || 'a' AS text"
    )
    a, left = 3_200_000, 3_200_320
    assert 10**6 * a * a > 2**63
    expected = ("en", "a b", a, left, a, a + left, 10**6 * a // left)
    assert_rows_equal(score_collocations(docs_df), [expected])


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "San Juan", "x", "y", 1)] * 10
    docs_df = create_df(spark, f"{SCHEMA}, group string, phrase string, a int", rows)
    assert_rows_equal(
        score_collocations(docs_df), [("und", "san juan", 10, 10, 10, 20, 10**6)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ... ")]])
def test_returns_empty_result_for_input_without_rows_or_words(spark, rows):
    assert_rows_equal(
        best_collocations(score_collocations(create_df(spark, SCHEMA, rows)), 5), []
    )


def test_top_n_per_group_handles_skewed_group_sizes(spark):
    df = spark.range(3_000).selectExpr("id < 3 AS small", "id")
    result_df = top_n_per_group(df, "small", [desc("id")], 5, heat_rows=40)
    expected = [(False, 3_000 - rank, rank) for rank in range(1, 6)]
    assert_rows_equal(result_df, [*expected, (True, 2, 1), (True, 1, 2), (True, 0, 3)])
