"""Test that the partitioned Katz model matches a dict-based reference and its probabilities sum to 1."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm.katz_model import (
    FALLBACK_DISCOUNT,
    fit_katz_model,
    good_turing_discounts,
)
from tallyfit.llm.katz_scoring import compute_katz_scores
from tallyfit.llm.support import routing
from tallyfit.llm.support.arrays import Ragged
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    create_documents_df,
    lower_ascii,
    generate_text,
    words_of,
)

RNG = random.Random(1)
TRAINING_TEXTS = [
    *(generate_text(RNG, RNG.randint(1, 150)) for _ in range(60)),
    "la " * 3_000,
    *EDGE_CASE_TEXTS,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[55:],
    *(generate_text(RNG, 40) for _ in range(10)),
    "unheard of",
    generate_text(RNG, 30_000),
]


def tokens_of(text):
    return [None, *words_of(lower_ascii(text)), None]


def build_reference_spelling_model(vocabulary):
    """Return a function giving a word's probability, conditional on it being out of vocabulary."""
    bigram_counts = Counter(
        pair for word in vocabulary for pair in pairwise(f" {word} ".encode())
    )
    context_counts = Counter(first for first, _ in bigram_counts.elements())

    def spelling_prob(word):
        # There are 224 possible byte values in a word, and the word can end after any of them.
        bigrams = pairwise(f" {word} ".encode())
        return math.prod(
            (bigram_counts[a, b] + 1) / (context_counts[a] + 224 + (a != 32))
            for a, b in bigrams
        )

    oov_mass = 1 - sum(map(spelling_prob, vocabulary))
    return lambda word: spelling_prob(word) / oov_mass


def build_reference_katz_model(texts, order):
    """Return a function giving the probability of an n-gram's last token under Katz backoff."""
    counts_by_context = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        for end in range(1, len(tokens)):
            for start in range(max(end - order + 1, 0), end + 1):
                counts_by_context[tuple(tokens[start:end])][tokens[end]] += 1
    count_of_counts = Counter(
        (len(c), count)
        for c, counts in counts_by_context.items()
        for count in counts.values()
    )

    oov_prob = build_reference_spelling_model(set(counts_by_context[()]) - {None})

    def discount_count(context_len, count):
        if count > 5 or not count_of_counts[context_len, 1]:
            return count - FALLBACK_DISCOUNT
        cutoff_ratio = (
            6 * count_of_counts[context_len, 6] / count_of_counts[context_len, 1]
        )
        good_turing_count = (
            (count + 1)
            * count_of_counts[context_len, count + 1]
            / count_of_counts[context_len, count]
        )
        adjusted_count = (good_turing_count - count * cutoff_ratio) / (1 - cutoff_ratio)
        return (
            adjusted_count if 0 < adjusted_count < count else count - FALLBACK_DISCOUNT
        )

    @cache
    def observed_probs(context):
        counts = counts_by_context[context]
        return {
            token: discount_count(len(context), n) / counts.total()
            for token, n in counts.items()
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = sum(
            probability((*context[1:], token))
            for token in observed_probs(context)
            if context
        )
        return (1 - sum(observed_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram):
        context = ngram[:-1]
        if ngram[-1] in observed_probs(context):
            return observed_probs(context)[ngram[-1]]
        return backoff_weight(context) * (
            probability(ngram[1:]) if context else oov_prob(ngram[-1])
        )

    return probability


def compute_reference_score(text, probability, order):
    tokens = tokens_of(text)
    ngrams = (
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    )
    return sum(math.log10(probability(ngram)) for ngram in ngrams)


@pytest.fixture(scope="module")
def model(spark):
    return fit_katz_model(
        create_documents_df(spark, TRAINING_TEXTS), order=3, shard_bytes=6_000
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_katz_backoff(spark, model, order):
    probability = build_reference_katz_model(TRAINING_TEXTS, order)
    expected = [
        (i, compute_reference_score(text, probability, order))
        for i, text in enumerate(SCORING_TEXTS)
    ]
    scores_df = compute_katz_scores(
        create_documents_df(spark, SCORING_TEXTS), model.up_to(order), block_bytes=5_000
    )
    assert_rows_equal(scores_df.select("doc_id", "score"), expected)


def test_multi_hop_routing_preserves_model_and_scores(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 3)
    multi_hop_model = fit_katz_model(
        create_documents_df(spark, TRAINING_TEXTS).repartition(4), shard_bytes=6_000
    )
    probability = build_reference_katz_model(TRAINING_TEXTS, 2)
    expected = [
        (i, compute_reference_score(text, probability, 2))
        for i, text in enumerate(SCORING_TEXTS)
    ]
    assert_rows_equal(
        compute_katz_scores(
            create_documents_df(spark, SCORING_TEXTS), multi_hop_model
        ).select("doc_id", "score"),
        expected,
    )


def test_conditional_probabilities_sum_to_one(model):
    counts = {(): model.levels[0].n_tokens}
    log_probs = {}
    log_backoffs = {}
    for level in model.levels:
        for shard in range(level.n_shards):
            ngrams = [
                tuple(ngram.split(b" "))
                for ngram in level.column(shard, "gram").to_pylist()
            ]
            shard_counts = level.column(shard, "count").to_numpy()
            counts.update(zip(ngrams, shard_counts))
            log_probs.update(
                zip(
                    ngrams,
                    level.log_probs(shard_counts, [counts[g[:-1]] for g in ngrams]),
                )
            )
            if level.order < 3:
                log_backoffs.update(
                    zip(ngrams, level.column(shard, "log_backoff").to_pylist())
                )

    def probability(ngram):
        if ngram in log_probs:
            return 10 ** log_probs[ngram]
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else model.levels[0].left_over
        )
        return 10 ** log_backoffs.get(ngram[:-1], 0) * lower_order_prob

    tokens = [ngram[0] for ngram in log_probs if len(ngram) == 1] + [
        "all unknown words"
    ]
    fixed_contexts = [
        (),
        (b"\n",),
        (b"the",),
        (b"la", b"la"),
        (b"of", b"the"),
        (b"?", b"a"),
    ]
    for context in fixed_contexts + random.Random(1).sample(sorted(log_backoffs), 200):
        total = sum(probability((*context, token)) for token in tokens)
        assert total == pytest.approx(1, abs=1e-12)


def test_oov_probabilities_sum_to_leftover_mass(model):
    transitions = 10 ** model.spelling.log_probs.reshape(256, 256)
    boundary_byte = ord(" ")
    non_terminal = transitions * (np.arange(256) != boundary_byte)
    assert np.linalg.solve(np.eye(256) - non_terminal, transitions[:, boundary_byte])[
        boundary_byte
    ] == pytest.approx(1)
    vocabulary = pa.array(
        {word for text in TRAINING_TEXTS for word in words_of(lower_ascii(text))}
    )
    spelling_log_probs = model.spelling.scores(Ragged.from_arrow(vocabulary))
    scale = 10 ** (model.unknown_log_probs(vocabulary) - spelling_log_probs)
    assert scale * (1 - np.sum(10**spelling_log_probs)) == pytest.approx(
        model.levels[0].left_over
    )


def test_gibberish_scores_below_all_held_out_prose(spark, model):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    texts = [generate_text(rng, 200) for _ in range(20)] + [
        "".join(rng.choices(letters, k=1_000))
    ]
    scores = collect_sorted_records(
        compute_katz_scores(create_documents_df(spark, texts), model)
    )
    *held_out, gibberish = (row["score"] / row["n_tokens"] for row in scores)
    assert gibberish < 2 * min(held_out)


def test_good_turing_discounts_match_hand_computed_values():
    discounts = good_turing_discounts({1: 100, 2: 30, 3: 10}, max_count=2)
    assert discounts == pytest.approx(
        [1 - 0.3 / 0.7, 2 * (1 - 0.2 / 0.7), FALLBACK_DISCOUNT]
    )
    assert good_turing_discounts({2: 7}, max_count=2) == (FALLBACK_DISCOUNT,) * 3


def test_baseline_uses_add_one_smoothing(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text)[1:])
    expected = []
    for doc_id, text in enumerate(SCORING_TEXTS):
        token_counts = [counts[token] for token in tokens_of(text)[1:]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), score)
        )
    assert_rows_equal(
        compute_katz_scores(create_documents_df(spark, SCORING_TEXTS), model).drop(
            "score"
        ),
        expected,
    )


def test_sums_scores_per_doc_id_and_ignores_other_columns(spark, model):
    rows = [(1, "the la", "x"), (1, "the la", "x"), (None, "the la", None)]
    row_score = compute_reference_score(
        "the la", build_reference_katz_model(TRAINING_TEXTS, 2), 2
    )
    docs_df = create_df(spark, "doc_id bigint, text string, score string", rows)
    scores_df = compute_katz_scores(docs_df, model.up_to(2))
    assert_rows_equal(
        scores_df.select("doc_id", "score"), [(1, 2 * row_score), (None, row_score)]
    )


def test_empty_inputs(spark, model):
    assert_rows_equal(
        compute_katz_scores(create_documents_df(spark, []), model.up_to(2)), []
    )
    empty_model = fit_katz_model(create_documents_df(spark, []))
    scores_df = compute_katz_scores(
        create_documents_df(spark, ["any words", None]), empty_model
    )
    spelling_log_prob = math.log10(
        math.prod(map(build_reference_spelling_model([]), ["any", "words"]))
    )
    assert_rows_equal(
        scores_df, [(0, 3, 0, 0.0, spelling_log_prob), (1, 1, 0, 0.0, 0.0)]
    )
