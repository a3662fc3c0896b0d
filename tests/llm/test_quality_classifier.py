"""Test the CRF against brute-force enumeration of label sequences and on held-out documents."""

from __future__ import annotations

import random
import string
from itertools import pairwise, product

import numpy as np
import pytest

from tallyfit.llm import line_crf
from tallyfit.llm.line_crf import (
    LinearChainCRF,
    predict_marginals,
    negative_log_likelihood,
)
from tallyfit.llm.quality_classifier import fit_line_classifier, score_quality
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    create_documents_df,
    junk,
    generate_text,
    words_of,
)

RNG = np.random.default_rng(1)
OFFSETS = np.array([0, 4, 4, 5, 11])
FEATURES = RNG.normal(size=(11, 3))
LABELS = RNG.integers(0, 2, 11)
PARAMETERS = RNG.normal(size=7)
MODEL = LinearChainCRF(PARAMETERS[:3], PARAMETERS[3:].reshape(2, 2))
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("segment_items", [1, 2, 3, 64])
def test_marginals_and_loss_match_brute_force_enumeration(monkeypatch, segment_items):
    monkeypatch.setattr(line_crf, "SEGMENT_ITEMS", segment_items)
    expected, loss = [], 0.0
    for start, end in pairwise(OFFSETS):
        emissions = FEATURES[start:end] @ MODEL.weights
        potentials = {
            labels: np.exp(
                emissions @ labels + sum(MODEL.transitions[p] for p in pairwise(labels))
            )
            for labels in product((0, 1), repeat=end - start)
        }
        expected += list(
            np.average(list(potentials), axis=0, weights=list(potentials.values()))
        )
        loss -= np.log(potentials[tuple(LABELS[start:end])] / sum(potentials.values()))
    assert predict_marginals(MODEL, FEATURES, OFFSETS) == pytest.approx(expected)
    assert negative_log_likelihood(PARAMETERS, FEATURES, LABELS, OFFSETS)[
        0
    ] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    def loss_and_grad(parameters):
        return negative_log_likelihood(parameters, FEATURES, LABELS, OFFSETS)

    numerical_grad = [
        (loss_and_grad(PARAMETERS + h)[0] - loss_and_grad(PARAMETERS - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(7)
    ]
    assert loss_and_grad(PARAMETERS)[1] == pytest.approx(numerical_grad, abs=1e-6)


def generate_labelled_examples(seed, n):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(n)]
    return [
        generate_text(rng, rng.randint(30, 300)) if is_good else junk(rng)
        for is_good in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_examples(1, 200)
    label_rows = [
        *enumerate(labels),
        (0, labels[0]),
        (1, None),
        (None, 1),
        (200, 1),
        (999, 0),
    ]
    docs_df = create_documents_df(spark, [*texts, None])
    return fit_line_classifier(
        docs_df.union(docs_df),
        create_df(spark, LABELS_SCHEMA, label_rows),
        max_documents=150,
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = generate_labelled_examples(2, 200)
    scores = [
        row["score"]
        for row in collect_sorted_records(
            score_quality(create_documents_df(spark, texts), model)
        )
    ]
    assert np.mean((np.array(scores) >= 0.5) == labels) >= 0.98


def test_score_is_fraction_of_text_in_good_lines_for_long_document(spark, model):
    rng = random.Random(3)
    good_text = generate_text(rng, 60_000)
    bad_text = "\n".join(junk(rng) for _ in range(200))
    (row,) = collect_sorted_records(
        score_quality(create_documents_df(spark, [f"{good_text}\n\n{bad_text}"]), model)
    )
    line_sizes = [len(line.encode()) for line in row["text"].split("\n") if line]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=line_sizes)
    )
    assert row["score"] == pytest.approx(len(good_text) / len(row["text"]), abs=0.05)


def score_by_enumeration(text, model):
    lines = [line for line in text.split("\n") if line]
    line_features = []
    line_sizes = [len(line.encode()) for line in lines]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>{}[]=_~^\\",
    )
    for i, (line, size) in enumerate(zip(lines, line_sizes)):
        tokens = words_of(line) or [""]
        length_features = (
            np.log(
                [size / 100, (size / len(tokens) / 6) ** 2, len(text.encode()) / 1000]
            )
            / 2
        )
        repetition_features = [
            2 - 2 * len(set(tokens)) / len(tokens),
            line in lines[:i],
        ]
        char_features = [
            4 * (sum(map(line.count, char_class)) / size) ** 0.5
            for char_class in char_classes
        ]
        line_features.append(
            [
                1,
                *length_features,
                *repetition_features,
                line[-1] in ".!?\"'",
                *char_features,
            ]
        )
    padded = np.pad(line_features, [(1, 1), (0, 0)])
    emissions = np.hstack([line_features, padded[:-2], padded[2:]]) @ model.weights
    label_sequences = list(product((0, 1), repeat=len(lines)))
    log_potentials = [
        emissions @ seq + sum(model.transitions[p] for p in pairwise(seq))
        for seq in label_sequences
    ]
    return np.average(
        np.average(label_sequences, axis=0, weights=np.exp(log_potentials)),
        weights=line_sizes,
    )


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(4)
    lines = [
        generate(rng)[:40].replace("\n", " ")
        for generate in [junk, lambda r: generate_text(r, 9)] * 4
    ]
    texts = [
        "\n".join(rng.choices([*lines, " ", "42 42!"], k=n % 7 + 1)) for n in range(30)
    ]
    expected = [
        (doc_id, score_by_enumeration(text, model)) for doc_id, text in enumerate(texts)
    ]
    scores_df = score_quality(create_documents_df(spark, texts), model).select(
        "doc_id", "score"
    )
    assert_rows_equal(scores_df, expected, tolerance=1e-4)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = create_df(
        spark,
        "text string, score string",
        [(text, "x") for text in EDGE_CASE_TEXTS * 2],
    )
    scores = [row["score"] for row in score_quality(docs_df, model).collect()]
    assert scores[:2] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_empty_inputs(spark, model):
    assert_rows_equal(score_quality(create_documents_df(spark, []), model), [])
    untrained_model = fit_line_classifier(
        create_documents_df(spark, ["text"]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        score_quality(create_documents_df(spark, ["a\nb"]), untrained_model).select(
            "score"
        ),
        [(0.5,)],
    )
