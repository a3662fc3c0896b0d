"""Test URL parsing, rule matching and held-out classifier accuracy. All URLs are synthetic."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from tallyfit.llm.url_examples import generate_seed_urls
from tallyfit.llm.url_filter import (
    evaluate_on_held_out_hosts,
    fit_url_model,
    classify_urls,
)
from tests.helpers import assert_rows_equal, create_df, get_physical_plan, collect_rows
from tests.llm.corpora import generate_word

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        host = generate_word(rng)
        path = generate_word(rng)
        blocked = rng.random() < 0.3
        if blocked and rng.random() < 0.5:
            host += rng.choice(["-casino", "jackpot"])
        elif blocked:
            path += "/cheap-pills"
        yield f"https://{host}.example/{path}/{rng.randrange(999)}?q={generate_word(rng)}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(1, 500), (None, True), ("http://a.example/", None)]
    return fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, rows), max_urls=400)


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, model):
    result_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(2, 300)),
        model,
        {},
    )
    assert result_df.filter("blocked = (verdict = 'block')").count() >= 294
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_scores_match_dense_logistic_regression_fitted_by_newton_method(spark):
    rows = sorted(set(generate_labelled_urls(3, 150)))
    n_train = 100
    n_buckets = 256
    ngrams = [
        (row_index, part, f"^{text}$"[pos : pos + size])
        for row_index, (url, _) in enumerate(rows)
        for part, text in zip(["host", "path"], urlsplit(url)[1:3])
        for size in (3, 4, 5)
        for pos in range(len(text) + 3 - size)
    ]
    ngrams_df = create_df(spark, "row int, part string, gram string", ngrams)
    features = np.zeros((len(rows), n_buckets + 1))
    features[:, -1] = 1
    for row_index, ngram_hash in collect_rows(
        ngrams_df.selectExpr("row", "hash(part, gram)")
    ):
        features[row_index, ngram_hash % n_buckets] = 1
    x_train = features[:n_train]
    y_train = np.array([blocked for _, blocked in rows[:n_train]])
    weights = np.zeros(n_buckets + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x_train.T @ (probs - y_train) + weights)

    trained_model = fit_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, rows[:n_train]), n_buckets=n_buckets
    )
    result_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, rows), trained_model, {}
    ).select("url", "block_probability")
    expected = zip(dict(rows), 1 / (1 + np.exp(-features @ weights)))
    assert dict(collect_rows(result_df)) == pytest.approx(dict(expected), abs=1e-3)


def test_model_trained_on_seed_urls_generalises_to_held_out_hosts(spark):
    n_urls, precision, recall = evaluate_on_held_out_hosts(
        generate_seed_urls(spark)
    ).first()
    assert n_urls > 400 and precision > 0.95 and recall > 0.9


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "é" * 200_000
    expected = [
        (
            "http://WWW.Example.NET/en/1?x=/de/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "http://casino.example.org/fr/#top",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://example.net?to=/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://Ü.Net:80/a://b\nc", "Ü.net:80", "/a://b\nc", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = create_df(
        spark,
        "url string, host int, rule int, gram int",
        [(r[0], 1, 2, 3) for r in expected],
    )
    assert_rows_equal(
        classify_urls(pages_df, model, RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert_rows_equal(
        classify_urls(create_df(spark, "url string", []), model, RULES), []
    )
    untrained_model = fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, []))
    result_df = classify_urls(
        create_df(spark, "url string", ["http://a.example/"]), untrained_model, {}
    )
    assert_rows_equal(
        result_df.select("block_probability", "verdict"), [(0.5, "allow")]
    )


def test_rejects_rule_with_unknown_verdict(spark, model):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(create_df(spark, "url string", []), model, {"net/": "maybe"})
