"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. Parsing, rules, features and scores
are all SQL expressions, so classifying a table takes one scan with no shuffle or Python worker.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.support.arrays import lengths_to_run_ids
from tallyfit.llm.support.fitting import logistic, minimise

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 5_000


@dataclass(frozen=True)
class UrlModel:
    """Linear model of the log-odds of blocking: an intercept plus one weight per n-gram bucket."""

    gram_sizes: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first "://" and the ``path`` that follows it.

    The host ends at "/", "?" or "#" and the path at "?" or "#". Without "://" both are empty.
    """
    pattern, text = r"://([^/?#]*)([^?#]*)", coalesce(url, lit(""))
    host, path = (regexp_extract(text, pattern, group) for group in (1, 2))
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _hash_ngrams(gram_sizes: tuple[int, ...], n_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets of ``host`` and ``path``, each wrapped in boundary markers."""
    bucket_exprs = [
        f"""transform(
            regexp_extract_all(concat('^', {part}, '$'), '(?s)(?=(.{{{size}}}))', 1),
            gram -> pmod(hash('{part}', gram), {n_buckets}))"""
        for part in ("host", "path")
        for size in gram_sizes
    ]
    return expr(f"array_distinct(concat({', '.join(bucket_exprs)}))")


def fit_url_model(
    labelled: DataFrame,
    gram_sizes: tuple[int, ...] = (3, 4, 5),
    n_buckets: int = 2**15,
    max_urls: int = MAX_TRAINING_URLS,
    penalty: float = 1.0,
) -> UrlModel:
    """Fit a logistic regression on a table of ``url`` and boolean ``blocked``.

    Training uses the ``max_urls`` distinct rows with the lowest hashes. Rows with a NULL URL or
    label are dropped. With no training rows, every URL scores 0.5 and is allowed.
    """
    examples = labelled.select("url", "blocked").dropna().distinct()
    sample = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_urls)
    parsed = sample.withColumns(parse_host_and_path(col("url")))
    rows = parsed.select("blocked", _hash_ngrams(gram_sizes, n_buckets)).collect()
    labels = np.array([blocked for blocked, _ in rows], float)
    # Model the intercept as an extra bucket present in every URL.
    buckets = np.array(
        [bucket for _, features in rows for bucket in (*features, n_buckets)], np.int64
    )
    row_ids = lengths_to_run_ids(
        np.array([len(features) + 1 for _, features in rows], np.int64)
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(row_ids, weights[buckets], len(labels))
        gradient = np.bincount(
            buckets, (logistic(log_odds) - labels)[row_ids], len(weights)
        )
        return np.logaddexp(0, log_odds).sum() - log_odds @ labels, gradient

    *weights, intercept = minimise(loss, n_buckets + 1, penalty).round(6).tolist()
    return UrlModel(gram_sizes, tuple(weights), intercept)


def _block_probability(model: UrlModel) -> Column:
    # Use one string literal, which Spark constant-folds into an array, instead of one per weight.
    weights = split(lit(",".join(f"{w:g}" for w in model.weights)), ",").cast(
        "array<double>"
    )
    buckets = _hash_ngrams(model.gram_sizes, len(model.weights))

    def log_odds(weight_array: Column) -> Column:
        return aggregate(
            buckets,
            lit(model.intercept),
            lambda acc, bucket: acc + weight_array[bucket],
        )

    # Binding the array to a lambda variable keeps it out of the loop even without constant folding.
    return 1 / (1 + exp(-transform(array(weights), log_odds)[0]))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule and its verdict, breaking ties by longest host."""
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict must be '{ALLOW}' or '{BLOCK}', not {sorted(invalid_verdicts)}"
        )
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]), rule)
    ):
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(
            "." + host.encode().lower().decode()
        )
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        match_exprs.append(
            when(host_matches & col("path").startswith(slash + path), outcome)
        )
    return coalesce(*match_exprs, lit(None).cast("struct<rule string, verdict string>"))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``block_probability`` and ``verdict``.

    ``rules`` maps a host and path prefix, such as "example.com/de/", to "allow" or "block". A rule
    matches its host and all subdomains, and the longest match takes precedence. If none matches,
    ``rule`` is NULL and the URL is blocked if its probability is above 0.5.

    A NULL URL has an empty host and path and is classified by the model. Rows are classified
    independently, including duplicates. Long URLs are scored on all their n-grams, in linear time.
    Existing columns with the output names are replaced, and empty input yields empty output.
    """
    parsed = pages.withColumns(parse_host_and_path(col(quoted(url_column))))
    scored = parsed.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "block_probability": _block_probability(model),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", model_verdict)}
    )


def evaluate_on_held_out_hosts(labelled: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return one row with ``n_urls`` and the blocking ``precision`` and ``recall`` on held-out hosts.

    One in ``n_folds`` hosts is held out with all its URLs and classified by a model trained on the
    rest. Precision is NULL if nothing was blocked, and recall if nothing should have been.
    """
    is_held_out = (
        pmod(xxhash64(parse_host_and_path(col("url"))["host"]), lit(n_folds)) == 0
    )
    examples = labelled.select("url", "blocked").dropna()
    predictions = classify_urls(
        examples.filter(is_held_out), fit_url_model(examples.filter(~is_held_out)), {}
    )
    predicted_block = f"verdict = '{BLOCK}'"
    return predictions.selectExpr(
        "count(*) AS n_urls",
        f"try_divide(count_if(blocked AND {predicted_block}), count_if({predicted_block})) AS precision",
        f"try_divide(count_if(blocked AND {predicted_block}), count_if(blocked)) AS recall",
    )
