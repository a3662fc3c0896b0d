"""Test text statistics, outlier-robust covariance estimates and quality rules."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyfit.errors import ConvergenceWarning
from tallyfit.llm import quality_rules
from tallyfit.llm.quality_rules import apply_quality_rules, add_text_statistics
from tallyfit.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariances,
)
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    collect_sorted_records,
    create_documents_df,
    replace_random_words,
    junk,
    generate_text,
    generate_texts_with_duplicates,
    words_of,
)

BASE_METRIC_COLS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"


def compute_reference_counts(text):
    tokens = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        *generate_texts_with_duplicates(1),
        *(junk(rng) for _ in range(9)),
        " \n \nx\nx ",
        generate_text(rng, 250_000),
    ]
    stats_df = add_text_statistics(create_documents_df(spark, texts)).select(
        "doc_id", *BASE_METRIC_COLS
    )
    assert_rows_equal(
        stats_df, [(i, *compute_reference_counts(text)) for i, text in enumerate(texts)]
    )


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(*args) for args in ((0.95, 1), (0.975, 6), (0.5, 7))]
    assert actual == pytest.approx([3.8415, 14.4494, 6.3458], abs=1e-4)


def run_reference_c_steps(points, support_fraction, consistency_factor):
    subset = points
    for _ in range(30):
        center = subset.mean(0)
        cov = consistency_factor * np.cov(subset.T, bias=True)
        distances = ((points - center) @ np.linalg.inv(cov) * (points - center)).sum(1)
        subset = points[np.argsort(distances)[: int(support_fraction * len(points))]]
    return center, cov


def point_groups(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal(
        [0.05, -0.05], [[0.01, 0.006], [0.006, 0.01]], 3_400
    )
    groups = {
        1: np.vstack([inliers, rng.normal([1.5, -0.9], 0.05, (600, 2))]),
        2: inliers[:800] * 3,
    }
    rows = [
        (key, *point) for key, points in groups.items() for point in points.tolist()
    ]
    return groups, create_df(spark, "own bigint, x double, y double", rows).repartition(
        3
    )


def test_fit_warns_when_max_steps_is_reached(spark):
    estimator = RobustCovarianceEstimator(["x", "y"], [0.001] * 2, max_steps=1)
    with pytest.warns(ConvergenceWarning, match="2 covariances"):
        estimates = fit_robust_covariances(point_groups(spark)[1], ["own"], estimator)
    assert_rows_equal(estimates.select("settled"), [(False,)] * 2)


def test_shrinkage_toward_pooled_estimate_decreases_smoothly_with_group_size(spark):
    rng = np.random.default_rng(2)
    sizes = [1, 5, 28, 29, 30, 31, 32, 100, 600]
    rows = [(0, -1, x) for x in rng.normal(0, 0.1, 8_000).tolist()]
    rows += [(0, size, 1.0) for size in sizes for _ in range(size)]
    df = create_df(spark, "pooled bigint, own bigint, x double", rows)
    estimates = fit_robust_covariances(
        df, ["pooled", "own"], RobustCovarianceEstimator(["x"], [0.001])
    )
    centers = np.array(
        [
            estimate["center"][0]
            for estimate in collect_sorted_records(estimates, "stratum")[1:]
        ]
    )
    assert centers[0] < 0.01 and centers[-1] > 0.9 and (np.diff(centers) > 0).all()
    assert np.diff(centers[2:7]).max() < 0.015


def test_estimates_match_reference_c_steps_and_ignore_outlier_cluster(spark):
    groups, df = point_groups(spark)
    estimator = RobustCovarianceEstimator(["x", "y"], [0.001] * 2, prior_rows=0)
    estimates = collect_sorted_records(
        fit_robust_covariances(df, ["own"], estimator), "stratum"
    )
    assert [estimate["stratum"] for estimate in estimates] == [1, 2]
    assert estimates[0]["center"] == pytest.approx([0.05, -0.05], abs=0.007)
    for estimate in estimates:
        center, cov = run_reference_c_steps(groups[estimate["stratum"]], 0.75, 1.8591)
        whitener = np.reshape(estimate["whitener"], (2, 2))
        assert whitener @ (estimate["center"] - center) == pytest.approx(
            [0, 0], abs=0.05
        )
        assert whitener @ cov @ whitener.T == pytest.approx(np.eye(2), abs=0.1)


def test_rejects_junk_and_keeps_prose_per_language_and_source(spark):
    rng = random.Random(2)

    def make_rows(n, make_text, lang, source, label):
        return [(None, make_text(), lang, source, label) for _ in range(n)]

    rows = [
        *make_rows(
            200,
            lambda: generate_text(rng, rng.randint(60, 400)),
            "en",
            "books",
            "stays",
        ),
        *make_rows(30, lambda: junk(rng), "en", "books", "goes"),
        *make_rows(3, lambda: generate_text(rng, 200).upper(), "en", "books", "goes"),
        *make_rows(
            40, lambda: generate_text(rng, 200).upper(), None, "telegrams", "stays"
        ),
        *make_rows(3, lambda: generate_text(rng, 200), "en", None, "stays"),
        *make_rows(3, lambda: junk(rng), "en", None, "goes"),
        *make_rows(1, lambda: generate_text(rng, 100), "fr", "copies", "stays") * 50,
        *make_rows(2, lambda: generate_text(rng, 100), "rare", "rare", "stays"),
        *make_rows(1, lambda: generate_text(rng, 100), "alone", "a", "stays"),
        *make_rows(1, lambda: junk(rng), "also alone", "a", "goes"),
        *make_rows(2, lambda: None, "en", "books", "goes"),
    ]
    docs = create_df(spark, SCHEMA, rows).selectExpr("*", "kept AS row")
    result_df = apply_quality_rules(add_text_statistics(docs))
    counts_df = result_df.groupBy(
        "row", "kept", expr("base_failed OR distance >= 0")
    ).count()
    assert_rows_equal(
        counts_df, [("stays", True, True, 296), ("goes", False, True, 39)]
    )


def test_near_duplicate_majority_does_not_make_other_prose_an_outlier(spark):
    rng = random.Random(5)
    page = generate_text(rng, 400)
    texts = [generate_text(rng, 400) for _ in range(150)] + [
        replace_random_words(rng, page, 1) for _ in range(900)
    ]
    result_df = apply_quality_rules(
        add_text_statistics(create_documents_df(spark, texts)), by=[]
    )
    assert_rows_equal(result_df.groupBy("kept").count(), [(True, len(texts))])


def test_keeps_all_documents_in_small_clean_corpus(spark):
    rng = random.Random(6)
    docs = create_documents_df(
        spark, [generate_text(rng, rng.randint(60, 400)) for _ in range(12)]
    )
    result_df = apply_quality_rules(add_text_statistics(docs), by=[])
    assert_rows_equal(
        result_df.selectExpr("kept", "distance >= 0"), [(True, True)] * 12
    )


def generate_sentences(rng, capitalized_fraction, period_fraction):
    """Generate random words, with the given fractions capitalized and ending in a period."""
    tokens = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(600)]
    for index in rng.sample(range(600), round(600 * capitalized_fraction)):
        tokens[index] = tokens[index].capitalize()
    for index in rng.sample(range(600), round(600 * period_fraction)):
        tokens[index] += "."
    return " ".join(tokens)


def test_rejects_multivariate_outliers_with_typical_individual_features(
    spark, monkeypatch
):
    rng, captured_args = random.Random(3), []
    fractions = [rng.uniform(0.04, 0.2) for _ in range(200)]
    texts = [
        generate_sentences(rng, fraction, fraction * rng.uniform(0.95, 1.05))
        for fraction in fractions
    ]
    texts += [generate_sentences(rng, 0.08, 0.16), generate_sentences(rng, 0.16, 0.08)]
    stats_df = add_text_statistics(create_documents_df(spark, texts))
    original_distance_fn = quality_rules.with_squared_distance

    def capture_call(*args):
        captured_args.extend(args)
        return original_distance_fn(*args)

    monkeypatch.setattr(quality_rules, "with_squared_distance", capture_call)
    rejected_df = apply_quality_rules(stats_df, by=[]).filter("NOT kept")
    assert_rows_equal(rejected_df.select("doc_id"), [(200,), (201,)])

    df, estimates, features = captured_args
    for scale in ("1D", "pow(entry, -0.5D)"):
        diagonal = expr(
            f"transform(covariance, (entry, at) -> IF(at % 7 = 0, {scale}, 0D))"
        )
        uncorrelated_df = original_distance_fn(
            df, estimates.withColumn("whitener", diagonal), features
        )
        assert (
            uncorrelated_df.filter("row.doc_id >= 200 AND squared_distance < 9").count()
            == 2
        )


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    docs = create_df(
        spark, SCHEMA, [(i, " ".join(t), "en", "a", None) for i, t in enumerate(texts)]
    )
    result_df = apply_quality_rules(add_text_statistics(docs)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        result_df,
        [(0, True, False), (1, False, True), (2, False, True), (3, True, False)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        apply_quality_rules(add_text_statistics(create_df(spark, SCHEMA, []))), []
    )


def compute_reference_features(text, increment=0):
    """Compute a text's features after adding `increment` occurrences to each count."""
    n_words, n_chars, n_symbols, n_duplicates, n_repeated = compute_reference_counts(
        text
    )
    class_counts = (
        sum(map(text.count, chars))
        for chars in (string.ascii_uppercase, string.punctuation)
    )
    ratios = [(count + increment) / n_chars for count in (n_symbols, *class_counts)]
    ratios += [
        (n_duplicates + increment) / len(text.split("\n")),
        (n_repeated + 6 * increment) / n_words,
    ]
    return [np.log((n_chars + increment) / n_words), *np.sqrt(ratios)]


def compute_reference_estimate(points, ridge):
    """Return the effective row count, the robust center and the robust covariance."""
    support_fraction = 0.75 * len(points) / (len(points) + 30)
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, 6), 8
    )
    lower, center, upper = np.quantile(
        points, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    cov = np.diag(((upper - lower) / 1.349) ** 2) + ridge
    weights = np.clip(support_fraction * len(points) - np.arange(len(points)), 0, 1)
    for _ in range(30):
        distances = ((points - center) @ np.linalg.inv(cov) * (points - center)).sum(1)
        sorted_points = points[np.argsort(distances)]
        center = np.average(sorted_points, axis=0, weights=weights)
        cov = (
            consistency_factor * np.cov(sorted_points.T, aweights=weights, bias=True)
            + ridge
        )
    return weights.sum(), center, cov


def test_distances_and_kept_flags_match_reference_implementation(spark):
    rng = random.Random(4)
    langs = np.repeat(["en", "de", "fr"], [500, 150, 4])
    texts = [
        junk(rng) if n % 15 == 0 else generate_text(rng, rng.randint(60, 500))
        for n in range(654)
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, lang string", zip(range(654), texts, langs)
    )
    rows = collect_sorted_records(
        apply_quality_rules(add_text_statistics(docs), ["lang"]).filter(
            "NOT base_failed"
        )
    )
    langs, n_words = (
        np.array([row[name] for row in rows]) for name in ("lang", "n_words")
    )
    points, shifted = (
        np.array([compute_reference_features(r["text"], n) for r in rows])
        for n in (0, 1)
    )
    ridge = np.diag(((shifted - points).mean(axis=0) / 2) ** 2)

    n_used, pooled_center, pooled_cov = compute_reference_estimate(points, ridge)
    pooled_cov = pooled_cov * (1 + 30 / n_used) ** 2
    sq_distances = np.empty(len(rows))
    for mask in (langs == lang for lang in set(langs)):
        n_used, center, cov = compute_reference_estimate(points[mask], ridge)
        weight = n_used / (n_used + 30)
        delta = center - pooled_center
        cov = (
            weight * cov
            + (1 - weight) * pooled_cov
            + weight * (1 - weight) * np.outer(delta, delta)
        )
        deviations = points[mask] - pooled_center - weight * delta
        sq_distances[mask] = (deviations @ np.linalg.inv(cov) * deviations).sum(1)
    sq_distances *= np.minimum(n_words * np.mean(1 / n_words), 1)
    # Use a loose tolerance: the library bins distances and stops once the determinant plateaus.
    assert [row["distance"] for row in rows] == pytest.approx(
        np.sqrt(sq_distances), rel=0.15, abs=0.2
    )
    assert [row["kept"] for row in rows] == list(sq_distances <= 38.2583)
