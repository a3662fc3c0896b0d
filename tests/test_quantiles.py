"""Tests for exact quantiles computed by histogram refinement."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit import operators as ops
from tallyfit.operators import quantiles
from tests.helpers import INF, NAN, assert_rows_equal, create_df

PERCENTILES = (0, 10, 25, 50, 75, 90, 100)
RNG = np.random.default_rng(1)
EDGE_CASE_COLUMNS = {
    "long tail": RNG.lognormal(0, 3, 20_000),
    "narrow and far from zero": 1.7e15 + RNG.integers(0, 10**6, 20_000),
    "neighbouring doubles": 1 + np.arange(20_000) * 2.0**-52,
    "a third are equal": np.append(RNG.normal(size=14_000), np.full(7_000, 0.1)),
    "extreme magnitudes": RNG.choice([-1, 1], 5_000)
    * 10.0 ** RNG.uniform(285, 308, 5_000),
    "subnormal": RNG.integers(-5_000, 5_000, 5_000) * 5e-324,
}


def compute_exact_quantiles(spark, values, rank_fn):
    df = create_df(
        spark, "x double", [*map(float, values), None, NAN, INF]
    ).repartition(3)
    result = quantiles.exact_quantiles(
        df, quantiles.compute_histograms(df, ["x"]), PERCENTILES, rank_fn
    )
    return [result["x", point] for point in PERCENTILES]


def lower_rank(n, point):
    rank = (n - 1) * point // 100 + 1
    return rank, rank, 0.0


@pytest.mark.parametrize("name", EDGE_CASE_COLUMNS)
def test_order_statistics_are_exact_after_many_refinements(spark, monkeypatch, name):
    monkeypatch.setattr(quantiles, "SPLIT", 64)
    sorted_values = np.sort(EDGE_CASE_COLUMNS[name])
    expected = [
        sorted_values[lower_rank(len(sorted_values), point)[0] - 1]
        for point in PERCENTILES
    ]
    assert compute_exact_quantiles(spark, sorted_values, lower_rank) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0]), min_size=1))
def test_interpolated_and_averaged_quantiles_match_numpy(spark, values):
    numpy_methods = {
        quantiles.interpolated: "linear",
        quantiles.averaged: "averaged_inverted_cdf",
    }
    for rank_fn, method in numpy_methods.items():
        expected = np.percentile(values, PERCENTILES, method=method)
        assert compute_exact_quantiles(spark, values, rank_fn) == pytest.approx(
            expected, abs=1e-6
        )


def test_codebook_reports_counts_for_up_to_nine_distinct_values(spark):
    rows = [(min(i, 8) + 10**6, i + 1, None) for i in range(10)]
    codebook_df = ops.codebook(
        create_df(spark, "nine int, ten int, none int", rows), ["nine", "ten", "none"]
    )
    assert_rows_equal(
        codebook_df.groupBy("var_name", "entry", "n_distinct").sum("amount"),
        [
            ("nine", "count", 9, 10.0),
            ("ten", "percentile", 10, 27.5),
            ("none", "none", 0, None),
        ],
    )
