"""Tests for frequency tables, weighted proportions, and pivoting."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyfit import operators as ops
from tallyfit.operators import Level, Recode
from tests.helpers import NAN, assert_rows_equal, create_df

ANSWERS_SCHEMA = "a int, b int, w double"
ROWS = (
    [(1, 1, 0.5)] * 3
    + [(2, 1, 2.0), (None, 1, 1.0), (2, None, NAN)]
    + [(3, 2, 1.5)] * 2
)


def test_missing_values_form_a_category_unless_excluded(spark):
    df = create_df(spark, "a int, b int", [(1, 0), (1, 0), (2, 0), (None, 0)])
    assert_rows_equal(
        ops.crosstab(df, "a", "b").select("a", "col_pct"),
        [(1, 50.0), (2, 25.0), (None, 25.0)],
    )
    non_missing_df = ops.crosstab(df, "a", "b", missing=False, decimals=1)
    assert_rows_equal(non_missing_df.select("a", "col_pct"), [(1, 66.7), (2, 33.3)])
    assert ops.crosstabs(df, "a", ["b"], missing=False).count() == 2
    assert ops.frequency(df, "a", missing=False).count() == 2


def test_cumulative_percentages_follow_factor_level_order(spark):
    df = ops.as_factor(create_df(spark, "x int", [1, 1, 2, None]), "x", [2, 1])
    expected = [(2, 25.0), (1, 75.0), (None, 100.0)]
    assert_rows_equal(ops.frequency(df, "x").select("x", "cum_pct"), expected)
    assert_rows_equal(ops.frequencies(df, ["x"]).select("level", "cum_pct"), expected)


def test_frequency_percentages_sum_to_100_per_group(spark):
    frequency_df = ops.frequency(create_df(spark, ANSWERS_SCHEMA, ROWS), "a", by=["b"])
    assert_rows_equal(
        frequency_df.groupBy("b").sum("pct"), [(1, 100.0), (2, 100.0), (None, 100.0)]
    )


COUNTING_OPERATORS = {
    "frequency": lambda df, **kwargs: ops.frequency(df, "a", **kwargs),
    "frequencies": lambda df, **kwargs: ops.frequencies(df, ["a", "b"], **kwargs),
    "crosstab": lambda df, **kwargs: ops.crosstab(df, "a", "b", **kwargs),
    "weighted_crosstab": lambda df, **kwargs: ops.crosstab(
        df, "a", "b", weight="w", **kwargs
    ),
    "crosstab_totals": lambda df, **kwargs: ops.crosstab_totals(df, "a", "b", **kwargs),
    "crosstabs": lambda df, **kwargs: ops.crosstabs(df, "a", ["b"], **kwargs),
    "missing_count": lambda df, **kwargs: ops.missing_count(df, **kwargs),
    "group_mean": lambda df, **kwargs: ops.group_mean(
        df, "w", ["b"], interval=True, **kwargs
    ),
    "profile": lambda df, **kwargs: ops.profile(df, ["a", "w"], **kwargs),
    "codebook": lambda df, **kwargs: ops.codebook(df, ["a", "w"], **kwargs),
    "sample_size": lambda df, **kwargs: ops.sample_size(
        df, {"left": col("a") > 1}, **kwargs
    ),
    "audit": lambda df, **kwargs: ops.recode_audit(
        df, [Recode("x", "a", [Level(0, "", [1])])], **kwargs
    ),
}


@pytest.mark.parametrize("name", COUNTING_OPERATORS)
def test_results_match_for_preaggregated_and_raw_input(spark, name):
    df = create_df(spark, ANSWERS_SCHEMA, ROWS)
    operator = COUNTING_OPERATORS[name]
    assert_rows_equal(
        operator(ops.count_by(df, df.columns), count="n"), operator(df).collect()
    )


def test_group_without_positive_weights_has_null_shares(spark):
    totals_df = ops.weighted_total(
        create_df(spark, ANSWERS_SCHEMA, [(1, 1, 0.0), (1, 1, -2.0)]), "w", ["a", "b"]
    )
    assert_rows_equal(
        ops.with_shares(totals_df, ["b"]).select("n", "total", "pct"), [(2, 0.0, None)]
    )


def test_single_row_survey_proportion_has_null_standard_error(spark):
    proportions_df = ops.survey_proportion(
        create_df(spark, ANSWERS_SCHEMA, [(1, 1, 2.0)]), "a", [], "w"
    )
    assert_rows_equal(proportions_df, [(1, 1, 100.0, None, None, None)])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 1), st.floats(0.1, 10)), min_size=2
    ),
    st.floats(1e-6, 1e6),
)
def test_proportions_match_across_operators_and_are_invariant_to_weight_scale(
    spark, rows, scale
):
    original_df = create_df(spark, ANSWERS_SCHEMA, rows)
    scaled_df = create_df(
        spark, ANSWERS_SCHEMA, [(a, b, w * scale) for a, b, w in reversed(rows)]
    )
    proportions_df = ops.survey_proportion(original_df, "a", ["b"], "w")
    assert_rows_equal(
        ops.survey_proportion(scaled_df.repartition(3), "a", ["b"], "w"),
        proportions_df.collect(),
    )
    crosstab_df = ops.crosstab(scaled_df, "a", "b", weight="w")
    assert_rows_equal(
        crosstab_df.select("b", "a", "col_pct"),
        proportions_df.select("b", "a", "pct").collect(),
    )


def test_unit_weights_match_unweighted_crosstab(spark):
    df = create_df(spark, ANSWERS_SCHEMA, ROWS).withColumn("w", lit(1))
    crosstab_df = ops.crosstab(df, "a", "b", weight="w")
    unweighted_rows = crosstab_df.select("n", "unweighted_col_pct").collect()
    assert_rows_equal(crosstab_df.select("weighted_n", "col_pct"), unweighted_rows)


def test_widen_infers_pivot_values_and_fills_empty_cells(spark):
    long_df = create_df(
        spark, "id int, k string, v int", [(1, "b", 5), (1, "a", 4), (None, "a", 3)]
    )
    wide_df = ops.widen(long_df, ["id"], "k", ["v"], fill=0)
    assert wide_df.columns == ["id", "v_a", "v_b"]
    assert_rows_equal(wide_df, [(1, 4, 5), (None, 3, 0)])


@pytest.mark.parametrize("second", [(1, "a", None), (1, "z", 2), (1, None, 2)])
def test_widen_rejects_duplicate_unknown_or_null_pivot_values(spark, second):
    long_df = create_df(spark, "id int, k string, v int", [(1, "a", 1), second])
    with pytest.raises(PySparkException, match="cannot widen"):
        ops.widen(long_df, ["id"], "k", ["v"], ["a", "b"]).count()
