"""Tests for column expressions, probability distributions and statistical inference."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tallyfit import functions as fn
from tallyfit.functions import distributions, sql_text
from tests import brute_force
from tests.helpers import INF, NAN, assert_rows_equal, column, create_df


def evaluate_sql(spark, sql):
    return spark.sql(f"SELECT {sql}").first()[0]


def test_whole_number_truncates_toward_zero(spark):
    ages = [29.9, -0.9, -3.5, 2.0**31 - 0.5, 2.0**31, 1e300, NAN, INF, None]
    result = column(
        create_df(spark, "x double", ages).select(fn.whole_number("x").alias("x")), "x"
    )
    assert result == [29, 0, -3, 2**31 - 1, None, None, None, None, None]


def test_only_finite_positive_weights_are_usable(spark):
    weights_df = create_df(spark, "w double", [2.0, 0.0, -1.0, NAN, INF, None])
    assert (
        column(weights_df.select(fn.usable_weight("w").alias("w")), "w")
        == [2.0] + [None] * 5
    )
    assert (
        column(weights_df.select(fn.weight_or_zero("w").alias("w")), "w")
        == [2.0] + [0.0] * 5
    )
    assert column(weights_df.filter(fn.has_usable_weight("w")), "w") == [2.0]


def test_percent_rounds_half_to_even_and_is_null_for_zero_denominator(spark):
    df = create_df(
        spark, "a long, b long", [(1, 16), (3, 16), (3, 2000), (1, 2000), (1, 0)]
    )
    rounded_df = df.select(fn.percent(col("a"), col("b"), 1).alias("pct"))
    assert column(rounded_df, "pct") == [6.2, 18.8, 0.2, 0.0, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2018, 9, 1, 23, 59, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    df = create_df(
        spark, "t timestamp", [ts.replace(tzinfo=timezone.utc) for ts in timestamps]
    )
    dates = column(df.select(fn.utc_date("t").alias("day")), "day")
    assert dates == [date(2018, 9, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    "value", ["", "it's", "\\", "${spark.app.name}", "ö😀\n", -7, 2**40, 0.1]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert evaluate_sql(spark, sql_text.literal(value)) == value


@pytest.mark.parametrize(
    ("dof", "confidence", "tabulated"),
    [
        (1, 0.95, 12.706204736),
        (2, 0.95, 4.302652730),
        (10, 0.95, 2.228138852),
        (120, 0.95, 1.979930405),
        (10**12, 0.95, 1.959963985),
        (1, 0.999, 636.619248769),
        (5, 0.99, 4.032142984),
        (30, 0.90, 1.697260887),
    ],
)
def test_t_critical_values_match_reference_tables(spark, dof, confidence, tabulated):
    critical_value = evaluate_sql(
        spark, distributions.t_critical_value(str(dof), confidence)
    )
    assert critical_value == pytest.approx(tabulated, rel=1e-9)


@pytest.mark.parametrize("dof", [1, 3, 2_000, 2_001, 10**5, 10**7, 10**7 + 1, 10**13])
def test_t_p_value_inverts_critical_value_for_any_dof(spark, dof):
    critical_sql = sql_text.literal(
        evaluate_sql(spark, distributions.t_critical_value(str(dof), 0.95))
    )
    assert evaluate_sql(
        spark, distributions.t_two_sided_p_value(critical_sql, str(dof))
    ) == pytest.approx(0.05, 1e-8)


@pytest.mark.parametrize(
    ("f", "dof1", "dof2"), [(2.5, 9, 8494), (0.3, 2, 3), (1.4, 224, 16013)]
)
def test_survival_functions_match_numerical_integration(spark, f, dof1, dof2):
    p_f = evaluate_sql(spark, distributions.f_sf(f"{f}D", str(dof1), str(dof2)))
    p_chi2 = evaluate_sql(spark, distributions.chi2_sf(f"{f * dof1}D", str(dof1)))
    assert p_f == pytest.approx(brute_force.f_p_value(f, dof1, dof2), rel=1e-9)
    assert p_chi2 == pytest.approx(brute_force.chi2_p_value(f * dof1, dof1), rel=1e-9)
    assert evaluate_sql(
        spark, distributions.f_sf(f"{f}D", str(dof1), str(10**15))
    ) == pytest.approx(p_chi2, rel=1e-9)


def test_undefined_statistics_are_null_and_tiny_p_values_are_zero(spark):
    estimates = [(1.0, 0.0, 5), (None, None, 5), (1.0, 1.0, 0), (50.0, 1.0, 120)]
    df = create_df(spark, "estimate double, std_error double, dof long", estimates)
    result_df = fn.with_interval(fn.with_test(df, "dof"), "dof")
    assert_rows_equal(
        result_df.select("statistic", "p_value", "conf_low"),
        [
            (None, None, 1.0),
            (None, None, None),
            (1.0, None, None),
            (50.0, 0.0, 48.020069595),
        ],
    )
    assert column(result_df, "p_value")[-1] == 0


def test_significance_stars_require_p_value_strictly_below_threshold(spark):
    df = create_df(spark, "p double", [0.05, 0.049, 0.01, 0.009, 0.0, None])
    assert column(df.select(fn.stars("p").alias("s")), "s") == [
        "",
        "*",
        "*",
        "**",
        "***",
        None,
    ]
    assert column(df.select(fn.stars("p", {"+": 0.1}).alias("s")), "s")[0] == "+"
