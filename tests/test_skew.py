"""Tests that row-level operators stay correct and keep partitions balanced under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfit import operators as ops
from tests.helpers import assert_rows_equal, column

N_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose key is NULL in half the rows, 'hot' in a sixth, else one of 500 others."""
    key_expr = "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN 'hot' ELSE string(id % 1000) END"
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        f"{key_expr} AS k", "double(id % 7) AS w"
    )


@pytest.fixture
def small_partitions_kept_apart(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


def get_max_partition_size(df):
    return max(column(df.groupBy(spark_partition_id()).count(), "count"))


def test_number_rows_splits_hot_key_across_partitions(skewed):
    df = ops.as_factor(skewed.select("k"), "k", ["hot"], keep_others=True)
    numbered_df = ops.number_rows(df, ["k"])
    sorted_keys = sorted(column(df, "k"), key=lambda k: (k != "hot", k is None, k))
    assert_rows_equal(numbered_df, enumerate(sorted_keys, 1))
    assert get_max_partition_size(numbered_df) < N_ROWS / 4
