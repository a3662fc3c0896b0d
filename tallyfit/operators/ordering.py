"""Sort by declared levels and assign global row numbers without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from tallyfit.functions.sql_text import quoted
from tallyfit.session import checkpointed, fetch
from tallyfit.variables import Variable

# Stride between the first monotonically_increasing_id values of consecutive partitions.
_IDS_PER_PARTITION = 2**33
_SHUFFLE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def _build_sort_keys(df: DataFrame, columns: Iterable[str]) -> list[str]:
    keys = []
    for name in columns:
        variable = Variable.of(df, name)
        if variable.levels:
            keys.append(variable.position_sql())
        keys.append(quoted(name))
    return keys


def _asc_nulls_last(keys: Iterable[str]) -> list[Column]:
    return [expr(key).asc_nulls_last() for key in keys]


def level_order(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return sort keys for each column: declared levels, then other values ascending, then NULL."""
    return _asc_nulls_last(_build_sort_keys(df, columns))


def order_by_level(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sort by ``columns`` in declared level order, with missing values last."""
    return df.orderBy(*level_order(df, columns))


def _sort_into_blocks(
    df: DataFrame, columns: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_block`` and row offset ``_place``.

    Ties are broken by source partition, so a long run of equal keys spans several partitions
    instead of causing skew. Range boundaries are sampled, so the result must be materialized for
    later passes to see the same partitioning.
    """
    keys = _build_sort_keys(df, columns)
    # Precompute level positions as columns so the sort does not re-evaluate them per comparison.
    key_aliases = {
        key: f"_key{i}" for i, key in enumerate(keys) if key not in map(quoted, columns)
    }
    sort_cols = _asc_nulls_last(key_aliases.get(key, key) for key in keys)
    key_exprs = [f"{key} AS {name}" for key, name in key_aliases.items()]
    offset_sql = (
        f"monotonically_increasing_id() - spark_partition_id() * {_IDS_PER_PARTITION}L"
    )
    return (
        df.selectExpr("*", *key_exprs, "spark_partition_id() AS _source")
        .repartitionByRange(n_partitions, *sort_cols, "_source")
        .sortWithinPartitions(*sort_cols)
        .drop("_source", *key_aliases.values())
        .selectExpr("*", "spark_partition_id() AS _block", f"{offset_sql} AS _place")
    )


def number_rows(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "row_no",
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Assign 1-based row numbers in level order, using cumulative partition sizes as offsets.

    ``keep`` materializes the sorted rows. Long strings take less space in a stored table than in
    a checkpoint.
    """
    # Without an explicit count, AQE would coalesce partitions of equal rows, which compress well.
    n_partitions = max(
        int(df.sparkSession.conf.get(key) or 1) for key in _SHUFFLE_SETTINGS
    )
    sorted_df = keep(_sort_into_blocks(df, columns, n_partitions))
    counts = fetch(
        sorted_df.groupBy("_block").count(), n_partitions, "sorted blocks"
    ).to_pydict()
    partition_sizes = dict(zip(counts["_block"], counts["count"]))
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(n_partitions)), initial=1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    return sorted_df.selectExpr(
        f"{offset_sql} + _place AS {quoted(name)}", "* EXCEPT (_block, _place)"
    )


def first_rows(
    df: DataFrame, columns: Sequence[str], n: int, name: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows in level order, numbered from 1, using a per-task top-N."""
    sort_cols = level_order(df, columns)
    top_df = df.orderBy(*sort_cols).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*sort_cols)).alias(name), "*")
