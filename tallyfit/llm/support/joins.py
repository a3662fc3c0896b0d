"""Joins and per-key aggregates for data with skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col

from tallyfit.session import materialize

MAX_BROADCAST_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 8


def _find_hot_keys(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return up to ``max_keys`` keys estimated by sampling to have over ``1 / max_keys`` of the rows.

    Hot keys only determine the execution strategy for a row, never the result.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY * max_keys / max(rows.count(), 1), 1.0)
    key_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return (
        key_counts.filter(col("count") > _SAMPLES_PER_HOT_KEY)
        .select(key)
        .limit(max_keys)
    )


def skew_aware_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``rows`` with ``lookup_df``, a materialized table with one fixed-width row per key.

    ``lookup_df`` is broadcast if it has at most ``broadcast_rows`` rows. Otherwise only its hot keys
    are broadcast, and the remaining rows, which are no longer skewed, use a shuffle join.
    """
    if lookup_df.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(broadcast(lookup_df), key, "left")
    hot_df = _find_hot_keys(rows, key, broadcast_rows).join(lookup_df, key, "left")
    hot_df = broadcast(materialize(hot_df, "hot-keys"))
    has_key = col(key).isNotNull()
    cold_df = (
        rows.filter(has_key).join(hot_df, key, "left_anti").join(lookup_df, key, "left")
    )
    joined_df = rows.join(hot_df, key).unionByName(cold_df)
    return joined_df.unionByName(rows.filter(~has_key), allowMissingColumns=True)


def with_aggregates(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add fixed-width per-key aggregates to each row, for data where most keys have 1-2 rows.

    Cold keys use a window function, which takes one shuffle. Hot keys are pre-aggregated map-side
    and their results are broadcast.
    """
    hot_groups = rows.join(
        broadcast(_find_hot_keys(rows, key, MAX_BROADCAST_ROWS)), key
    ).groupBy(key)
    hot_df = hot_groups.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    hot_df = broadcast(materialize(hot_df, "hot-keys"))
    key_window = Window.partitionBy(key)
    cold_df = rows.join(hot_df, key, "left_anti")
    cold_df = cold_df.withColumns(
        {name: agg_expr.over(key_window) for name, agg_expr in aggregates.items()}
    )
    return rows.join(hot_df, key).unionByName(cold_df)
