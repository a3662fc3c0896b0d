"""Top-N rows per group for data with heavily skewed groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

MAX_BUCKET_ROWS = 50_000


def top_n_per_group(
    rows: DataFrame,
    group_column: str,
    order: Sequence[Column],
    n: int,
    heat_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a ``rank`` column.

    ``rows`` must be materialized and free of duplicates. To handle skew, each group is salted into
    buckets whose size is bounded by ``heat_rows``, and only the top ``n`` rows of each bucket are
    kept for the next round.
    """
    heat_rows = max(heat_rows, 4 * n)
    max_group_rows = rows.count()
    while max_group_rows > heat_rows:
        n_buckets = math.ceil(max_group_rows / heat_rows)
        bucket_window = Window.partitionBy(
            group_column, pmod(xxhash64(*rows.columns), lit(n_buckets))
        )
        ranked_df = rows.withColumn(
            "rank", row_number().over(bucket_window.orderBy(*order))
        )
        rows = ranked_df.filter(col("rank") <= n).drop("rank")
        max_group_rows = n_buckets * n
    rank = row_number().over(Window.partitionBy(group_column).orderBy(*order))
    return rows.withColumn("rank", rank.cast("bigint")).filter(col("rank") <= n)
