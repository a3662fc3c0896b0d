"""Column summary statistics that need only a single fixed-size aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, LongType

from tallyfit.functions import sql_text, with_interval
from tallyfit.functions.inference import CONFIDENCE
from tallyfit.functions.sql_text import literal, count_respondents, quoted
from tallyfit.operators.reshape import (
    POSITION_COLUMN,
    select_by_position,
    unpivot_expressions,
)
from tallyfit.variables import is_fractional, is_missing_sql

# An HLL sketch with 2**15 registers estimates distinct counts with a standard error of 0.6%.
_SKETCH_BITS = 15
# Sketches are merged in two stages: within each block of input splits, then across blocks. For up
# to a million splits, no task merges more than this many sketches.
SPLITS_PER_BLOCK = 1_024


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to a row per group and ``var_name``."""
    structs = []
    for name in columns:
        fields = ", ".join(
            f"{sql} AS {field}" for field, sql in build_aggs(name).items()
        )
        structs.append(f"struct({literal(name)} AS var_name, {fields})")
    wide_df = df.groupBy(*by).agg(expr(f"array({', '.join(structs)}) AS _columns"))
    return wide_df.selectExpr(*map(quoted, by), "inline(_columns)")


def missing_count(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (NULL or NaN) for each column (default: all)."""
    columns = columns or [name for name in df.columns if name not in (*by, count)]

    def build_aggs(name: str) -> dict[str, str]:
        n_missing = count_respondents(count, is_missing_sql(df, name))
        return {"n_rows": count_respondents(count), "n_missing": n_missing}

    return _aggregate_per_column(df, columns, by, build_aggs)


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``sd``, min and max of each column's finite values."""
    keys = [quoted(name) for name in by]
    long_df = unpivot_expressions(
        df, [sql_text.finite(name) for name in columns], "value", keys
    )
    if not by:
        # Add one NULL per column so that every column appears in the result even for empty input.
        padding_sql = f"SELECT posexplode(array_repeat(double(NULL), {len(columns)}))"
        long_df = long_df.union(df.sparkSession.sql(padding_sql))
    summary_df = long_df.groupBy(*keys, POSITION_COLUMN).agg(
        expr("count(value) AS n"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS sd"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    stats_sql = f"* EXCEPT ({', '.join([*keys, POSITION_COLUMN])})"
    return summary_df.selectExpr(
        *keys, f"{select_by_position(map(literal, columns))} AS var_name", stats_sql
    )


def _aggregate_per_block_and_column(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    blocks_df = df.withColumn(
        "_block", expr(f"spark_partition_id() div {SPLITS_PER_BLOCK}")
    )
    return _aggregate_per_column(blocks_df, columns, [*by, "_block"], build_aggs)


def _pad_with_empty_summaries(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append a NULL summary row per column so that every column appears even for empty input."""
    padding_sql = (
        f"SELECT explode(array({', '.join(map(literal, columns))})) AS var_name"
    )
    return summary_df.unionByName(
        summary_df.sparkSession.sql(padding_sql), allowMissingColumns=True
    )


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each column's finite value count ``n`` and its approximate quartiles.

    The relative rank error is at most ``rank_error``. Each block's sketch is reduced to evenly
    spaced quantiles, which represent its values when the blocks are merged. These two steps use
    half of the error budget; the rest is a margin for rounding.
    """
    n_points = round(2 / rank_error)
    probabilities = ",".join(str((i + 0.5) / n_points) for i in range(n_points))
    probabilities_sql = f"CAST(split('{probabilities}', ',') AS array<double>)"

    def build_aggs(name: str) -> dict[str, str]:
        value = sql_text.finite(name)
        return {
            "n": f"count({value})",
            "points": f"percentile_approx({value}, {probabilities_sql}, {2 * n_points})",
        }

    blocks_df = _aggregate_per_block_and_column(df, columns, by, build_aggs)
    long_df = (
        blocks_df if by else _pad_with_empty_summaries(blocks_df, columns)
    ).selectExpr("* EXCEPT (points)", "posexplode_outer(points) AS (_point, _value)")
    quartiles = "percentile(_value, array(0.25D, 0.5D, 0.75D), n)"
    return long_df.groupBy(*by, "var_name").agg(
        expr("sum(IF(_point = 0, n, 0)) AS n"),
        *(
            expr(f"{quartiles}[{i}] AS {name}")
            for i, name in enumerate(("q1", "median", "q3"))
        ),
    )


def approximate_distinct(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Estimate ``n_distinct`` per column (default: all), with exact ``n_rows``, ``n_missing``."""

    def build_aggs(name: str) -> dict[str, str]:
        value = quoted(name)
        is_missing = is_missing_sql(df, name)
        n_present = (
            f"count_if(NOT {is_missing})"
            if is_fractional(df, name)
            else f"count({value})"
        )
        # Hash non-integer types: the sketch only takes integers as is and ignores empty strings.
        is_integer = isinstance(df.schema[name].dataType, (IntegerType, LongType))
        item = value if is_integer else f"IF({is_missing}, NULL, xxhash64({value}))"
        return {
            "n": "count(*)",
            "present": n_present,
            "sketch": f"hll_sketch_agg({item}, {_SKETCH_BITS})",
        }

    columns = columns or df.columns
    blocks_df = _pad_with_empty_summaries(
        _aggregate_per_block_and_column(df, columns, (), build_aggs), columns
    )
    n_rows = count_respondents("n")
    n_present = count_respondents("present")
    return blocks_df.groupBy("var_name").agg(
        expr(f"{n_rows} AS n_rows"),
        expr(f"{n_rows} - {n_present} AS n_missing"),
        expr(
            f"least(hll_sketch_estimate(hll_union_agg(sketch)), {n_present}) AS n_distinct"
        ),
    )


def group_mean(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    interval: bool = False,
    confidence: float = CONFIDENCE,
    count: str | None = None,
) -> DataFrame:
    """Return ``n_rows`` per group, plus ``n`` and ``mean`` of the finite values of ``column``.

    ``interval`` adds the group's ``std_error`` and a t confidence interval whose degrees of freedom
    are based on the total ``n`` across all groups.
    """
    value = sql_text.finite(column)
    n = count_respondents(count, f"{value} IS NOT NULL")
    mean = f"avg({value})"
    variance = f"var_samp({value})"
    if count:
        total, sum_squares = (
            f"sum({quoted(count)} * pow({value}, {power}))" for power in (1, 2)
        )
        mean = f"try_divide({total}, {n})"
        variance = f"try_divide(abs({sum_squares} - {total} * {mean}), {n} - 1)"
    agg_exprs = [
        f"{count_respondents(count)} AS n_rows",
        f"{n} AS n",
        f"{mean} AS mean",
    ]
    if not interval:
        return df.groupBy(*by).agg(*map(expr, agg_exprs))
    agg_exprs.append(f"sqrt(try_divide({variance}, {n})) AS std_error")
    means_df = df.groupBy(*by).agg(*map(expr, agg_exprs))
    means_df = means_df.withColumn("_dof", F.sum("n").over(Window.partitionBy()) - 1)
    return with_interval(means_df, "_dof", "mean", confidence).drop("_dof")
