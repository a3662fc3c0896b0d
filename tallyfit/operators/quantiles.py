"""Exact quantiles without sorting.

Spark's built-in ``percentile`` collects all distinct values of a column in one task. This module
instead uses a histogram to locate the bin containing a target rank, then refines only that bin
until it holds one distinct value. Each pass is a plain aggregation into a bounded number of bins.
Coded responses need one pass, millions of distinct values two or three, and trillions four.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyfit.functions import sql_text
from tallyfit.functions.sql_text import literal, quoted
from tallyfit.operators.reshape import POSITION_COLUMN, unpivot_expressions
from tallyfit.session import fetch

SPLIT = 4_096
# Initial bins round values to 9 significant bits (Veltkamp splitting), so the value range need not
# be known in advance. There are at most 256 bins per sign and binary exponent.
_CLAMPED_SQL = "greatest(least(value, 1e290), -1e290)"
_SCALED_SQL = f"({_CLAMPED_SQL} * {2**44 + 1}D)"
_INITIAL_BIN_SQL = (
    f"IF(value IS NULL, NULL, {_SCALED_SQL} - ({_SCALED_SQL} - {_CLAMPED_SQL}))"
)
_MAX_INITIAL_BINS = 256 * 2 * 2_100


class Bin(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high`` that sum to ``total``.

    ``before`` is the cumulative count of values in all lower bins.
    """

    low: float
    high: float
    size: int
    total: float
    before: int


class Histogram(NamedTuple):
    """Ascending bins of a column's finite values, plus its count of NULL or non-finite values."""

    bins: list[Bin]
    n_missing: int

    @property
    def n(self) -> int:
        return sum(b.size for b in self.bins)

    @property
    def middle(self) -> float:
        """The mean of the bin that contains the median, or 0 if there are no values."""
        if not self.bins:
            return 0.0
        median_bin = _find_bin_for_rank(self.bins, (self.n + 1) // 2)
        return median_bin.total / median_bin.size


# Maps (count, percentile) to (lower rank, upper rank, interpolation fraction).
RankRule = Callable[[int, int], tuple[int, int, float]]


def interpolated(n: int, point: int) -> tuple[int, int, float]:
    """Hyndman and Fan (1996) type 7: interpolate linearly at rank 1 + (n - 1) * p."""
    quotient, remainder = divmod((n - 1) * point, 100)
    return quotient + 1, min(quotient + 2, n), remainder / 100


def averaged(n: int, point: int) -> tuple[int, int, float]:
    """Type 2: use the value at rank ceil(n * p), averaged with the next if n * p is an integer."""
    quotient, remainder = divmod(n * point, 100)
    return max(quotient + (remainder > 0), 1), min(quotient + 1, n), 0.5


def _bin_expressions(
    df: DataFrame,
    value_exprs: Sequence[str],
    bin_sql: str,
    count: str | None,
    max_bins: int,
) -> list[Histogram]:
    """Compute a histogram for each SQL expression in ``value_exprs`` in one pass."""
    long_df = unpivot_expressions(
        df, value_exprs, "value", [f"{quoted(count) if count else '1L'} AS n"]
    )
    agg_exprs = ("min(value) AS low", "max(value) AS high", "sum(n) AS size")
    bins_df = long_df.groupBy(POSITION_COLUMN, expr(f"{bin_sql} AS bin")).agg(
        *map(expr, agg_exprs), expr("sum(value * n) AS total")
    )
    rows = (
        fetch(bins_df.filter("size > 0"), len(value_exprs) * max_bins, "bins")
        .sort_by("low")
        .to_pylist()
    )
    histograms = [Histogram([], 0) for _ in value_exprs]
    for row in rows:
        bins = histograms[row[POSITION_COLUMN]].bins
        if row["low"] is None:
            histograms[row[POSITION_COLUMN]] = Histogram(bins, row["size"])
        else:
            cumulative_count = bins[-1].before + bins[-1].size if bins else 0
            bins.append(
                Bin(
                    row["low"], row["high"], row["size"], row["total"], cumulative_count
                )
            )
    return histograms


def compute_histograms(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> dict[str, Histogram]:
    """Compute the initial histogram of each numeric column in one scan."""
    value_exprs = [sql_text.finite(name) for name in columns]
    return dict(
        zip(
            columns,
            _bin_expressions(
                df, value_exprs, _INITIAL_BIN_SQL, count, _MAX_INITIAL_BINS
            ),
        )
    )


def _refine_bins(
    df: DataFrame, parent_bins: Sequence[tuple[str, Bin]], count: str | None
) -> dict[tuple[str, Bin], list[Bin]]:
    """Split bins into sub-bins in one scan. Small bins get one sub-bin per distinct value."""
    predicates, value_exprs, when_clauses = [], [], []
    for position, (name, parent) in enumerate(parent_bins):
        value = f"double({quoted(name)})"
        low = literal(parent.low)
        predicates.append(f"{value} >= {low} AND {value} <= {literal(parent.high)}")
        value_exprs.append(f"IF({predicates[-1]}, {value}, NULL)")
        sub_bin_sql = (
            f"floor((value - {low}) / {literal(parent.high - parent.low)} * {SPLIT})"
        )
        when_clauses.append(
            f"WHEN {position} THEN {'value' if parent.size <= SPLIT else sub_bin_sql}"
        )
    filtered_df = df.filter(" OR ".join(predicates))
    bin_sql = f"CASE {POSITION_COLUMN} {' '.join(when_clauses)} END"
    return {
        (name, parent): [
            b._replace(before=parent.before + b.before) for b in histogram.bins
        ]
        for (name, parent), histogram in zip(
            parent_bins,
            _bin_expressions(filtered_df, value_exprs, bin_sql, count, SPLIT + 2),
        )
    }


def _find_bin_for_rank(bins: Sequence[Bin], rank: int) -> Bin:
    return bins[bisect_left(bins, rank, key=lambda b: b.before + b.size)]


def exact_quantiles(
    df: DataFrame,
    histograms: Mapping[str, Histogram],
    points: Iterable[int],
    rule: RankRule = interpolated,
    count: str | None = None,
) -> dict[tuple[str, int], float]:
    """Return exact percentiles, keyed by (column, point), for columns with non-empty histograms."""
    sizes = {
        name: histogram.n for name, histogram in histograms.items() if histogram.bins
    }
    ranks = {
        (name, point): rule(n, point) for point in points for name, n in sizes.items()
    }
    bins_by_rank = {
        (name, rank): _find_bin_for_rank(histograms[name].bins, rank)
        for (name, _), (low, high, _) in ranks.items()
        for rank in (low, high)
    }
    while unresolved_bins := {
        (name, b) for (name, _), b in bins_by_rank.items() if b.low < b.high
    }:
        sub_bins = _refine_bins(df, sorted(unresolved_bins), count)
        for (name, rank), parent in bins_by_rank.items():
            bins_by_rank[name, rank] = _find_bin_for_rank(
                sub_bins.get((name, parent), [parent]), rank
            )
    results = {}
    for (name, point), (low, high, fraction) in ranks.items():
        lower = bins_by_rank[name, low].low
        upper = bins_by_rank[name, high].low
        results[name, point] = (
            lower if lower == upper else lower * (1 - fraction) + upper * fraction
        )
    return results
