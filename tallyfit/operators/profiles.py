"""Profile numeric columns with exact quantiles. Non-finite values are treated as missing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyfit.functions import finite
from tallyfit.functions.sql_text import is_in, literal, quoted
from tallyfit.operators.quantiles import (
    Histogram,
    averaged,
    compute_histograms,
    exact_quantiles,
)
from tallyfit.operators.tabulate import count_each
from tallyfit.session import checkpointed, fetch, create_local_df
from tallyfit.variables import Variable

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
CODEBOOK_PERCENTILES = (10, 25, 50, 75, 90)
MAX_TABULATED_VALUES = 9

_EMPTY_COUNTS = {"n_missing": 0, "n_distinct": 0}
_PROFILE_TYPES = {
    "var_name": pa.string(),
    **dict.fromkeys(("n", "n_missing"), pa.int64()),
    **dict.fromkeys(
        ("min_value", "q1", "median", "mean", "q3", "max_value"), pa.float64()
    ),
}
_CODEBOOK_TYPES = {
    **dict.fromkeys(("var_name", "entry"), pa.string()),
    **dict.fromkeys(("point", "amount"), pa.float64()),
    **dict.fromkeys(("value_label", "var_label"), pa.string()),
    **dict.fromkeys(("n_missing", "n_distinct"), pa.int64()),
    **dict.fromkeys(("min_value", "max_value"), pa.float64()),
}


def _summarize_histogram(name: str, histogram: Histogram) -> dict[str, Any]:
    record = {"var_name": name, "n": histogram.n, "n_missing": histogram.n_missing}
    if bins := histogram.bins:
        mean = sum(b.total for b in bins) / histogram.n
        record.update(min_value=bins[0].low, mean=mean, max_value=bins[-1].high)
    return record


def profile(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return ``n``, ``n_missing``, min, max, mean and interpolated quartiles for each column."""
    histograms = compute_histograms(df, columns, count)
    quantiles = exact_quantiles(df, histograms, QUARTILES.values(), count=count)
    records = [
        _summarize_histogram(name, histograms[name])
        | {q: quantiles.get((name, p)) for q, p in QUARTILES.items()}
        for name in columns
    ]
    return create_local_df(df.sparkSession, records, _PROFILE_TYPES)


def codebook(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Build a codebook with each column's labels, range, and missing and distinct counts.

    Low-cardinality columns get one row per value (``entry`` 'count': ``point`` is the value and
    ``amount`` its frequency). High-cardinality columns get percentiles (``entry`` 'percentile'),
    and columns without values get a single row (``entry`` 'none'). All statistics are derived from
    value counts computed in one scan.
    """
    finite_df = df.withColumns({name: finite(name) for name in columns})
    counts_df = checkpointed(count_each(finite_df, columns, count=count))
    summary_rows = fetch(
        _summarize_counts(counts_df), len(columns), "columns"
    ).to_pylist()
    summaries = {row["var_name"]: row for row in summary_rows}
    high_cardinality = [
        name
        for name in summaries
        if summaries[name]["n_distinct"] > MAX_TABULATED_VALUES
    ]
    low_cardinality = [name for name in summaries if name not in high_cardinality]
    entries = _frequency_entries(counts_df, low_cardinality) + _percentile_entries(
        counts_df, high_cardinality
    )
    records = []
    for name in columns:
        variable = Variable.of(df, name)
        value_labels = {
            ("count", entry.code): entry.text for entry in variable.dictionary
        }
        column_summary = dict(
            summaries.get(name, _EMPTY_COUNTS), var_label=variable.label
        )
        for entry in [e for e in entries if e.var_name == name] or [
            _CodebookEntry(name, "none")
        ]:
            label = value_labels.get((entry.entry, entry.point))
            records.append(dict(column_summary | entry._asdict(), value_label=label))
    return create_local_df(df.sparkSession, records, _CODEBOOK_TYPES)


class _CodebookEntry(NamedTuple):
    var_name: str
    entry: str
    point: float | None = None
    amount: float | None = None


def _summarize_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(col("factor").alias("var_name")).agg(
        expr("sum(IF(level IS NULL, n, 0)) AS n_missing"),
        expr("count(level) AS n_distinct"),
        expr("min(level) AS min_value"),
        expr("max(level) AS max_value"),
    )


def _frequency_entries(
    counts_df: DataFrame, columns: Sequence[str]
) -> list[_CodebookEntry]:
    filtered_df = counts_df.filter(f"level IS NOT NULL AND {is_in('factor', columns)}")
    rows = fetch(filtered_df, MAX_TABULATED_VALUES * len(columns), "values").to_pylist()
    return sorted(
        _CodebookEntry(row["factor"], "count", row["level"], row["n"]) for row in rows
    )


def _percentile_entries(
    counts_df: DataFrame, columns: Sequence[str]
) -> list[_CodebookEntry]:
    if not columns:
        return []
    wide_df = counts_df.filter(is_in("factor", columns)).selectExpr(
        "n AS _count",
        *(f"IF(factor = {literal(c)}, level, NULL) AS {quoted(c)}" for c in columns),
    )
    histograms = compute_histograms(wide_df, columns, "_count")
    quantiles = exact_quantiles(
        wide_df, histograms, CODEBOOK_PERCENTILES, averaged, "_count"
    )
    return [
        _CodebookEntry(name, "percentile", point, value)
        for (name, point), value in quantiles.items()
    ]
