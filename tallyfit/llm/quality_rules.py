"""Reject documents that are too short, too repetitive, or outliers within their group."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, struct, to_json, xxhash64

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
    fit_robust_covariances,
    with_squared_distance,
)
from tallyfit.llm.support import arrays, hashing, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.session import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "min_hash",
)
MIN_WORDS = 50
_REPEAT_WINDOW = 3
_COPY_WINDOW = 8
# Transform the statistics into approximately normal features: log for the ratio, square root for
# the proportions. Each value is (SQL template, count column, smallest increment of the count from 0).
FEATURES = {
    "word_length": ("ln({} / n_words)", "word_chars", 1),
    "symbols": ("sqrt({} / word_chars)", "n_symbols", 1),
    "capitals": ("sqrt({} / word_chars)", "n_capitals", 1),
    "punctuation": ("sqrt({} / word_chars)", "n_punctuation", 1),
    "duplicate_lines": ("sqrt({} / n_lines)", "n_dup_lines", 1),
    "repeated_words": ("sqrt({} / n_words)", "n_repeat_words", 2 * _REPEAT_WINDOW),
}
_BYTE_CLASSES = {
    "n_symbols": texts.byte_lookup_table(b"#*$%&|<>"),
    "n_capitals": texts.byte_lookup_table(string.ascii_uppercase.encode()),
    "n_punctuation": texts.byte_lookup_table(string.punctuation.encode()),
}


def _min_hashes(word_hashes: Ragged) -> np.ndarray:
    """Return each text's minimum window hash, or a hash of its words if it has no full window."""
    windows = hashing.window_hashes(word_hashes, _COPY_WINDOW)[1]
    min_hashes = arrays.segment_sums(
        word_hashes.values.view(np.int64), word_hashes.offsets
    )
    has_window = windows.lengths > 0
    min_hashes[has_window] = np.minimum.reduceat(
        windows.values, windows.offsets[:-1][has_window]
    )
    return min_hashes


def _compute_chunk_statistics(chunk: Ragged) -> pa.StructArray:
    data = chunk.values
    words = texts.words(chunk)
    lines = texts.split_lines(chunk)
    is_word_char = texts.is_utf8_start_byte(data) & ~texts.is_space(data)
    has_word = lines.count_within(words.starts) > 0
    is_duplicate_line, _ = texts.flag_repeated_hashes(lines.hashes())
    word_hashes = words.hashes()
    starts, windows = hashing.window_hashes(word_hashes, _REPEAT_WINDOW)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[texts.flag_repeated_hashes(windows)[1], None] + np.arange(_REPEAT_WINDOW)
    ] = True
    stats = {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(is_word_char, chunk.offsets),
        "n_dup_lines": arrays.segment_sums(has_word & is_duplicate_line, lines.offsets),
        "n_repeat_words": arrays.segment_sums(is_repeated, words.offsets),
        "n_lines": arrays.segment_sums(has_word, lines.offsets),
        "min_hash": _min_hashes(word_hashes),
        **{
            name: arrays.segment_sums(lookup.take(data), chunk.offsets)
            for name, lookup in _BYTE_CLASSES.items()
        },
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTIC_COLUMNS], STATISTIC_COLUMNS
    )


def add_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, overwriting existing ones. All are 0 for a NULL text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``#*$%&|<>``.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words in a trigram that occurs more than once. Only ASCII
    capitals and punctuation are counted. ``min_hash`` is equal for exact duplicates and most
    near-duplicates. Even a very long text is processed in a single task, whose memory use scales
    with the text size.
    """
    fields = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    stats = texts.apply_text_udf(
        _compute_chunk_statistics, f"struct<{fields}>", col(quoted(text_column))
    )
    return texts.with_struct_fields(docs, stats, STATISTIC_COLUMNS)


def _stratum_key(by: Sequence[str]) -> Column:
    return xxhash64(to_json(struct(lit(len(by)), *map(quoted, by))))


def _feature_resolutions(measured: DataFrame) -> list[float]:
    """Return, for each feature, half the average change caused by one additional occurrence."""
    resolution_exprs = (
        f"coalesce(avg({sql.format(f'({count_column} + {step})')} - {sql.format(count_column)}) / 2, 1)"
        for sql, count_column, step in FEATURES.values()
    )
    return list(measured.selectExpr(*resolution_exprs).first())


def apply_quality_rules(
    measured: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
    false_alarm_rate: float = 1e-6,
    support: float = 0.75,
    prior_rows: float = 30,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the result of ``add_text_statistics``.

    A document fails the base rules if it is empty, has fewer than ``min_words`` words, or has more
    than ``max_repeat_percent`` of its words repeated. The remaining documents are used to fit a
    robust estimate of their group's ``FEATURES`` and get a Mahalanobis ``distance`` from it. They
    are kept unless that distance has a tail probability below ``false_alarm_rate`` under a normal
    distribution. Proportions have higher variance in short texts, so the covariance is scaled up
    proportionally for texts that are shorter than typical.

    Each group has its own estimate, shrunk by ``prior_rows`` towards that of its parent group
    (``by`` without its last column), and so on up to the whole table. NULL is a regular group key.
    For fitting, each group is deduplicated on ``min_hash`` so that duplicates cannot bias the
    estimates; every input row is still classified. Existing columns with the same names are
    overwritten. Empty input produces empty output.
    """
    repetitive_sql = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    failed_sql = f"n_words < {max(min_words, 1)} OR {repetitive_sql}"
    strata = {
        f"stratum{depth}": _stratum_key(by[:depth]) for depth in range(len(by) + 1)
    }
    features = {
        name: expr(f"IF({failed_sql}, NULL, {sql.format(count_column)})")
        for name, (sql, count_column, _) in FEATURES.items()
    }
    stratified_df = measured.select(
        struct("*").alias("row"),
        *STATISTIC_COLUMNS,
        *(key.alias(name) for name, key in strata.items()),
    )
    duplicate_groups = stratified_df.filter(f"NOT ({failed_sql})").groupBy(
        *strata, "min_hash"
    )
    deduplicated_df = duplicate_groups.agg(
        min_by(struct(*STATISTIC_COLUMNS), xxhash64(*STATISTIC_COLUMNS)).alias("one")
    )
    training_df = materialize(
        deduplicated_df.select(*strata, "one.*"), "distinct-statistics"
    )
    estimator = RobustCovarianceEstimator(
        list(FEATURES), _feature_resolutions(training_df), support, prior_rows
    )
    estimates = fit_robust_covariances(
        training_df.withColumns(features), list(strata), estimator
    )
    features_df = stratified_df.withColumns(
        features | {"stratum": col(f"stratum{len(by)}")}
    )
    threshold = chi_square_quantile(1 - false_alarm_rate, len(FEATURES))
    result_exprs = {
        "base_failed": failed_sql,
        "distance": "sqrt(squared_distance)",
        "kept": f"NOT ({failed_sql}) AND squared_distance <= {threshold}D",
    }
    passthrough_columns = [
        f"row.{quoted(name)}"
        for name in measured.columns
        if name.lower() not in result_exprs
    ]
    mean_inverse_length = training_df.selectExpr(
        "coalesce(avg(1 / n_words), 1)"
    ).first()[0]
    scored_df = with_squared_distance(
        features_df, estimates, list(FEATURES)
    ).withColumn(
        "squared_distance",
        expr(f"squared_distance * least(n_words * {mean_inverse_length}D, 1)"),
    )
    return scored_df.selectExpr(
        *passthrough_columns,
        *(f"{sql} AS {name}" for name, sql in result_exprs.items()),
    )
