"""Convert texts to word shingle sets and map groups of those sets back to their documents."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, first, monotonically_increasing_id

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.support import arrays, hashing, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.session import materialize


def threshold_to_fraction(shingle_words: int, threshold: float) -> Fraction:
    """Validate the arguments and convert the similarity threshold to its intended exact fraction."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("need at least one word per shingle and a threshold in (0, 1]")
    return Fraction(threshold).limit_denominator(10**6)


def shingle_sets(chunk: Ragged, width: int) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct shingle hashes and each text's set as indices into them."""
    words = texts.words(texts.lower_ascii(chunk)).hashes()
    # Pad non-empty texts that have too few words so that they yield exactly one shingle.
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    offsets = words.offsets + arrays.lengths_to_offsets(pad_lengths)
    _, shingles = hashing.window_hashes(Ragged(padded, offsets), width)
    hashes, shingle_ids = np.unique(shingles.values, return_inverse=True)
    pairs = np.sort(arrays.lengths_to_run_ids(shingles.lengths) << 32 | shingle_ids)
    pairs = pairs[arrays.run_starts(pairs)]
    return hashes, Ragged(
        pairs & 0xFFFFFFFF, pairs.searchsorted(np.arange(len(words) + 1) << 32)
    )


def set_keys(sets: Ragged, is_selected: np.ndarray) -> pa.Array:
    """Return a 128-bit digest for each selected set of hashes, and NULL for the others."""
    mixed = (hashing.mix(sets.values, seed).view(np.int64) for seed in range(2))
    digests = np.column_stack(
        [arrays.segment_sums(values, sets.offsets) for values in mixed]
    )
    return pa.array(
        [digest.tobytes() for digest in digests], pa.binary(), mask=~is_selected
    )


def row_rank_sql(id_column: str, text_column: str) -> str:
    """Return SQL for a key that identifies a row and orders it in its group, with NULL ids last."""
    doc_id = quoted(id_column)
    text = quoted(text_column)
    return f"named_struct('lacks_id', {doc_id} IS NULL, 'id', {doc_id}, 'text', xxhash64({text}))"


def deduplicate_sets(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``set_key`` with a ``set_id``, the minimum ``rank`` and a ``copies`` count."""
    distinct_sets = (
        rows.dropna(subset="set_key")
        .groupBy("set_key", "n_shingles")
        .agg(
            *(first(name).alias(name) for name in extra_columns),
            expr("min(rank) AS rank"),
            expr("count(*) AS copies"),
        )
    )
    return materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id()),
        "distinct-sets",
    )


def with_group_representative(
    rows: DataFrame, sets: DataFrame, components: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each row's ``rank``, ``n_shingles``, ``extra_columns`` and its group's minimum rank, ``first``."""
    labels = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    labels = labels.selectExpr(
        "set_key", "rank", "coalesce(root, set_id) AS root", *extra_columns
    )
    labels = materialize(labels, "components")
    min_ranks = materialize(
        labels.groupBy("root").agg(expr("min(rank) AS first")), "first-documents"
    )
    groups = materialize(
        skew_aware_left_join(labels, min_ranks, "root").select(
            "set_key", "first", *extra_columns
        ),
        "groups",
    )
    grouped = skew_aware_left_join(
        rows.select("rank", "n_shingles", "set_key"), groups, "set_key"
    )
    return grouped.withColumn("first", coalesce("first", "rank"))
