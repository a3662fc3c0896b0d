"""Score documents by the fraction of their text that is in high-quality lines.

A conditional random field (``line_crf``) classifies each line from its own features and those of
the two adjacent lines. It is trained on labelled documents; each line inherits its document's label.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.line_crf import LinearChainCRF, fit_crf, predict_marginals
from tallyfit.llm.support import arrays, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.session import materialize

MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 60_000
# Character classes whose fraction of a line is used as a feature.
_BYTE_CLASSES = [
    texts.byte_lookup_table(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>{}[]=_~^\\",
    )
]
_SENTENCE_ENDS = texts.byte_lookup_table(b".!?\"'")
_N_LINE_FEATURES = len(_BYTE_CLASSES) + 7


def _extract_line_features(chunk: Ragged) -> tuple[np.ndarray, texts.Spans]:
    """Return the features and spans of the non-empty lines. The first feature is the intercept."""
    lines = texts.split_lines(chunk)
    words = texts.words(chunk)
    line_lengths = lines.ends - lines.starts
    n_words = lines.count_within(words.starts)
    words_by_line = Ragged(words.hashes().values, arrays.lengths_to_offsets(n_words))
    n_repeats = arrays.segment_sums(
        texts.flag_repeated_hashes(words_by_line)[0], words_by_line.offsets
    )
    class_counts = [
        lines.count_within(np.flatnonzero(lookup.take(chunk.values)))
        for lookup in _BYTE_CLASSES
    ]
    columns = [
        np.ones(len(line_lengths)),
        np.log(line_lengths / 100) / 2,
        np.log(line_lengths / np.maximum(n_words, 1) / 6),
        np.repeat(np.log(np.maximum(chunk.lengths, 1) / 1000) / 2, lines.counts),
        2 * n_repeats / np.maximum(n_words, 1),
        texts.flag_repeated_hashes(lines.hashes())[0],
        _SENTENCE_ENDS[chunk.values[lines.ends - 1]],
        *(4 * np.sqrt(counts / line_lengths) for counts in class_counts),
    ]
    return np.column_stack(columns).astype(np.float32), lines


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, zero-padded at document edges."""
    is_first = np.isin(np.arange(len(features)), offsets)[:, None]
    prev_features = np.where(is_first, 0, np.roll(features, 1, axis=0))
    next_features = np.roll(np.where(is_first, 0, features), -1, axis=0)
    return np.hstack([features, prev_features, next_features], dtype=float)


def _extract_flat_features(chunk: Ragged) -> pa.ListArray:
    features, lines = _extract_line_features(chunk)
    return Ragged(features.ravel(), lines.offsets * _N_LINE_FEATURES).to_lists()


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Sample the labelled texts with the lowest id hashes, up to the document and line limits."""
    majority_labels = (
        labels.dropna().groupBy("id").agg(expr("int(avg(label) >= 0.5) AS label"))
    )
    sampled_labels = (
        majority_labels.withColumn("key", xxhash64("id"))
        .orderBy("key")
        .limit(max_documents)
    )
    grouped_docs = (
        docs.dropna().join(broadcast(sampled_labels), "id").groupBy("key", "label")
    )
    n_lines = expr("octet_length(text) - octet_length(replace(text, '\\n')) + 1")
    examples = grouped_docs.agg(F.min("text").alias("text")).withColumn(
        "n_lines", n_lines
    )
    examples = materialize(
        examples.filter(col("n_lines") <= max_lines), "labelled-texts"
    )
    running_totals = examples.select(
        "key", F.sum("n_lines").over(Window.orderBy("key")).alias("total")
    )
    return examples.join(
        broadcast(running_totals.filter(col("total") <= max_lines)), "key"
    )


def fit_line_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Train the line classifier on documents joined by id to ``labels`` of 1 (good) or 0 (bad).

    Training uses a hash-based sample of whole documents, limited by ``max_documents`` and
    ``max_lines``. Documents are concatenated in pairs so that the model sees label transitions
    within a sequence. Rows with a NULL id, text or label are dropped. Ids are deduplicated, keeping
    the majority label (ties count as good) and the first text in sort order. With no training rows,
    every line scores 0.5.
    """
    examples = _sample_training_documents(
        docs.select(quoted(id_column), quoted(text_column)).toDF("id", "text"),
        labels.selectExpr(quoted(id_column), f"int({quoted(label_column)})").toDF(
            "id", "label"
        ),
        max_documents,
        max_lines,
    )
    features = texts.apply_text_udf(_extract_flat_features, "array<float>", col("text"))
    training_df = examples.select("key", "label", features.alias("features"))
    table = training_df.toArrow().sort_by("key")
    flat_features = Ragged.from_arrow(table["features"])
    offsets = flat_features.offsets // _N_LINE_FEATURES
    line_features = _add_context_features(
        flat_features.values.reshape(-1, _N_LINE_FEATURES), offsets
    )
    labels = np.repeat(table["label"].to_numpy(), np.diff(offsets))
    return fit_crf(
        line_features, labels, np.append(offsets[:-1:2], offsets[-1]), penalty
    )


def _score_chunk(chunk: Ragged, model: LinearChainCRF) -> pa.StructArray:
    features, lines = _extract_line_features(chunk)
    line_scores = predict_marginals(
        model, _add_context_features(features, lines.offsets), lines.offsets
    )
    doc_indices = arrays.lengths_to_run_ids(lines.counts)
    line_lengths = lines.ends - lines.starts
    good_bytes, total_bytes = (
        np.bincount(doc_indices, n, len(chunk))
        for n in (line_scores * line_lengths, line_lengths)
    )
    columns = [
        pa.array(good_bytes / np.maximum(total_bytes, 1)),
        Ragged(line_scores, lines.offsets).to_lists(),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "line_scores"])


def score_quality(
    docs: DataFrame, model: LinearChainCRF, text_column: str = "text"
) -> DataFrame:
    """Add ``line_scores`` (each non-empty line's probability of being good) and ``score``.

    ``score`` is the mean line score weighted by line length in bytes, or 0 if the text is NULL or
    has no non-empty lines. It depends only on the text, so duplicate rows get the same score. Even
    a very long text is scored in a single task, using about 400 bytes per line. Existing columns
    with the same names are overwritten. Empty input produces empty output.
    """
    result_type = "struct<score double, line_scores array<double>>"
    text = col(quoted(text_column))
    scores = texts.apply_text_udf(
        lambda chunk: _score_chunk(chunk, model), result_type, text
    )
    return texts.with_struct_fields(docs, scores, ["score", "line_scores"])
