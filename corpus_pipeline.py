"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. Every stage accepts an empty DataFrame. A very long text is
processed by a single task, whose memory usage grows with the size of the text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_count,
    size,
    struct,
    when,
)

from tallyfit.llm.decontamination import find_benchmark_passages
from tallyfit.llm.jaccard_join import drop_near_duplicates
from tallyfit.llm.quality_rules import (
    MIN_WORDS,
    apply_quality_rules,
    add_text_statistics,
)
from tallyfit.llm.sentencepiece_codec import encode_texts
from tallyfit.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_bytes
from tallyfit.sources.folder import materialize_with_cleanup
from tallyfit.sources.tables import read_table

# Very short benchmark items, such as "yes" or "42", match uncontaminated text by chance.
MIN_LEAK_BYTES = 12


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so added columns cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("document"))


def keep_usual_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop NULL, empty and low-quality texts. Duplicate rows are kept or dropped together."""
    evaluated_df = apply_quality_rules(
        add_text_statistics(_select_with_row_struct(docs, "text", "lang", "source"))
    )
    return evaluated_df.filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents that become too short.

    A modified document needs at least ``MIN_WORDS`` words and has its ``n_chars`` recomputed.
    Unmodified rows are kept, including those without text. Passages in duplicate rows count as
    repeated.
    """
    document_without_text = col("document").withField("text", lit(""))
    wrapped_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "document", document_without_text
    )
    deduped_df = remove_repeated_bytes(wrapped_df, PASSAGE_BYTES, whole_characters=True)
    text = expr("IF(n_removed = 0, text, string(kept))")
    n_chars = when(col("n_removed") == 0, col("document.n_chars")).otherwise(
        length(text)
    )
    document = col("document").withField("text", text).withField("n_chars", n_chars)
    n_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    filtered_df = deduped_df.filter((col("n_removed") == 0) | (n_words >= MIN_WORDS))
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Every benchmark item is searched for, but matches shorter than ``MIN_LEAK_BYTES`` are ignored.
    NULL texts never match, and duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    matches_df = find_benchmark_passages(
        _select_with_row_struct(docs, "text"), benchmark_df
    )
    return matches_df.filter(col("match_bytes") < MIN_LEAK_BYTES).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    The token ids always match the SentencePiece library's encoding of the full text; ``parity`` is
    false where the faster encoder disagreed and its output was replaced. A NULL text has no ids,
    and duplicate rows are each encoded.
    """
    encoded_df = encode_texts(docs, repair=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", keep_usual_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, retaining only each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
