"""Corpus queries, each taking a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each as ``NAME.parquet``, and
optionally ``url_labels`` (url, blocked). The SQL following a query is its DuckDB reference version.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from tallyfit.llm import warc
from tallyfit.llm.collocations import best_collocations, score_collocations
from tallyfit.llm.decontamination import find_benchmark_passages
from tallyfit.llm.jaccard_join import cluster_similar_documents
from tallyfit.llm.katz_model import fit_katz_model
from tallyfit.llm.katz_scoring import compute_katz_scores
from tallyfit.llm.minhash_dedup import find_near_duplicates
from tallyfit.llm.quality_classifier import fit_line_classifier, score_quality
from tallyfit.llm.quality_rules import apply_quality_rules, add_text_statistics
from tallyfit.llm.sentencepiece_codec import encode_texts
from tallyfit.llm.substring_dedup import remove_repeated_windows
from tallyfit.llm.suffix_dedup import PASSAGE_BYTES, remove_repeated_bytes
from tallyfit.llm.url_examples import generate_seed_urls
from tallyfit.llm.url_filter import ALLOW, BLOCK, fit_url_model, classify_urls
from tallyfit.session import materialize, new_work_folder
from tallyfit.sources.folder import Folder
from tallyfit.sources.tables import read_table, table_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given held-out fold. A NULL id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched items and positions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "contaminated",
        "array_distinct(matches.item_id) AS item_ids",
        "match_bytes",
        "matches",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``URL_RULES``, falling back to a model.

    The model is trained on the ``url_labels`` table if it exists, or on ``generate_seed_urls``.
    """
    has_labels = Folder(spark, table_path(data_dir, "url_labels")).exists()
    labelled_urls = (
        read_table(spark, data_dir, "url_labels")
        if has_labels
        else generate_seed_urls(spark)
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    return encode_texts(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "parity",
        "round_trip",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on 6/7 of the corpus, and with a baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_katz_model(docs.filter(~held_out))
    return compute_katz_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.levels[0].n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once from each document.

    A 50-word passage can be shorter than 400 bytes, so ``n_repeated`` also counts the bytes covered
    by repeats of length ``PASSAGE_BYTES``.
    """
    docs = _read_documents(spark, data_dir)
    return remove_repeated_bytes(
        docs, min_bytes=400, measured_bytes=PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated",
        "n_repeated > 0 AS has_repeated_passage",
        "removed",
        "make_valid_utf8(string(kept)) AS kept_text",
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of 3-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_similar_documents(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def _components_sql(shingle_words: int, threshold_percent: int) -> str:
    return rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, unnest(range(len(list))) AS place
    FROM texts
), postings AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS {shingle_words - 1} PRECEDING) AS shingle
    FROM words QUALIFY place + 1 >= least({shingle_words}, n)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN postings USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
        FROM postings a JOIN postings b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= {threshold_percent} * (a.n_shingles + b.n_shingles - overlap)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


SIMILARITY_COMPONENTS_SQL = _components_sql(3, 90)


def round_trip_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives and read the records back."""
    pages = read_table(spark, data_dir, "pages")
    return warc.archive_pages(pages, new_work_folder(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows across the corpus, keeping the first occurrence of each."""
    return remove_repeated_windows(
        _read_documents(spark, data_dir), window=20
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


REPEATED_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents
), words AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, unnest(range(len(list))) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS content
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 20 <= n
           AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line classifier trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(docs, fit_line_classifier(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    stats_df = add_text_statistics(
        _read_documents(spark, data_dir, "lang", "source")
    ).drop("text")
    return apply_quality_rules(materialize(stats_df, "text-statistics")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations for each language."""
    return best_collocations(
        score_collocations(_read_documents(spark, data_dir, "lang")), 2_000
    )


TOP_COLLOCATIONS_SQL = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, count(*) AS f FROM (
        SELECT lang, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM clauses, range(1, 4) sizes(size)
    ) GROUP BY ALL
), totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(phrase) = 1 GROUP BY ALL
), held AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f
    FROM counts WHERE len(phrase) = 3 AND f >= 10
), cuts AS (
    SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k FROM counts c
    WHERE f >= 10 AND NOT EXISTS (
        FROM held h WHERE h.lang = c.lang AND h.phrase = c.phrase AND 100 * h.f >= 50 * c.f)
), scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose 5-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=5, threshold=0.85
    )


NEAR_DUPLICATE_GROUPS_SQL = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_components_sql(5, 85)})"
)
