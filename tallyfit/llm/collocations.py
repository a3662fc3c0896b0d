"""Find collocations: phrases whose words mostly co-occur, such as names and fixed expressions.

All statistics come from the merged ``stripes``. A prefix's entries are its one-word extensions:
their sum is the prefix's frequency, and their maximum shows whether a longer phrase accounts for
most of its occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    unhex,
    when,
)

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.stripes import (
    CHUNK_BYTES,
    MAX_STRIPE_WIDTH,
    OTHER_WORD,
    count_stripes,
)
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.llm.support.ranking import top_n_per_group
from tallyfit.session import materialize

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000
# ``tokens`` holds a phrase's language followed by its words. The head is the first k words and the
# tail is the rest; both start with the language so they can be looked up as stripe prefixes.
_HEAD_SQL = "array_join(slice(tokens, 1, k + 1), ' ')"
_TAIL_SQL = "concat_ws(' ', tokens[0], slice(tokens, k + 2, size(tokens)))"


def _prefix_key(prefix_sql: str) -> Column:
    return unhex(sha2(expr(prefix_sql), 256)).alias("key")


def _summarize_prefixes(entries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Compute each prefix's ``total`` count and its highest left or right ``extension`` count."""
    extension_count = when(col("word") != OTHER_WORD, col("count")).alias("extension")
    right_extensions_df = entries_df.select(
        _prefix_key("prefix"), col("count").alias("total"), extension_count
    )
    left_extensions_df = candidates_df.withColumn("k", lit(1)).select(
        _prefix_key(_TAIL_SQL), lit(0), "a"
    )
    summaries_df = (
        right_extensions_df.union(left_extensions_df)
        .groupBy("key")
        .agg(F.sum("total").alias("total"), F.max("extension").alias("extension"))
    )
    return materialize(summaries_df, "prefixes")


def _add_split_frequencies(
    candidates_df: DataFrame, summaries_df: DataFrame, max_words: int
) -> DataFrame:
    """Add the ``heads`` and ``tails`` frequency arrays, indexed by the split after k words.

    For k = 0, the head is just the language and the tail is the full phrase.
    """
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(0, size(tokens) - 2)) AS k"
    )
    join_keys = posexplode(array(_prefix_key(_HEAD_SQL), _prefix_key(_TAIL_SQL))).alias(
        "side", "key"
    )
    parts_df = skew_aware_left_join(
        materialize(splits_df.select("phrase", "a", "k", join_keys), "parts"),
        summaries_df,
        "key",
    )

    def collect_totals(side: int) -> Column:
        conditions = (f"side = {side} AND k = {k}" for k in range(max_words))
        return array(
            *(expr(f"max(IF({condition}, total, NULL))") for condition in conditions)
        )

    return parts_df.groupBy("phrase", "a").agg(
        collect_totals(0).alias("heads"),
        collect_totals(1).alias("tails"),
        expr("max(IF(side = 1 AND k = 0, extension, NULL)) AS extension"),
    )


def score_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    text_column: str = "text",
    language_column: str = "lang",
    chunk_bytes: int = CHUNK_BYTES,
    max_stripe_width: int = MAX_STRIPE_WIDTH,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words seen ``min_count``+ times per ``lang``.

    Text is lowercased (ASCII only), split into clauses on ``.,;:!?`` and line breaks, and tokenized
    on spaces and tabs. Phrases never cross clause boundaries. ``a`` is the phrase count, including
    overlaps, and ``n`` is the language's total word count. For a two-way split whose parts occur
    ``l`` and ``r`` times, ``score`` is exactly floor(``MAX_SCORE`` * a * a / (l * r)). The
    lowest-scoring split is reported, with ties going to the earliest. A phrase is dropped if a
    longer frequent phrase that contains it has at least ``subsumed_percent`` percent of its count.

    NULL text is treated as empty, a NULL language as "und", and invalid UTF-8 as U+FFFD. Duplicate
    rows are each counted, other columns are ignored, and empty input yields no phrases. A very long
    text is processed by a single task, whose memory usage grows with the size of the text.
    ``chunk_bytes`` and ``max_stripe_width`` limit per-task resources and do not affect the result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("need phrases of at least two words that occur at least once")
    language = coalesce(
        col(quoted(language_column)).cast("string"), lit(UNKNOWN_LANGUAGE)
    )
    corpus_df = docs.select(
        F.hex(language).alias("group"),
        make_valid_utf8(quoted(text_column)).alias("text"),
    )
    stripes_df = count_stripes(
        corpus_df, max_words - 1, min_count, chunk_bytes, max_stripe_width
    )
    entries_df = materialize(stripes_df, "stripes")
    candidates_df = entries_df.filter(col("word") != OTHER_WORD).selectExpr(
        "concat(prefix, ' ', word) AS phrase",
        "count AS a",
        "split(phrase, ' ') AS tokens",
    )
    phrases_df = _add_split_frequencies(
        candidates_df, _summarize_prefixes(entries_df, candidates_df), max_words
    )

    to_decimal = "CAST({} AS decimal(19))".format
    score_sql = (
        f"{to_decimal('a')} * a * {MAX_SCORE} DIV ({to_decimal('heads[k]')} * tails[k])"
    )
    split_sql = (
        f"named_struct('score', {score_sql}, 'k', k, 'l', heads[k], 'r', tails[k])"
    )
    min_split_sql = f"array_min(transform(sequence(1, size(array_compact(heads)) - 1), k -> {split_sql}))"
    unsubsumed_df = phrases_df.filter(
        f"extension IS NULL OR 100 * extension < {subsumed_percent} * a"
    )
    return unsubsumed_df.withColumn("cut", expr(min_split_sql)).selectExpr(
        "string(unhex(substring_index(phrase, ' ', 1))) AS lang",
        "substr(phrase, instr(phrase, ' ') + 1) AS phrase",
        *("a", "cut.l", "cut.r", "heads[0] AS n", "cut.score"),
    )


def best_collocations(scored_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of ``score_collocations`` per language, with a 1-based ``rank``.

    Rows are ordered by descending score, then descending count, then the phrase's UTF-8 bytes.
    """
    order_by = [desc("score"), desc("a"), asc("phrase")]
    ranked_df = top_n_per_group(
        materialize(scored_df, "collocations"), "lang", order_by, n
    )
    return ranked_df.selectExpr("lang", "rank", "* EXCEPT (lang, rank)")
