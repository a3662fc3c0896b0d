"""Score texts against the sharded tables of ``katz_model``.

Each block of documents looks up its distinct n-grams of all orders once, so even the most frequent
word costs only one record per block. The lookup keys are 64-bit hashes, which are about half the
size of the n-gram text. The block then uses the returned counts and backoff weights to evaluate the
backoff recursion at every token, starting from the unigram.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.katz_model import NGrams, KatzModel, Level
from tallyfit.llm.support import arrays, hashing, packets
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Reply,
    Request,
)
from tallyfit.llm.support.routing import add_up
from tallyfit.session import materialize

_BLOCKS_PER_SHARD = 3
_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


def _compute_lookup_keys(
    ngrams: NGrams, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and indices that sort them by shard, order and hash for best compression."""
    ngram_strings, orders = ngrams.spelt()
    keys = hashing.string_hashes(ngram_strings)
    hash_sort_indices = keys.argsort()
    groups = hashing.hash_to_shard(keys, n_shards) * orders[-1] + orders
    return (
        keys,
        hash_sort_indices[
            arrays.stable_sort_with_indices(groups[hash_sort_indices])[0]
        ],
    )


def _build_lookup_request(block: Block, _: None, order: int, n_shards: int) -> Request:
    keys, sort_indices = _compute_lookup_keys(NGrams(block.texts, order), n_shards)
    return Request(keys[sort_indices], [keys[sort_indices]])


def _look_up(keys: np.ndarray, levels: tuple[Level, ...]) -> np.ndarray:
    """Look up the count and log10 backoff weight of n-grams in one shard; both are 0 if unseen."""
    shard = hashing.hash_to_shard(keys[:1], levels[0].n_shards)[0]

    def read_column(name: str, source_levels: tuple[Level, ...]) -> list[pa.Array]:
        return [level.column(shard, name) for level in source_levels]

    stored_keys = hashing.string_hashes(
        Ragged.from_arrow(pa.concat_arrays(read_column("gram", levels)))
    )
    row_indices = (
        pc.index_in(keys, pa.array(stored_keys)).fill_null(len(stored_keys)).to_numpy()
    )
    counts = np.concatenate([*read_column("count", levels), [0]])
    weights = np.concatenate([*read_column("log_backoff", levels[:-1]), [0.0]])
    return np.rec.fromarrays(
        [counts[row_indices], weights.take(row_indices, mode="clip")]
    )


def _score_block(
    block: Block, reply: Reply, model: KatzModel, n_shards: int
) -> dict[str, np.ndarray]:
    ngrams = NGrams(block.texts, len(model.levels))
    unigrams = model.levels[0]
    ngram_stats = np.empty_like(reply.values)
    ngram_stats[_compute_lookup_keys(ngrams, n_shards)[1]] = reply.values
    counts, weights = (
        np.split(c, np.cumsum(ngrams.n_distinct)[:-1])
        for c in packets.fields(ngram_stats)
    )

    is_known = counts[0] > 0
    unigram_log_probs = np.zeros(len(is_known))
    unigram_log_probs[is_known] = unigrams.log_probs(
        counts[0][is_known], unigrams.n_tokens
    )
    oov_ids = np.flatnonzero(~is_known[1:]) + 1
    unigram_log_probs[oov_ids] = model.unknown_log_probs(
        ngrams.vocabulary.take(oov_ids)
    )
    scores = unigram_log_probs[ngrams.numbers[0]]
    for n, level in enumerate(model.levels[1:], 1):
        positions = np.flatnonzero(ngrams.numbers[n] >= 0)
        freqs = counts[n][ngrams.numbers[n][positions]]
        context_ids = ngrams.numbers[n - 1][positions - 1]
        scores[positions] += weights[n - 1][context_ids]
        scores[positions[freqs > 0]] = level.log_probs(
            freqs[freqs > 0], counts[n - 1][context_ids[freqs > 0]]
        )

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        token_values[ngrams.offsets[:-1]] = 0
        return np.add.reduceat(token_values, ngrams.offsets[:-1])

    baseline = np.log10((counts[0] + 1) / (unigrams.n_tokens + unigrams.n_distinct + 1))
    return {
        "n_tokens": np.diff(ngrams.offsets) - 1,
        "n_known": sum_per_text(is_known.astype(np.int64)[ngrams.numbers[0]]),
        "base_score": sum_per_text(baseline[ngrams.numbers[0]]),
        "score": sum_per_text(scores),
    }


def _score_corpus(corpus: DataFrame, model: KatzModel, block_bytes: int) -> DataFrame:
    blocks = BlockedCorpus(corpus, "key", "text", block_bytes)
    n_model_shards = model.levels[0].n_shards
    # Use several tasks per model shard when the corpus is much larger than the training corpus.
    min_shards = max(blocks.size / (_BLOCKS_PER_SHARD * block_bytes), 1)
    n_shards = n_model_shards * math.ceil(min_shards / n_model_shards)
    build_request = partial(
        _build_lookup_request, order=len(model.levels), n_shards=n_shards
    )
    lookup = partial(_look_up, levels=model.levels)
    replies = blocks.ask(
        build_request, lookup, n_shards, combine=partial(add_up, n_sums=0)
    )
    score_block = partial(_score_block, model=model, n_shards=n_shards)
    return materialize(
        blocks.with_columns(score_block, _RESULT_SCHEMA, replies, keep_text=False),
        "scores",
    )


def compute_katz_scores(
    docs: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    n_waves: int = 2,
) -> DataFrame:
    """Return one row per id with ``score``, the log10 probability of its words and end token.

    ``n_known`` is how many of the ``n_tokens`` tokens were seen in training. ``base_score`` is a
    unigram baseline: the log10 probability with add-one smoothing over the vocabulary and one
    unknown token. Documents are scored in ``n_waves`` sequential batches to reduce peak shuffle
    disk usage.

    NULL text is treated as empty, and empty input gives empty output. Rows that share an id,
    including a NULL id, form one document: each row is scored separately and the results are
    summed. A very long text is scored by a single task, whose memory use grows with the text size.
    Other columns are ignored.
    """
    corpus = docs.select(quoted(id_column), quoted(text_column)).toDF("key", "text")
    wave_id = pmod(F.hash("key", "text"), lit(n_waves))
    wave_scores = (
        _score_corpus(corpus.filter(wave_id == n), model, block_bytes)
        for n in range(n_waves)
    )
    scored = reduce(DataFrame.union, wave_scores)
    totals = (F.sum(name).alias(name) for name in scored.columns[1:])
    return scored.groupBy(col("key").alias(id_column)).agg(*totals)
