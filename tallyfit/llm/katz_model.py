"""A Katz backoff n-gram language model stored in sharded tables that scale with the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context of the first word. The probability of a seen n-gram is its Good-Turing discounted count
divided by its context count. An unseen n-gram gets the context's backoff weight times its
probability under the next shorter context (Katz 1987). The leftover unigram mass is distributed
over out-of-vocabulary (OOV) words by the ``spelling`` model. No n-grams are pruned.

Each order has a ``grams`` Parquet table with counts and, below the highest order, row-aligned
``probabilities`` and ``backoffs`` tables. They are hash-partitioned on the full n-gram, so a
frequent context is spread across all shards. Each shard is read or written in full by the Spark
task that receives its records, and writes are idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.spelling import N_BYTE_BIGRAMS, SpellingModel, byte_bigrams
from tallyfit.llm.support import arrays, hashing, packets, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import (
    BLOCK_BYTES,
    choose_num_partitions,
    estimate_text_bytes,
)
from tallyfit.llm.support.memory import reuse_freed_memory
from tallyfit.llm.support.routing import (
    MESSAGE_SCHEMA,
    PACKET_SCHEMA,
    ShardRouter,
    add_up,
    unpack_replies,
)
from tallyfit.session import materialize, new_work_folder
from tallyfit.sources import task_files
from tallyfit.sources.folder import Folder

END_TOKEN = b"\n"
SHARD_BYTES = 8 * 2**20
# Applied to counts that Good-Turing does not discount, so no continuation has zero probability.
FALLBACK_DISCOUNT = 0.01
_TABLE_SCHEMAS = {
    "grams": pa.schema({"gram": pa.large_binary(), "count": pa.int64()}),
    "probabilities": pa.schema({"log_prob": pa.float64()}),
    "backoffs": pa.schema({"log_backoff": pa.float64()}),
}
_COUNT_HISTOGRAM_SCHEMA = "length bigint, count bigint, n_grams bigint, n_tokens bigint"


@dataclass(frozen=True)
class Level:
    """The sharded tables and summary statistics for one n-gram order."""

    order: int
    folder: str
    n_shards: int
    n_tokens: int = 0
    n_distinct: int = 0
    discounts: tuple[float, ...] = (FALLBACK_DISCOUNT,)
    """Discounts subtracted from counts of 1, 2, etc.; the last applies to all higher counts."""
    left_over: float = 1.0
    """Fraction of the total count removed by discounting; for unigrams, the OOV probability."""

    def _path(self, table: str, shard: int) -> str:
        return f"{self.folder}/order-{self.order}/{table}/shard={shard}/rows.parquet"

    def write(self, table: str, shard: int, *columns: pa.Array | np.ndarray) -> None:
        """Write one shard of a table."""
        rows = pa.table(list(columns), schema=_TABLE_SCHEMAS[table])
        task_files.write_parquet(self._path(table, shard), rows)

    def column(self, shard: int, name: str) -> pa.Array:
        """Read a column of one shard from the table that contains it."""
        table = next(
            table for table, schema in _TABLE_SCHEMAS.items() if name in schema.names
        )
        return task_files.read_parquet(self._path(table, shard), [name])[
            0
        ].combine_chunks()

    def discounts_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count."""
        return np.take(self.discounts, counts - 1, mode="clip")

    def log_probs(
        self, counts: np.ndarray, context_counts: np.ndarray | int
    ) -> np.ndarray:
        """Compute log10 probabilities of seen n-grams from their counts and context counts."""
        return np.log10((counts - self.discounts_of(counts)) / context_counts)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model with one level per order and a spelling model for OOV words."""

    levels: tuple[Level, ...]
    spelling: SpellingModel
    known_share: float
    """Total probability that ``spelling`` assigns to in-vocabulary words."""

    def up_to(self, order: int) -> KatzModel:
        """Return the model truncated to the given order."""
        return replace(self, levels=self.levels[:order])

    def unknown_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the unigram log10 probabilities of OOV words."""
        log_scale = math.log10(self.levels[0].left_over / (1 - self.known_share))
        return log_scale + self.spelling.scores(Ragged.from_arrow(words))


class NGrams:
    """The dictionary-encoded n-grams of a chunk of texts, each padded with an end token on both sides."""

    def __init__(self, chunk: Ragged, order: int) -> None:
        words = texts.words(texts.lower_ascii(chunk))
        vocabulary, codes = arrays.dictionary_encode_strings(words.strings())
        self.vocabulary = pa.concat_arrays(
            [pa.array([END_TOKEN], vocabulary.type), vocabulary]
        )
        self.offsets = arrays.lengths_to_offsets(words.counts + 2)
        tokens = np.zeros(self.offsets[-1], np.int64)
        tokens[arrays.concat_ranges(self.offsets[:-1] + 1, words.counts)] = codes + 1
        # Per order, the id of the n-gram ending at each position, or -1 if too few tokens precede it.
        self.numbers, self._parts = [tokens], []
        n_preceding = arrays.concat_ranges(0, words.counts + 2)
        for context_length in range(1, order):
            positions = np.flatnonzero(n_preceding >= context_length)
            ngram_ids = np.full_like(tokens, -1)
            pairs = self.numbers[-1][positions - 1] << 32 | tokens[positions]
            distinct_pairs, ngram_ids[positions] = np.unique(pairs, return_inverse=True)
            self.numbers.append(ngram_ids)
            self._parts.append(distinct_pairs)

    @property
    def n_distinct(self) -> np.ndarray:
        """The number of distinct n-grams of each order."""
        return np.array([len(self.vocabulary), *map(len, self._parts)])

    def counts(self) -> np.ndarray:
        """Return the count of each distinct n-gram, concatenated by order."""
        counts = np.concatenate(
            [np.bincount(ngram_ids[ngram_ids >= 0]) for ngram_ids in self.numbers]
        )
        counts[0] -= len(self.offsets) - 1
        return counts

    def spelt(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct n-grams as space-joined strings, grouped by order, and their orders."""
        ngrams = [self.vocabulary]
        space = pa.scalar(b" ", self.vocabulary.type)
        for pairs in self._parts:
            context_and_token = ngrams[-1].take(pairs >> 32), self.vocabulary.take(
                pairs & 0xFFFFFFFF
            )
            ngrams.append(pc.binary_join_element_wise(*context_and_token, space))
        orders = (arrays.lengths_to_run_ids(self.n_distinct) + 1).astype(np.uint8)
        return Ragged.from_arrow(pa.concat_arrays(ngrams)), orders


def assign_shards(ngrams: Ragged, n_shards: int) -> np.ndarray:
    """Assign each n-gram to a shard by its hash."""
    return hashing.hash_to_shard(hashing.string_hashes(ngrams), n_shards)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int, route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    reuse_freed_memory()
    for batch in batches:
        for chunk in Ragged.from_arrow(batch["text"]).chunks(BLOCK_BYTES):
            chunk_ngrams = NGrams(chunk, order)
            ngrams, orders = chunk_ngrams.spelt()
            sort_indices, shards = arrays.stable_sort_with_indices(
                assign_shards(ngrams, n_shards)
            )
            columns = [ngrams, orders, chunk_ngrams.counts().astype(np.uint32)]
            yield pa.record_batch(
                route.deal(shards, [column[sort_indices] for column in columns])
            )


def _write_counts(
    partial_counts: pa.Table, levels: Iterable[Level], max_count: int
) -> pa.Table:
    """Write a shard's counts and return n-gram and token totals by count, with high counts in one bin."""
    reuse_freed_memory()
    shard = partial_counts["shard"][0].as_py()
    histograms = []
    (ngrams, orders, counts), _ = packets.unpack_and_concat(partial_counts["packet"])
    for level in levels:
        distinct, codes = arrays.dictionary_encode_strings(
            ngrams.to_binary().filter(orders == level.order)
        )
        totals = np.bincount(codes, counts[orders == level.order]).astype(np.int64)
        # Sort by hash so the row order does not depend on the arrival order of the partial counts.
        sort_indices = hashing.string_hashes(
            Ragged.from_arrow(distinct), seed=1
        ).argsort()
        level.write("grams", shard, distinct.take(sort_indices), totals[sort_indices])
        bins = np.minimum(totals, max_count + 2)
        bin_totals = np.bincount(bins), np.bincount(bins, totals).astype(np.int64)
        keys = np.full(len(bin_totals[0]), level.order), np.arange(len(bin_totals[0]))
        histograms.append(
            pa.table([*keys, *bin_totals], ["length", "count", "n_grams", "n_tokens"])
        )
    return pa.concat_tables(histograms)


def _request_lower_order_ngrams(
    shard: int, level: Level, route: ShardRouter
) -> pa.Table:
    """Send lookup requests for a shard's distinct contexts and suffixes to the next lower order.

    The request metadata holds each n-gram's context and suffix index, and the destination shards.
    """
    reuse_freed_memory()
    ngrams = level.column(shard, "gram")
    contexts = pc.list_element(
        pc.split_pattern(ngrams, " ", max_splits=1, reverse=True), 0
    )
    suffixes = pc.list_element(pc.split_pattern(ngrams, " ", max_splits=1), 1)
    distinct, codes = arrays.dictionary_encode_strings(
        pa.concat_arrays([contexts, suffixes])
    )
    lower_ngrams = Ragged.from_arrow(distinct)
    sort_indices, shards = arrays.stable_sort_with_indices(
        assign_shards(lower_ngrams, level.n_shards)
    )
    metadata = [*np.split(sort_indices.argsort()[codes], 2), shards]
    return route.send(
        shard,
        shards,
        [lower_ngrams[sort_indices]],
        [array.astype(np.uint32) for array in metadata],
    )


def _lookup_lower_order_ngrams(parts: Ragged, below: Level) -> np.ndarray:
    """Look up each requested n-gram's row index within its shard, count and log10 probability."""
    shard = assign_shards(parts[0:1], below.n_shards)[0]
    row_indices = pc.index_in(parts.to_binary(), below.column(shard, "gram")).to_numpy()
    columns = (
        below.column(shard, name).to_numpy()[row_indices]
        for name in ("count", "log_prob")
    )
    return np.rec.fromarrays([row_indices, *columns])


def _emit_backoff_sums(
    messages: pa.Table, level: Level, route: ShardRouter, highest: bool
) -> pa.Table:
    """Emit two partial sums per context for its backoff weight, and write probabilities if not ``highest``.

    The sums are the mass freed by discounting and the lower-order probability of the same tokens.
    """
    shard, (replies, (context_ids, suffix_ids, shards)) = messages["block"][
        0
    ].as_py(), unpack_replies(messages)
    replies = np.empty(0, "i4,i8,f8") if replies is None else replies
    row_indices, lower_counts, log_probs = packets.fields(replies)
    counts = level.column(shard, "count").to_numpy()
    if not highest:
        level.write(
            "probabilities", shard, level.log_probs(counts, lower_counts[context_ids])
        )
    discount_mass = (
        np.bincount(context_ids, level.discounts_of(counts), len(row_indices))
        / lower_counts
    )
    seen_mass = np.bincount(context_ids, (10**log_probs)[suffix_ids], len(row_indices))
    nonzero = np.flatnonzero(discount_mass)
    return pa.table(
        route.deal(
            shards[nonzero],
            [row_indices[nonzero], discount_mass[nonzero], seen_mass[nonzero]],
        )
    )


def _write_backoff_weights(sums: pa.Table, below: Level) -> pa.Table:
    """Write each context's backoff weight: its discount mass over the lower-order mass of unseen tokens."""
    shard = sums["shard"][0].as_py()
    (row_indices, *partial_sums), _ = packets.unpack_and_concat(
        sums.sort_by("packet")["packet"]
    )
    n_rows = len(below.column(shard, "count"))
    discount_mass, seen_mass = (
        np.bincount(row_indices, values, n_rows) for values in partial_sums
    )
    weights = np.where(discount_mass > 0, discount_mass, 1) / np.maximum(
        1 - seen_mass, np.finfo(float).eps
    )
    below.write("backoffs", shard, np.log10(weights))
    return pa.table({"shard": [shard]})


def _read_vocabulary(shard: int, unigrams: Level) -> Ragged:
    tokens = unigrams.column(shard, "gram")
    return Ragged.from_arrow(tokens.filter(pc.not_equal(tokens, END_TOKEN)))


def _write_unigram_probabilities(shard: int, unigrams: Level) -> pa.Table:
    """Write a shard's unigram probabilities and return the byte bigram counts of its vocabulary."""
    counts = unigrams.column(shard, "count").to_numpy()
    unigrams.write(
        "probabilities", shard, unigrams.log_probs(counts, unigrams.n_tokens)
    )
    bigram_counts = np.unique(
        byte_bigrams(_read_vocabulary(shard, unigrams)).values, return_counts=True
    )
    return pa.table(list(bigram_counts), ["pair", "n"])


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], max_count: int
) -> tuple[float, ...]:
    """Return Katz's Good-Turing discounts for counts 1 to ``max_count``, then ``FALLBACK_DISCOUNT``.

    ``FALLBACK_DISCOUNT`` is also used where the counts of counts give no ratio between 0 and 1.
    """
    n = np.array(
        [counts_of_counts.get(count, 0) for count in range(1, max_count + 2)], float
    )
    counts = np.arange(1, max_count + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (max_count + 1) * n[-1] / n[0]
        ratios = ((counts + 1) * n[1:] / (counts * n[:-1]) - correction) / (
            1 - correction
        )
    is_valid = (ratios > 0) & (ratios < 1) & (correction < 1)
    return (
        *np.where(is_valid, counts * (1 - ratios), FALLBACK_DISCOUNT).tolist(),
        FALLBACK_DISCOUNT,
    )


def _group_by_all_shards(
    packets_df: DataFrame, n_shards: int, *empty_columns: np.ndarray | Ragged
) -> GroupedData:
    """Group packets by shard, adding an empty packet to each so that every shard gets written."""
    shards = packets_df.sparkSession.range(n_shards).toDF("shard")
    return packets_df.union(
        shards.select("*", lit(packets.pack(empty_columns)))
    ).groupBy("shard")


def _map_shards(
    spark: SparkSession,
    level: Level,
    func: Callable[[int, Level], pa.Table],
    schema: str,
) -> DataFrame:
    shards = (
        spark.range(level.n_shards)
        .repartitionByRange(level.n_shards, "id")
        .groupBy("id")
    )
    return shards.applyInArrow(lambda key, _: func(key[0].as_py(), level), schema)


def _build_count_levels(
    corpus: DataFrame, levels: list[Level], max_count: int
) -> Iterator[Level]:
    """Write the n-gram counts of all orders in one scan and yield each level with its statistics."""
    n_shards = levels[0].n_shards
    route = ShardRouter.to(levels[0].n_shards)
    count_ngrams = partial(
        _count_ngrams, order=len(levels), n_shards=n_shards, route=route
    )
    counts = route.delivered(corpus.mapInArrow(count_ngrams, PACKET_SCHEMA), add_up)
    empty_columns = (
        Ragged.from_arrow(pa.array([], pa.binary())),
        np.empty(0, "u1"),
        np.empty(0, "u4"),
    )
    histograms = _group_by_all_shards(counts, n_shards, *empty_columns).applyInArrow(
        lambda rows: _write_counts(rows, levels, max_count), _COUNT_HISTOGRAM_SCHEMA
    )
    totals = (
        materialize(histograms, "gram-tallies")
        .groupBy("length", "count")
        .sum("n_grams", "n_tokens")
    )
    totals = totals.collect()
    for level in levels:
        counts_of_counts = {
            count: n for order, count, n, _ in totals if order == level.order
        }
        n_tokens = sum(n for order, _, _, n in totals if order == level.order)
        discounts = good_turing_discounts(counts_of_counts, max_count)
        total_discount = sum(
            n * discounts[min(count - 1, max_count)]
            for count, n in counts_of_counts.items()
        )
        yield replace(
            level,
            n_tokens=n_tokens,
            n_distinct=sum(counts_of_counts.values()),
            discounts=discounts,
            left_over=total_discount / n_tokens if n_tokens else 1.0,
        )


def _fit_spelling_model(
    spark: SparkSession, unigrams: Level
) -> tuple[SpellingModel, float]:
    """Write the unigram probabilities, then return the spelling model and its in-vocabulary mass."""
    bigram_counts = _map_shards(
        spark, unigrams, _write_unigram_probabilities, "pair bigint, n bigint"
    )
    totals = bigram_counts.groupBy("pair").sum("n").toArrow().columns
    spelling = SpellingModel.of(
        np.bincount(*(column.to_numpy() for column in totals), N_BYTE_BIGRAMS)
    )

    def compute_vocabulary_mass(shard: int, level: Level) -> pa.Table:
        return pa.table(
            {"share": [np.sum(10 ** spelling.scores(_read_vocabulary(shard, level)))]}
        )

    shard_masses = _map_shards(spark, unigrams, compute_vocabulary_mass, "share double")
    return spelling, shard_masses.agg(F.sum("share")).first()[0]


def _normalise(spark: SparkSession, level: Level, below: Level, highest: bool) -> None:
    """Compute and write the backoff weights of ``below`` from the n-grams in ``level``."""
    route = ShardRouter.to(level.n_shards)
    requests = _map_shards(
        spark, level, partial(_request_lower_order_ngrams, route=route), MESSAGE_SCHEMA
    )
    lookup = partial(_lookup_lower_order_ngrams, below=below)
    replies = route.answered(requests, lookup, partial(add_up, n_sums=0))
    sums = replies.groupBy("block").applyInArrow(
        lambda messages: _emit_backoff_sums(messages, level, route, highest),
        PACKET_SCHEMA,
    )
    sums = route.delivered(sums, partial(add_up, n_sums=2))
    grouped = _group_by_all_shards(
        sums, level.n_shards, np.empty(0, np.int32), *np.empty((2, 0))
    )
    written_shards = grouped.applyInArrow(
        lambda rows: _write_backoff_weights(rows, below), "shard bigint"
    )
    materialize(written_shards, "written-partitions")


def fit_katz_model(
    docs: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    folder: str | None = None,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams up to ``order`` and write its tables.

    Tables are written to ``folder`` (by default a new directory in the shared folder), with one
    shard per ``shard_bytes`` of text. Every row is counted, including duplicates. NULL text is
    treated as empty and contributes only the end token. A very long text is processed by a single
    task, whose memory use grows with the text size. A model fitted on no rows scores words by
    length alone and gives the end token probability 1.
    """
    if not 1 <= order < 256:
        raise ValueError("the order must be from 1 to 255")
    spark = docs.sparkSession
    corpus = docs.select(col(quoted(text_column)).alias("text"))
    folder = Folder(
        spark, folder or new_work_folder(spark, "language-model")
    ).location()
    n_shards = choose_num_partitions(
        corpus, estimate_text_bytes(corpus, col("text")), shard_bytes
    )
    empty_levels = [Level(n, folder, n_shards) for n in range(1, order + 1)]
    levels = tuple(_build_count_levels(corpus, empty_levels, max_discounted_count))
    spelling, vocabulary_mass = _fit_spelling_model(spark, levels[0])
    for below, level in zip(levels, levels[1:]):
        _normalise(spark, level, below, highest=level.order == order)
    return KatzModel(levels, spelling, vocabulary_mass)
