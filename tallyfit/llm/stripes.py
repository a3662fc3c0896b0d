"""Count phrases with the stripes pattern: each prefix maps to counts of the words that follow it.

Each task builds stripes from its texts. Spark then shuffles them by prefix, and they are summed
elementwise (Lin and Dyer 2010, section 3.2). The end of a clause counts as a next word, so the
entries of a stripe sum to the frequency of its prefix.

A common word is followed by much of the vocabulary, so its stripes would skew the merge. Wide
stripes are therefore salted across shards, and the prefix's own shard receives only an empty
placeholder that marks its stripe as partial. A final Spark aggregation sums the partial stripes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyfit.llm.support import arrays, hashing, packets, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import choose_num_partitions, estimate_text_bytes
from tallyfit.llm.support.memory import reuse_freed_memory
from tallyfit.llm.support.routing import PACKET_SCHEMA, CombinedRecords, ShardRouter

# Catch-all entry for the end of a clause and for next words below the minimum count.
OTHER_WORD = ""
MAX_STRIPE_WIDTH = 2_048
# Building or merging stripes takes about 50 times as much memory as the input text.
CHUNK_BYTES = 5 * 2**19
_CLAUSE_ENDS = texts.byte_lookup_table(b".,;:!?\n\x0b\x0c\r")
_SPACE = pa.scalar(b" ", pa.large_binary())
_STRIPES_SCHEMA = "prefix string, stripe map<string, bigint>"


@dataclass(frozen=True)
class Stripes:
    """A batch of stripes. ``words`` indexes ``vocabulary``, whose first entry is ``OTHER_WORD``."""

    prefixes: pa.Array
    is_part: np.ndarray
    vocabulary: pa.Array
    words: Ragged
    counts: np.ndarray

    @staticmethod
    def of_texts(groups: pa.Array, chunk: Ragged, max_prefix_words: int) -> Stripes:
        """Build a stripe for every prefix of up to ``max_prefix_words`` words.

        The stripe of the empty prefix holds only its total count.
        """
        is_clause_end = _CLAUSE_ENDS.take(chunk.values)
        words = texts.Spans(
            texts.lower_ascii(chunk), ~is_clause_end & ~texts.is_space(chunk.values)
        )
        vocabulary, codes = _dictionary_encode(words.strings())
        clause_ids = np.flatnonzero(is_clause_end).searchsorted(words.starts)
        is_clause_start = arrays.run_starts(
            clause_ids, arrays.lengths_to_run_ids(words.counts)
        )
        continuation_codes = np.append(np.where(is_clause_start, 0, codes), 0)

        prefixes, prefix_ids = arrays.dictionary_encode_strings(
            groups.cast(pa.large_binary())
        )
        prefix_ids = np.repeat(prefix_ids, words.counts)
        positions = np.arange(len(codes))
        levels = []
        for length in range(max_prefix_words + 1):
            next_codes = continuation_codes[positions] if length else codes
            entries, entry_ids = np.unique(
                prefix_ids << 32 | next_codes, return_inverse=True
            )
            stripe_ids = entries >> 32
            word_ids = entries & 0xFFFFFFFF
            offset = sum(len(level[0]) for level in levels)
            levels.append(
                (
                    prefixes,
                    offset + stripe_ids,
                    word_ids * (length > 0),
                    np.bincount(entry_ids),
                )
            )
            if length < max_prefix_words:
                # Every entry other than OTHER_WORD becomes a prefix at the next level.
                parts = prefixes.take(stripe_ids[word_ids > 0]), vocabulary.take(
                    word_ids[word_ids > 0]
                )
                prefixes = pc.binary_join_element_wise(*parts, _SPACE)
                prefix_ids = np.cumsum(word_ids > 0)[entry_ids[next_codes > 0]] - 1
                positions = positions[next_codes > 0] + 1
        prefixes, *entries = zip(*levels)
        prefixes = pa.concat_arrays(prefixes)
        word_counts = _sum_word_counts(len(prefixes), *map(np.concatenate, entries))
        return Stripes(
            prefixes, np.zeros(len(prefixes), bool), vocabulary, *word_counts
        )

    @staticmethod
    def merged(
        prefixes: Ragged,
        is_partial: np.ndarray,
        word_bytes: Ragged,
        word_lengths: Ragged,
        counts: Ragged,
    ) -> Stripes:
        """Sum stripes with the same prefix elementwise, given the columns from ``records``."""
        distinct_prefixes, prefix_ids = arrays.dictionary_encode_strings(
            prefixes.to_binary()
        )
        words = Ragged(
            word_bytes.values, arrays.lengths_to_offsets(word_lengths.values)
        )
        vocabulary, codes = _dictionary_encode(words.to_binary())
        word_counts = _sum_word_counts(
            len(distinct_prefixes),
            np.repeat(prefix_ids, counts.lengths),
            codes,
            counts.values,
        )
        return Stripes(
            distinct_prefixes,
            np.bincount(prefix_ids, is_partial) > 0,
            vocabulary,
            *word_counts,
        )

    def records(self, n_shards: int, max_width: int) -> CombinedRecords:
        """Serialise each stripe to a record and assign it a shard.

        A wide stripe is salted, and an empty partial stripe is sent to its unsalted shard.
        """
        hashes = hashing.string_hashes(Ragged.from_arrow(self.prefixes))
        is_wide = self.words.lengths > max_width
        salts = arrays.segment_sums(self.counts * self.words.values, self.words.offsets)
        salted_hashes = np.where(is_wide, hashes ^ hashing.mix(salts), hashes)
        shards = hashing.hash_to_shard(
            np.append(salted_hashes, hashes[is_wide]), n_shards
        )
        order = np.argsort(shards, kind="stable")
        stripe_ids = np.append(np.arange(len(hashes)), np.flatnonzero(is_wide))[order]
        widths = self.words.lengths[stripe_ids] * (order < len(hashes))
        entry_ids = arrays.concat_ranges(self.words.offsets[stripe_ids], widths)
        offsets = arrays.lengths_to_offsets(widths)
        words = Ragged.from_arrow(self.vocabulary.take(self.words.values[entry_ids]))
        columns = [
            Ragged.from_arrow(self.prefixes.take(stripe_ids)),
            (self.is_part | is_wide)[stripe_ids],
            Ragged(words.values, words.offsets[offsets]),
            Ragged(_downcast(words.lengths), offsets),
            Ragged(_downcast(self.counts[entry_ids]), offsets),
        ]
        return CombinedRecords(shards[order], columns)

    def frequent(self, min_count: int) -> pa.Table:
        """Return a row per stripe, pruning complete stripes and leaving partial ones unchanged.

        Prefixes below ``min_count`` are dropped, and words below it are counted as ``OTHER_WORD``.
        """
        keep_mask = self.is_part | (
            arrays.segment_sums(self.counts, self.words.offsets) >= min_count
        )
        stripe_ids = arrays.lengths_to_run_ids(self.words.lengths)
        word_ids = self.words.values * (
            self.is_part[stripe_ids] | (self.counts >= min_count)
        )
        entries = (np.cumsum(keep_mask)[stripe_ids] - 1, word_ids, self.counts)
        words, counts = _sum_word_counts(
            keep_mask.sum(), *(column[keep_mask[stripe_ids]] for column in entries)
        )
        keys = arrays.binary_to_string(self.vocabulary.take(words.values))
        stripes = pa.MapArray.from_arrays(words.offsets, keys, counts)
        return pa.table(
            {
                "prefix": arrays.binary_to_string(self.prefixes.filter(keep_mask)),
                "stripe": stripes,
            }
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    other_word = pa.array([OTHER_WORD], words.type)
    vocabulary, codes = arrays.dictionary_encode_strings(
        pa.concat_arrays([other_word, words])
    )
    return vocabulary, codes[1:]


def _sum_word_counts(
    n_stripes: int, stripe_ids: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each stripe's distinct word ids and their total counts."""
    entries, entry_ids = np.unique(stripe_ids << 32 | word_ids, return_inverse=True)
    offsets = arrays.lengths_to_offsets(np.bincount(entries >> 32, minlength=n_stripes))
    return Ragged(entries & 0xFFFFFFFF, offsets), np.bincount(entry_ids, counts).astype(
        np.int64
    )


def count_stripes(
    corpus: DataFrame,
    max_prefix_words: int,
    min_count: int,
    chunk_bytes: int = CHUNK_BYTES,
    max_width: int = MAX_STRIPE_WIDTH,
) -> DataFrame:
    """Aggregate ``group`` and ``text`` rows into stripes, as ``prefix``, ``word``, ``count`` rows.

    A prefix is the group, which must not contain spaces, followed by its words, joined by spaces.
    The result has every prefix that occurs at least ``min_count`` times, with each word that
    follows it at least that often. The remainder of its count goes to ``OTHER_WORD``.
    """
    n_shards = choose_num_partitions(
        corpus, estimate_text_bytes(corpus, col("text")), chunk_bytes
    )
    router = ShardRouter.to(n_shards)
    to_records = partial(Stripes.records, n_shards=n_shards, max_width=max_width)

    def build_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in batches:
            chunk = Ragged.from_arrow(batch["text"])
            for row_slice in arrays.bounded_slices(chunk.lengths + 1, chunk_bytes):
                stripes = Stripes.of_texts(
                    batch["group"][row_slice], chunk[row_slice], max_prefix_words
                )
                yield pa.record_batch(router.deal(*to_records(stripes)[:2]))

    def merge_shard(shard: pa.Table) -> pa.Table:
        reuse_freed_memory()
        return Stripes.merged(*packets.unpack_and_concat(shard["packet"])[0]).frequent(
            min_count
        )

    # Sort so that a retried task produces the same chunks and therefore salts the same stripes.
    packets_df = corpus.sortWithinPartitions("group", "text").mapInArrow(
        build_stripes, PACKET_SCHEMA
    )
    shards_df = router.delivered(
        packets_df, lambda _, *records: to_records(Stripes.merged(*records))
    )
    stripes_df = shards_df.groupBy("shard").applyInArrow(merge_shard, _STRIPES_SCHEMA)
    entries_df = stripes_df.selectExpr("prefix", "explode(stripe) AS (word, count)")
    total = F.sum("count").alias("count")
    word_or_other = (
        when(col("count") >= min_count, col("word")).otherwise(OTHER_WORD).alias("word")
    )
    return (
        entries_df.groupBy("prefix", "word")
        .agg(total)
        .groupBy("prefix", word_or_other)
        .agg(total)
    )
