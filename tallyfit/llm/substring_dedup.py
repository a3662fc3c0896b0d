"""Deduplicate repeated word windows, using a count-min sketch as a prefilter.

1. Each block builds a sketch of its windows. Spark merges the sketches, one hash range per task, so
   the merged sketch scales with the corpus and is never broadcast.
2. A count-min sketch never underestimates, so a window with an estimate of one is unique. Only the
   remaining windows are grouped by fingerprint to find their first occurrence.
3. The words of all later occurrences are removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.support import arrays, hashing, texts
from tallyfit.llm.support.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Reply,
    Request,
)
from tallyfit.llm.support.routing import CombinedRecords

SKETCH_ROWS = 3
COUNTERS_PER_WINDOW = 4
_BLOCKS_PER_SHARD = 2
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string"


def _build_sparse_sketch(block: Block, _: None, window: int) -> Request:
    """Build the block's sparse sketch: a counter address and a count for each distinct window.

    Counts are capped at two, since it only matters whether a window repeats.
    """
    _, hashes = hashing.window_hashes(texts.words(block.texts).hashes(), window)
    keys, counts = np.unique(hashes.values, return_counts=True)
    return Request(
        keys, [keys.astype(np.uint32), np.minimum(counts, 2).astype(np.uint8)]
    )


def estimate_counts(
    addresses: np.ndarray, counts: np.ndarray, rows: int, counters_per_window: float
) -> np.ndarray:
    """Merge sparse sketches and return each entry's count-min estimate, capped at two."""
    width = max(int(counters_per_window * len(addresses)), 1)
    estimates = np.full(len(addresses), 2.0)
    for row in range(rows):
        columns = hashing.hash_to_shard(hashing.mix(addresses, seed=row), width)
        np.minimum(
            estimates, np.bincount(columns, counts, width)[columns], out=estimates
        )
    return estimates.astype(np.uint8)


def _find_candidate_windows(block: Block, estimates: Reply, window: int) -> Request:
    """Find the block's first occurrence of each window that is estimated to repeat.

    The request's ``notes`` hold masks of the first and later occurrences. Later occurrences are
    known duplicates and need no further check.
    """
    words = texts.words(block.texts)
    starts, hashes = hashing.window_hashes(words.hashes(), window)
    is_candidate = np.empty(0, bool)
    if estimates.values is not None:
        is_candidate = (
            estimates.values[np.unique(hashes.values, return_inverse=True)[1]] > 1
        )
    checksums = hashing.window_hashes(words.hashes(seed=1), window)[1].values[
        is_candidate
    ]
    keys = hashes.values[is_candidate]
    starts = starts[is_candidate]
    order = np.lexsort((checksums, keys))
    first_idx = np.sort(order[arrays.run_starts(keys[order], checksums[order])])
    first_idx = first_idx[np.argsort(keys[first_idx], kind="stable")]

    is_first, is_later = np.zeros((2, len(words.starts)), bool)
    is_first[starts[first_idx]] = True
    is_later[starts] = ~is_first[starts]
    ids = np.repeat(block.ids, words.counts)[starts[first_idx]]
    records = [keys[first_idx].astype(np.uint32), checksums[first_idx], ids]
    return Request(keys[first_idx], records, [is_first, is_later])


def _keep_earliest(
    shards: np.ndarray, addresses: np.ndarray, checks: np.ndarray, ids: np.ndarray
) -> CombinedRecords:
    """Keep the earliest record per fingerprint; the rest are known duplicates and get index -1."""
    order = np.lexsort((ids, checks, addresses, shards))
    first_idx = order[arrays.run_starts(shards[order], addresses[order], checks[order])]
    output_idx = np.full(len(order), -1)
    output_idx[first_idx] = np.arange(len(first_idx))
    return CombinedRecords(
        shards[first_idx],
        [addresses[first_idx], checks[first_idx], ids[first_idx]],
        output_idx,
    )


def _is_earliest(
    addresses: np.ndarray, checks: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    return (
        _keep_earliest(np.zeros(len(ids), np.uint8), addresses, checks, ids).numbers
        >= 0
    )


def _remove_duplicate_windows(
    block: Block, earliest: Reply, window: int
) -> dict[str, pa.Array | np.ndarray]:
    words = texts.words(block.texts)
    is_first, is_later = earliest.notes
    duplicate_starts = np.flatnonzero(is_later)
    if earliest.values is not None:
        starts, hashes = hashing.window_hashes(words.hashes(), window)
        is_requested = is_first[starts]
        requested_starts = starts[is_requested][
            np.argsort(hashes.values[is_requested], kind="stable")
        ]
        duplicate_starts = np.sort(
            np.concatenate([duplicate_starts, requested_starts[~earliest.values]])
        )
    spans = arrays.merge_spans(
        duplicate_starts, duplicate_starts + window, np.zeros_like(duplicate_starts)
    )
    keep_mask = ~arrays.span_mask(*spans[:2], len(words.starts))
    n_kept = arrays.segment_sums(keep_mask, words.offsets)
    kept_words = arrays.binary_to_string(words.strings().filter(keep_mask))
    kept_text = pc.binary_join(
        pa.ListArray.from_arrays(arrays.lengths_to_offsets(n_kept), kept_words), " "
    )
    return {
        "n_words": words.counts,
        "n_removed": words.counts - n_kept,
        "kept_text": kept_text,
    }


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_rows: int = SKETCH_ROWS,
    counters_per_window: float = COUNTERS_PER_WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that duplicates an earlier occurrence.

    Occurrences are ordered by integer document id, then by start position. Adds ``n_words``,
    ``n_removed`` and ``kept_text`` (the remaining words, joined by single spaces), replacing any
    columns of those names. The sketch size affects only performance, never the result. Windows are
    compared by a 96-bit fingerprint within their hash range.

    NULL text has no words, and text shorter than the window keeps all its words. Each row is a
    separate document: among rows with the same id, one is treated as the earliest, and NULL ids
    sort last. A text is never split across tasks, so task memory scales with text size. Empty input
    gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    if not isinstance(docs.select(quoted(id_column)).schema[0].dataType, IntegralType):
        raise ValueError(
            f"{id_column} orders the documents, so it must be an integer column"
        )
    blocks = BlockedCorpus(docs, id_column, text_column, block_bytes)
    n_shards = blocks.n_shards(_BLOCKS_PER_SHARD * block_bytes)
    merge_sketches = partial(
        estimate_counts, rows=sketch_rows, counters_per_window=counters_per_window
    )
    estimates = blocks.ask(
        partial(_build_sparse_sketch, window=window), merge_sketches, n_shards
    )
    find_candidates = partial(_find_candidate_windows, window=window)
    earliest = blocks.ask(
        find_candidates, _is_earliest, n_shards, estimates, _keep_earliest
    )
    return blocks.with_columns(
        partial(_remove_duplicate_windows, window=window), _RESULT_SCHEMA, earliest
    )
