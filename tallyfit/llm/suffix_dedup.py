"""Exact substring deduplication using a sharded suffix array.

A suffix array only finds repeats within its own collection, so identical windows must be routed to
the same shard:

1. Each window is assigned an anchor: its minimizer, the substring with the lowest hash. Identical
   windows have identical anchors. Consecutive windows that share an anchor form a piece, which is
   less than two windows long.
2. Anchors are counted across the corpus. A piece whose anchor occurs once cannot contain a repeat.
   A hot anchor (one with many distinct pieces) would overload a task, so its pieces are split into
   single windows, each its own anchor, and counted again.
3. The pieces are sharded by anchor. Each shard indexes its pieces as one collection
   (``collection_bwt``) and finds repeats from the longest common prefix (LCP) values.

Hashes are only used for routing. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.collection_bwt import (
    build_index,
    symbols_to_bytes,
    common_prefix_lengths,
)
from tallyfit.llm.support import arrays, hashing
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    Reply,
    Request,
)
from tallyfit.llm.support.routing import add_up
from tallyfit.llm.support.texts import is_utf8_start_byte
from tallyfit.session import new_work_folder
from tallyfit.sources.folder import Folder

# Short enough to detect a 50-word passage, even if its words average only three letters.
PASSAGE_BYTES = 200
MAX_PIECES_PER_ANCHOR = 2_000
SYMBOL_BYTES = 32
_BLOCKS_PER_SHARD = 2
_UNIQUE, _SHARED, _CROWDED = range(3)
_WINDOW_BATCH_SIZE = 2**16
_RESULT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, n_repeated bigint, "
    "removed array<struct<start bigint, end bigint>>, kept binary"
)

_Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Pieces(NamedTuple):
    """Runs of consecutive windows in a block. ``leads`` is each anchor's offset in its piece."""

    starts: np.ndarray
    n_windows: np.ndarray
    window_bytes: np.ndarray
    leads: np.ndarray
    anchor_bytes: np.ndarray

    @staticmethod
    def joined(parts: Iterable[Sequence[np.ndarray]]) -> _Pieces:
        return _Pieces(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> _Pieces:
        return _Pieces(*(column[selection] for column in self))

    def anchors(self, data: np.ndarray) -> np.ndarray:
        return hashing.span_hashes(data, self.starts + self.leads, self.anchor_bytes)

    @property
    def sizes(self) -> np.ndarray:
        return self.n_windows + self.window_bytes - 1


def _anchor_positions(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the start position of each window's minimizer, taking the leftmost on ties."""
    positions = np.empty(max(len(data) - window + 1, 0), np.uint32)
    for start in range(0, len(positions), _WINDOW_BATCH_SIZE):
        batch = data[start : start + _WINDOW_BATCH_SIZE + window - 1].astype(np.uint32)
        hashes = hashing.rolling_hashes(batch, anchor_bytes) * (
            hashing.GOLDEN_GAMMA % 2**32
        )
        hash_positions = np.arange(start, start + len(hashes), dtype=np.uint64)
        positions[start : start + _WINDOW_BATCH_SIZE] = hashing.reduce_windows(
            hashes.astype(np.uint64) << 32 | hash_positions,
            window - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
    return positions


def _split_into_pieces(texts: Ragged, window: int) -> _Pieces:
    anchor_bytes = max(window // 3, 1)
    positions = _anchor_positions(texts.values, window, anchor_bytes)
    is_start = arrays.run_starts(positions)
    is_start[texts.offsets[texts.offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    last_window_starts = texts.offsets[texts.owner_of(starts) + 1] - window
    n_windows = np.minimum(
        np.diff(starts, append=len(is_start)), last_window_starts + 1 - starts
    )
    anchor_offsets = positions[starts] - starts
    window_sizes, anchor_sizes = (
        np.full_like(starts, size) for size in (window, anchor_bytes)
    )
    return _Pieces(starts, n_windows, window_sizes, anchor_offsets, anchor_sizes).take(
        n_windows > 0
    )


def _build_count_request(data: np.ndarray, pieces: _Pieces) -> Request:
    """Build a request with the anchor, content hash and count of each distinct piece.

    The request's ``notes`` hold the counts and all the pieces, in record order.
    """
    anchors = pieces.anchors(data)
    content_hashes = hashing.span_hashes(data, pieces.starts, pieces.sizes).astype(
        np.uint16
    )
    order = np.lexsort((content_hashes, anchors))
    offsets = arrays.run_offsets(anchors[order], content_hashes[order])
    first_indices = order[offsets[:-1]]
    counts = np.diff(offsets)
    records = [
        anchors[first_indices].astype(np.uint32),
        content_hashes[first_indices],
        counts,
    ]
    return Request(anchors[first_indices], records, [counts, *pieces.take(order)])


def _classify_anchors(
    anchors: np.ndarray, contents: np.ndarray, copies: np.ndarray, max_pieces: int
) -> np.ndarray:
    _, group_ids = np.unique(anchors, return_inverse=True)
    variants = np.sort(group_ids << 16 | contents)
    n_variants = np.bincount(variants[arrays.run_starts(variants)] >> 16)
    conditions = [n_variants > max_pieces, np.bincount(group_ids, copies) > 1]
    return np.select(conditions, [_CROWDED, _SHARED], _UNIQUE).astype(np.uint8)[
        group_ids
    ]


def _unpack_classified_pieces(census: Reply) -> tuple[_Pieces, np.ndarray]:
    counts, *columns = census.notes
    pieces = _Pieces(*columns[: len(_Pieces._fields)])
    return pieces, np.repeat([] if census.values is None else census.values, counts)


def _count_anchors(block: Block, _: None, windows: Iterable[int]) -> Request:
    pieces = _Pieces.joined(
        _split_into_pieces(block.texts, window) for window in windows
    )
    return _build_count_request(block.texts.values, pieces)


def _split_hot_anchors(block: Block, census: Reply) -> Request:
    """Recount hot-anchor pieces as single windows, carrying other shared pieces in ``notes``."""
    pieces, classes = _unpack_classified_pieces(census)
    hot_pieces = pieces.take(classes == _CROWDED)
    starts = arrays.concat_ranges(hot_pieces.starts, hot_pieces.n_windows)
    sizes = np.repeat(hot_pieces.window_bytes, hot_pieces.n_windows)
    single_windows = _Pieces(
        starts, np.ones_like(starts), sizes, np.zeros_like(starts), sizes
    )
    request = _build_count_request(block.texts.values, single_windows)
    return request._replace(notes=[*request.notes, *pieces.take(classes == _SHARED)])


def _emit_candidate_pieces(block: Block, census: Reply) -> Request:
    """Build a request with the bytes of each distinct piece that may contain a repeat."""
    single_windows, classes = _unpack_classified_pieces(census)
    pieces = _Pieces.joined(
        [single_windows.take(classes != _UNIQUE), census.notes[-len(single_windows) :]]
    )
    anchors = pieces.anchors(block.texts.values)
    order = np.argsort(anchors)
    pieces = pieces.take(order)
    data = block.texts.values.tobytes()
    piece_to_id = {}
    bounds = zip(
        pieces.starts.tolist(), pieces.sizes.tolist(), pieces.window_bytes.tolist()
    )
    id_iter = (
        piece_to_id.setdefault((data[pos : pos + n], w), len(piece_to_id))
        for pos, n, w in bounds
    )
    piece_ids = np.fromiter(id_iter, np.int64, len(order))
    _, first_indices, counts = np.unique(
        piece_ids, return_index=True, return_counts=True
    )
    contents = Ragged.from_arrow(
        pa.array([piece for piece, _ in piece_to_id], pa.large_binary())
    )
    records = [
        contents,
        pieces.window_bytes[first_indices],
        pieces.leads[first_indices],
        counts,
    ]
    return Request(
        anchors[order][first_indices],
        records,
        [pieces.starts, pieces.window_bytes, piece_ids],
    )


def _pad_to_symbols(contents: Ragged, left_padding: np.ndarray, width: int) -> Ragged:
    """Prefix each piece with ``left_padding`` zeros and right-pad it to whole symbols."""
    offsets = arrays.lengths_to_offsets(-(-(left_padding + contents.lengths) // width))
    padded = np.zeros(offsets[-1] * width, np.uint8)
    starts = offsets[:-1] * width + left_padding
    padded[arrays.span_mask(starts, starts + contents.lengths, len(padded))] = (
        contents.values
    )
    return Ragged(padded.view(f"S{width}"), offsets)


def _filter_suffixes(
    buffers: Iterable[np.ndarray], suffix_mask: np.ndarray
) -> np.ndarray:
    """Filter the index rows by ``suffix_mask`` and recompute the LCPs between the remaining rows.

    The last row of each buffer is always retained, so that its LCP carries over to the next buffer.
    """
    parts = []
    for rows in buffers:
        indices = np.append(
            np.flatnonzero(suffix_mask[rows["suffix"][:-1]]), len(rows) - 1
        )
        parts.append(rows[indices])
        parts[-1]["common"] = np.minimum.reduceat(
            rows["common"], np.append(0, indices[:-1] + 1)
        )
    return np.concatenate(parts)


def _rank_reversed_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each byte-reversed symbol, and each rank's LCP with the previous rank."""
    reversed_symbols = np.ascontiguousarray(symbols_to_bytes(symbols)[:, ::-1]).view(
        symbols.dtype
    )[:, 0]
    distinct, ranks = np.unique(reversed_symbols, return_inverse=True)
    return ranks, np.append(0, common_prefix_lengths(distinct[:-1], distinct[1:]))


def _find_repeated_windows(*records: np.ndarray | Ragged, folder: str) -> Ragged:
    """For each piece in a shard, flag the windows that occur more than once.

    Symbols are aligned to the anchors, so identical windows start the same number of bytes before
    a symbol boundary. Their suffixes therefore fall in one run of rows with high LCP values, and
    their preceding (BWT) symbols match in that many trailing bytes. Identical pieces are indexed
    once and weighted by their count.
    """
    _, (contents, windows, anchor_offsets, counts), piece_ids = add_up(
        np.zeros(len(records[0])), *records
    )
    width = min(SYMBOL_BYTES, windows.min())
    n_windows = contents.lengths - windows + 1
    left_padding = -anchor_offsets % width
    symbols = _pad_to_symbols(contents, left_padding, width)
    piece_indices = arrays.lengths_to_run_ids(symbols.lengths)
    positions = (
        arrays.concat_ranges(0, symbols.lengths) * width - left_padding[piece_indices]
    )
    follows_window_start = (positions >= 0) & (
        positions - width < n_windows[piece_indices]
    )
    index = _filter_suffixes(build_index(symbols, folder), follows_window_start)

    piece_indices = piece_indices[index["suffix"]]
    positions = positions[index["suffix"]]
    lcp, (bwt_ranks, reversed_lcp) = index["common"].copy(), _rank_reversed_symbols(
        index["preceding"]
    )
    is_repeated = Ragged(
        np.zeros(n_windows.sum(), bool), arrays.lengths_to_offsets(n_windows)
    )
    for window in np.unique(windows):
        limits = np.where(windows == window, n_windows, 0)[piece_indices]
        for shift in range(width):
            rows = np.flatnonzero((positions >= shift) & (positions - shift < limits))
            suffix_groups = np.cumsum(lcp < window - shift)[rows]
            prefix_groups = np.cumsum(reversed_lcp < shift)[bwt_ranks[rows]]
            _, group_ids = np.unique(
                suffix_groups << 32 | prefix_groups, return_inverse=True
            )
            rows = rows[
                np.bincount(group_ids, counts[piece_indices[rows]])[group_ids] > 1
            ]
            is_repeated.values[
                is_repeated.offsets[piece_indices[rows]] + positions[rows] - shift
            ] = True
    return is_repeated[piece_ids]


def _find_repeated_spans(texts: Ragged, repeats: Reply, window: int) -> _Spans:
    """Merge repeated windows of one length into spans, as (starts, ends, document indices)."""
    piece_starts, windows, piece_ids = repeats.notes
    repeat_starts = np.empty(0, np.int64)
    if repeats.values is not None:
        indices = np.flatnonzero(windows == window)
        indices = indices[np.argsort(piece_starts[indices])]
        is_repeated = repeats.values[piece_ids[indices]]
        repeat_starts = arrays.concat_ranges(
            piece_starts[indices], is_repeated.lengths
        )[is_repeated.values]
    return arrays.merge_spans(
        repeat_starts, repeat_starts + window, texts.owner_of(repeat_starts)
    )


def _expand_to_char_boundaries(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> _Spans:
    """Expand spans so that they do not split a UTF-8 character."""
    is_boundary = np.append(is_utf8_start_byte(texts.values), True)
    is_boundary[texts.offsets] = True
    while not (is_boundary[starts].all() and is_boundary[ends].all()):
        starts = starts - ~is_boundary[starts]
        ends = ends + ~is_boundary[ends]
    return arrays.merge_spans(starts, ends, doc_indices)


def _sizes(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    return np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)


def _remove_repeated_spans(
    block: Block, repeats: Reply, window: int, measured: int, whole_characters: bool
) -> dict[str, pa.Array | np.ndarray]:
    texts = block.texts
    spans = _find_repeated_spans(block.texts, repeats, window)
    starts, ends, doc_indices = (
        _expand_to_char_boundaries(texts, *spans) if whole_characters else spans
    )
    n_removed = _sizes(texts, starts, ends, doc_indices)
    remaining = texts.values[~arrays.span_mask(starts, ends, len(texts.values))]
    deduped = Ragged(remaining, arrays.lengths_to_offsets(texts.lengths - n_removed))
    doc_starts = texts.offsets[doc_indices]
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "n_repeated": _sizes(texts, *_find_repeated_spans(texts, repeats, measured)),
        "removed": arrays.struct_lists(
            doc_indices, len(texts), start=starts - doc_starts, end=ends - doc_starts
        ),
        "kept": deduped.to_binary().cast(pa.binary()),
    }


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    measured_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    scratch_folder: str | None = None,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Adds the columns ``n_bytes``, ``n_removed``, ``removed`` (the maximal
    removed spans, as byte offsets) and ``kept`` (the remaining bytes). With ``whole_characters``,
    a partially matched character is removed entirely, so ``kept`` remains valid text.
    ``n_repeated`` counts the bytes covered by repeats of ``measured_bytes`` (default:
    ``min_bytes``), so the same index can report passages that are too short to remove. Existing
    columns with these names are overwritten.

    NULL text is treated as empty, and an empty input gives an empty output. Every row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Each document
    is split by a single task, whose memory use grows with the document's size. Temporary index
    files are written to ``scratch_folder``, which defaults to a directory in the shared folder.
    ``max_pieces_per_anchor`` (must be below 65,536) and ``block_bytes`` limit task size and do not
    affect the result.
    """
    measured = min_bytes if measured_bytes is None else measured_bytes
    if min(min_bytes, measured) < 1:
        raise ValueError("a repeat has at least one byte")
    spark = docs.sparkSession
    folder = Folder(
        spark, scratch_folder or new_work_folder(spark, "suffix-rounds")
    ).location()
    count = partial(_count_anchors, windows=sorted({min_bytes, measured}))
    classify = partial(_classify_anchors, max_pieces=max_pieces_per_anchor)
    find_repeats = partial(_find_repeated_windows, folder=folder)
    corpus = BlockedCorpus(docs, id_column, text_column, block_bytes)
    replies = None
    n_shards = corpus.n_shards(_BLOCKS_PER_SHARD * block_bytes)
    for request_fn, response_fn in (
        (count, classify),
        (_split_hot_anchors, classify),
        (_emit_candidate_pieces, find_repeats),
    ):
        replies = corpus.ask(request_fn, response_fn, n_shards, replies)
    remove_spans = partial(
        _remove_repeated_spans,
        window=min_bytes,
        measured=measured,
        whole_characters=whole_characters,
    )
    return corpus.with_columns(remove_spans, _RESULT_SCHEMA, replies)
