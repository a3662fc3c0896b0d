"""Suffix array, Burrows-Wheeler transform (BWT) and LCP array of a string collection.

The index is built column by column (Bauer, Cox and Rosone 2013; Cox, Garofalo, Rosone and
Sciortino 2016): each round extends every string's suffix one symbol to the left and inserts it at
the position given by the partial BWT, so no suffix comparisons are needed. Rows are stored in a
file that each round scans sequentially, one buffer at a time, and merges into the next file.
Memory usage is therefore one buffer plus a few integers per string, regardless of the row count.

A symbol may span multiple bytes, which divides the number of rounds and rows by the symbol width.
Longest common prefix (LCP) lengths are still measured in bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np

from tallyfit.llm.support.arrays import Ragged
from tallyfit.sources import task_files

BUFFER_ROWS = 2**16
_ROW_BITS = 36
_ROW_MASK = 2**_ROW_BITS - 1
_INT64_MAX = np.iinfo(np.int64).max

Buffers = Iterable[tuple[int, np.ndarray]]


def _rows(
    symbols: np.ndarray, string_starts: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Build index rows for the suffixes at ``cursors``, given each string's start offset."""
    fields = [
        ("suffix", "i8"),
        ("common", "i4"),
        ("is_whole", "?"),
        ("preceding", symbols.dtype),
    ]
    rows = np.zeros(len(cursors), fields)
    has_preceding = cursors > string_starts
    rows["suffix"], rows["is_whole"] = cursors, ~has_preceding
    rows["preceding"][has_preceding] = symbols[cursors[has_preceding] - 1]
    return rows


class _RoundFiles:
    """Stores the latest round's rows in a spill file that is replaced every round."""

    def __init__(self, folder: str, row_dtype: np.dtype, buffer_rows: int) -> None:
        self._system, self._folder = task_files.resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._row_type = row_dtype
        self._buffer_bytes = buffer_rows * row_dtype.itemsize
        self._own: list[str] = []

    def read(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index of the first row, rows) for each buffer."""
        with self._system.open_input_stream(self._own[0], compression=None) as source:
            start = 0
            while len(
                rows := np.frombuffer(source.read(self._buffer_bytes), self._row_type)
            ):
                yield start, rows
                start += len(rows)

    def replace(self, buffers: Iterable[np.ndarray]) -> None:
        """Write the next round's rows. ``buffers`` may read lazily from the current file."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._system.open_output_stream(path, compression=None) as sink:
            self._own.append(path)
            for rows in buffers:
                sink.write(rows.view(np.uint8))
        if len(self._own) > 1:
            self._system.delete_file(self._own.pop(0))

    def close(self) -> None:
        """Delete any remaining spill files."""
        while self._own:
            self._system.delete_file(self._own.pop())


def symbols_to_bytes(symbols: np.ndarray) -> np.ndarray:
    """Return the symbols as a 2-D byte array with one row per symbol."""
    return np.ascontiguousarray(symbols).view(np.uint8).reshape(-1, symbols.itemsize)


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of symbols."""
    mismatches = symbols_to_bytes(left) != symbols_to_bytes(right)
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.itemsize)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using two overlapping power-of-two windows per range."""
    levels = np.frexp(ends - starts)[1] - 1
    minima = np.empty(len(starts), values.dtype)
    for level in range(levels.max(initial=-1) + 1):
        width = 2**level
        query_idx = np.flatnonzero(levels == level)
        minima[query_idx] = np.minimum(
            values[starts[query_idx]], values[ends[query_idx] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


def _locate_links(
    buffers: Buffers, alphabet: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank, predecessor and successor of each sorted link among all rows' links.

    A link is a sort key that packs a row's preceding symbol and row index, so links sort in the
    same order as the suffixes extended by one symbol. Symbols in ``alphabet`` get odd codes and all
    others get even codes.
    """
    ranks = np.zeros_like(links)
    neighbours = np.tile([[-1], [_INT64_MAX]], len(links))
    for start, rows in buffers:
        row_idx = np.flatnonzero(~rows["is_whole"])
        symbols = rows["preceding"][row_idx]
        alphabet_idx = alphabet.searchsorted(symbols)
        codes = 2 * alphabet_idx + (alphabet.take(alphabet_idx, mode="clip") == symbols)
        buffer_links = np.sort(
            np.append(codes << _ROW_BITS | start + row_idx, [-1, _INT64_MAX])
        )
        positions = buffer_links.searchsorted(links)
        ranks += positions - 1
        np.maximum(neighbours[0], buffer_links[positions - 1], out=neighbours[0])
        np.minimum(
            neighbours[1],
            buffer_links[positions + (buffer_links[positions] == links)],
            out=neighbours[1],
        )
    return ranks, neighbours


def _compute_neighbour_lcps(
    buffers: Buffers, links: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return each new suffix's LCP with each neighbour, excluding the first symbol.

    The result is 0 where the first symbols differ.
    """
    same_symbol = neighbours >> _ROW_BITS == links >> _ROW_BITS
    starts = (np.minimum(neighbours, links)[same_symbol] & _ROW_MASK) + 1
    ends = (np.maximum(neighbours, links)[same_symbol] & _ROW_MASK) + 1
    minima = np.full(len(starts), _INT64_MAX)
    lcps = np.zeros_like(neighbours)
    for start, rows in buffers:
        overlapping = np.flatnonzero((starts < start + len(rows)) & (ends > start))
        bounds = (
            np.clip(endpoints[overlapping] - start, 0, len(rows))
            for endpoints in (starts, ends)
        )
        minima[overlapping] = np.minimum(
            minima[overlapping], _range_minima(rows["common"], *bounds)
        )
    lcps[same_symbol] = minima
    return lcps


def _merge_rows(
    buffers: Buffers,
    new_rows: np.ndarray,
    positions: np.ndarray,
    neighbour_lcps: np.ndarray,
    strings: Ragged,
) -> Iterator[np.ndarray]:
    """Insert ``new_rows`` at ``positions`` and update the LCPs of them and their successors."""
    n_old_before = positions - np.arange(len(positions))
    last_suffix = 0
    start = 0
    for old_rows in chain((rows for _, rows in buffers), [new_rows[:0]]):
        new_slice = slice(
            *n_old_before.searchsorted([start, start + max(len(old_rows), 1)])
        )
        rows, merged_start = (
            np.insert(old_rows, n_old_before[new_slice] - start, new_rows[new_slice]),
            start + new_slice.start,
        )
        suffixes = np.append(last_suffix, rows["suffix"])
        for offset in (1, 0):
            affected = positions[new_slice] + offset
            # The first rows hold the empty suffixes, whose LCP is always 0.
            needs_update = (affected > len(strings)) & (
                affected < merged_start + len(rows)
            )
            idx = affected[needs_update] - merged_start
            first_symbol_lcps = common_prefix_lengths(
                strings.values[suffixes[idx]], strings.values[suffixes[idx + 1]]
            )
            rows["common"][idx] = (
                first_symbol_lcps + neighbour_lcps[offset, new_slice][needs_update]
            )
        yield rows
        last_suffix = suffixes[-1]
        start = start + len(old_rows)


def build_index(
    strings: Ragged, folder: str, buffer_rows: int = BUFFER_ROWS
) -> Iterator[np.ndarray]:
    """Yield buffers of sorted rows, one row per non-empty suffix of the fixed-width symbol strings.

    ``suffix`` is the start offset in the concatenated symbols and breaks ties between equal
    suffixes. ``preceding`` is the BWT symbol: the one before the suffix, or zeros if the suffix is
    the entire string (``is_whole``). ``common`` is the LCP with the previous row, in bytes.
    Uniquely named spill files are created in ``folder`` and deleted afterwards.
    """
    symbols = strings.values
    string_starts = strings.offsets[:-1]
    cursors = strings.offsets[1:]
    positions = np.arange(len(strings))
    new_rows = _rows(symbols, string_starts, cursors)
    with closing(_RoundFiles(folder, new_rows.dtype, buffer_rows)) as round_files:
        round_files.replace([new_rows])
        while len(unfinished := np.flatnonzero(cursors > string_starts)):
            alphabet, codes = np.unique(
                new_rows["preceding"][unfinished], return_inverse=True
            )
            links = (2 * codes + 1) << _ROW_BITS | positions[unfinished]
            order, links = unfinished[links.argsort()], np.sort(links)
            ranks, neighbours = _locate_links(round_files.read(), alphabet, links)
            neighbour_lcps = _compute_neighbour_lcps(
                round_files.read(), links, neighbours
            )
            string_starts, cursors = string_starts[order], cursors[order] - 1
            positions, new_rows = len(strings) + ranks, _rows(
                symbols, string_starts, cursors
            )
            round_files.replace(
                _merge_rows(
                    round_files.read(), new_rows, positions, neighbour_lcps, strings
                )
            )
        for start, rows in round_files.read():
            if start + len(rows) > len(strings):
                yield rows[max(len(strings) - start, 0) :]
