"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted keys. Keys must be below 2**31."""
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    return packed & 0xFFFFFFFF, packed >> 32


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside the sorted, non-overlapping spans."""
    boundaries = np.column_stack([starts, ends]).ravel()
    is_inside = np.arange(len(boundaries) + 1) % 2 == 1
    return np.repeat(is_inside, np.diff(boundaries, prepend=0, append=size))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Starts and ends must be sorted."""
    is_first = run_starts(group_ids)
    is_first[1:] |= starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)], group_ids[is_first]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``, excluding their last item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


class Ragged:
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values, self.offsets = values, offsets

    @staticmethod
    def from_arrow(column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build from a text column's bytes or a list column's elements. NULL becomes empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().fill_null(0).to_numpy()
            return Ragged(column.flatten().to_numpy(), lengths_to_offsets(lengths))
        if len(column) == 0:
            return Ragged(np.empty(0, np.uint8), lengths_to_offsets([]))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Ragged(values, offsets - offsets[0])

    @staticmethod
    def concatenate(parts: Sequence[Ragged]) -> Ragged:
        """Concatenate the sequences of all parts, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, key: slice | np.ndarray) -> Ragged:
        """Select sequences by slice or by an array of indices."""
        if isinstance(key, slice):
            offsets = self.offsets[key.start : key.stop + 1]
            return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        if self.values.itemsize == 1 and len(key):
            # Arrow copies whole sequences; NumPy would need an 8-byte index per value.
            selected = Ragged.from_arrow(self.to_binary().take(key))
            return Ragged(selected.values.view(self.values.dtype), selected.offsets)
        lengths = self.offsets[key + 1] - self.offsets[key]
        return Ragged(
            self.values[concat_ranges(self.offsets[key], lengths)],
            lengths_to_offsets(lengths),
        )

    def item(self, index: int) -> np.ndarray:
        """Return the sequence at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return self.offsets[1:] - self.offsets[:-1]

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def chunks(self, limit: int) -> Iterator[Ragged]:
        """Yield consecutive chunks of sequences with about ``limit`` values each."""
        return (self[chunk] for chunk in bounded_slices(self.lengths + 1, limit))

    def to_binary(self) -> pa.Array:
        """Return the sequences as an Arrow binary column (zero-copy)."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        """Return the sequences as an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def binary_to_string(column: pa.Array) -> pa.StringArray:
    """Reinterpret a binary column as strings. Like Spark, this does not validate UTF-8."""
    return column.cast(pa.binary()).view(pa.string())


def dictionary_encode_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values of a column and each row's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def struct_lists(
    group_ids: np.ndarray, n_groups: int, **fields: np.ndarray
) -> pa.ListArray:
    """Collect records into one list of structs per group. Records must be sorted by group."""
    records = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids, minlength=n_groups)), records
    )
