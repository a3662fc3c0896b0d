"""Vectorised, non-cryptographic 64-bit hashes of byte spans and sliding windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfit.llm.support.arrays import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Small enough for the temporary arrays to fit in the CPU cache.
_READ_BATCH_SIZE = 2**14


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function. Each seed gives a different 64-bit bijection."""
    mixed = values.astype(np.uint64)
    mixed += (seed + 1) * GOLDEN_GAMMA % 2**64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time. Spans may overlap or be empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = sliding_window_view(padded, 8).view("<u8")[:, 0]
    hashes = np.empty(len(starts), np.uint64)
    n_reads = np.maximum((lengths + 7) >> 3, 1)
    for batch in bounded_slices(n_reads, _READ_BATCH_SIZE):
        span_ids = lengths_to_run_ids(n_reads[batch])
        offsets = lengths_to_offsets(n_reads[batch])
        byte_offsets = (np.arange(offsets[-1]) - offsets[span_ids]) << 3
        remaining = lengths[batch][span_ids] - byte_offsets
        reads = uint64_view[starts[batch][span_ids] + byte_offsets]
        reads &= _LOW_BYTE_MASKS.take(remaining, mode="clip")
        hashes[batch] = np.add.reduceat(mix(reads ^ mix(remaining, seed)), offsets[:-1])
    return hashes


def string_hashes(strings: Ragged, seed: int = 0) -> np.ndarray:
    """Hash each byte string."""
    return span_hashes(strings.values, strings.offsets[:-1], strings.lengths, seed)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step.

    ``combine`` receives the partial results of the left and right parts, and the right part's width.
    """
    if len(values) < width:
        return values[:0]
    reduced, covered_width = values, 1
    for bit in bin(width)[3:]:
        reduced = combine(
            reduced[:-covered_width], reduced[covered_width:], covered_width
        )
        covered_width *= 2
        if bit == "1":
            reduced = combine(reduced[:-1], values[covered_width:], 1)
            covered_width += 1
    return reduced


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``width`` unsigned integers, in the input dtype."""
    modulus = 2 ** (8 * values.itemsize)
    return reduce_windows(
        values,
        width,
        lambda left, right, n: left * pow(GOLDEN_GAMMA, n, modulus) + right,
    )


def window_hashes(sequences: Ragged, width: int) -> tuple[np.ndarray, Ragged]:
    """Return the start and hash of each window that lies within a single sequence of hashes."""
    counts = np.maximum(sequences.lengths - width + 1, 0)
    starts = concat_ranges(sequences.offsets[:-1], counts)
    return starts, Ragged(
        mix(rolling_hashes(sequences.values, width)[starts]), lengths_to_offsets(counts)
    )


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard by its upper 32 bits, so sorted hashes are also sorted by shard."""
    return ((hashes >> 32) * n_shards >> 32).astype(np.int64)
