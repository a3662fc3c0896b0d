"""HyperMinHash sketches (Yu and Weber 2017): MinHash in 16 bits per bucket, for sets of any size.

The leading bits of a hash select its bucket. Each register encodes the bucket's minimum hash like a
small floating-point number: the leading-zero count plus a few bits after the first 1 bit. Different
hashes occasionally collide in a register, which the similarity estimate corrects for.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tallyfit.llm.support import arrays, hashing
from tallyfit.llm.support.arrays import Ragged

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 2**BUCKET_BITS
# The number of hash bits that a double can represent exactly.
_READ_BITS = 53


def compute_registers(sets: Ragged) -> np.ndarray:
    """Return one row of registers per set of sorted 64-bit hashes. Empty buckets are 0."""
    buckets = (sets.values >> (64 - BUCKET_BITS)).astype(np.int64)
    register_indices = arrays.lengths_to_run_ids(sets.lengths) * N_BUCKETS + buckets
    is_bucket_min = arrays.run_starts(register_indices)
    fraction, n_bits = np.frexp(
        sets.values[is_bucket_min] << BUCKET_BITS >> (64 - _READ_BITS)
    )
    mantissas = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(
        np.int64
    ) % 2**MANTISSA_BITS
    registers = np.zeros(len(sets) * N_BUCKETS, np.uint16)
    registers[register_indices[is_bucket_min]] = (
        _READ_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, N_BUCKETS)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate within ``miss_rate`` at ``threshold``."""
    widths = np.arange(1, N_BUCKETS + 1)
    miss_rates = (1 - threshold**widths) ** (N_BUCKETS // widths)
    return int(widths[miss_rates <= miss_rate].max(initial=1))


def _densification_sources(registers: np.ndarray) -> np.ndarray:
    """Map each bucket to itself or, if empty, the first non-empty one in its random probe order."""
    probe_orders = (
        hashing.mix(np.arange(N_BUCKETS**2)).reshape(N_BUCKETS, -1).argsort(axis=0)
    )
    sources = np.tile(np.arange(N_BUCKETS), (len(registers), 1))
    set_indices, buckets = np.nonzero(registers == 0)
    for probe in probe_orders:
        sources[set_indices, buckets] = probe[buckets]
        still_empty = registers[set_indices, probe[buckets]] == 0
        set_indices = set_indices[still_empty]
        buckets = buckets[still_empty]
    return sources


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers.

    Empty buckets are densified (Shrivastava 2017); otherwise all small sets would collide on them.
    """
    sources = _densification_sources(registers)
    densified = (
        np.arange(N_BUCKETS) << 32
        | sources << 16
        | np.take_along_axis(registers, sources, 1)
    )
    bands = densified[:, : N_BUCKETS // width * width].reshape(
        len(registers), -1, width
    )
    return hashing.mix(bands).sum(axis=2).view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    The two minima of a bucket collide if they fall within one mantissa step. The step is constant
    between consecutive powers of two, where the product of their densities has a closed-form
    integral.
    """
    bounds = 0.5 ** np.arange(_READ_BITS)
    exponents, inverse = np.unique(size + other_sizes - 1, return_inverse=True)
    survival = np.exp(np.outer(exponents, np.log1p(-bounds / N_BUCKETS)))
    integrals = np.diff(survival) @ bounds[1:] / exponents
    return size * other_sizes * integrals[inverse] / 2**MANTISSA_BITS


class Sketches(NamedTuple):
    """The registers and cardinalities of a collection of non-empty sets."""

    registers: np.ndarray
    sizes: np.ndarray

    def similarities(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's estimated Jaccard similarity and the number of buckets used."""
        query_registers = self.registers[query]
        candidate_registers = self.registers[candidates]
        n_filled = np.count_nonzero(query_registers | candidate_registers, axis=1)
        n_equal = n_filled - np.count_nonzero(
            query_registers != candidate_registers, axis=1
        )
        n_collisions = expected_collisions(self.sizes[query], self.sizes[candidates])
        return np.maximum(n_equal - n_collisions, 0) / n_filled, n_filled

    def plausible(
        self, query: int, candidates: np.ndarray, threshold: float, miss_rate: float
    ) -> np.ndarray:
        """Return the candidates that the Chernoff bound does not rule out at ``threshold``."""
        estimates, n_filled = self.similarities(query, candidates)
        clipped = np.clip(estimates, 1e-9, threshold)
        kl_divergence = clipped * np.log(clipped / threshold)
        kl_divergence += (1 - clipped) * np.log((1 - clipped) / (1 - threshold))
        return candidates[n_filled * kl_divergence <= -math.log(miss_rate)]
