"""Exact Jaccard similarity self-join over a bounded collection of sets, using set relations.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Each inverted list is partitioned into blocks by set size and sorted by token position, so
the rest of a block is skipped once an entry fails the position filter. Once a set's overlaps are
known, those of a similar set are computed incrementally from the few tokens in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tallyfit.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    segment_sums,
)


def prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's prefix filter length, which may be zero.

    Every match of a set contains at least one of that many of its rarest shared tokens.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_shared - min_overlap + 1, 0, n_shared)


class SetCollection:
    """An index of sets, built from their sizes and shared tokens.

    A token is shared if it also occurs in another set. Each set lists these tokens rarest first.
    """

    def __init__(self, sizes: np.ndarray, shared: Ragged, threshold: Fraction) -> None:
        _, tokens, token_counts = np.unique(
            shared.values, return_inverse=True, return_counts=True
        )
        self._sizes = sizes
        self._threshold = threshold
        self._stride = sizes.max() + 1
        self._sets = Ragged(tokens, shared.offsets)
        self._holders = Ragged(
            lengths_to_run_ids(shared.lengths)[tokens.argsort()],
            lengths_to_offsets(token_counts),
        )
        self._n_prefix = prefix_lengths(sizes, shared.lengths, threshold)

        set_ids = lengths_to_run_ids(self._n_prefix)
        positions = concat_ranges(0, self._n_prefix)
        block_keys = (
            tokens[shared.offsets[set_ids] + positions] * self._stride + sizes[set_ids]
        )
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = (
            block_ids * self._stride + (sizes - shared.lengths)[set_ids] + positions
        )
        order = entries.argsort()
        self._entries = entries[order]
        self._members = set_ids[order]

    def _needed(self, set_id: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap the set needs to match sets of the given sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(
            -(self._sizes[set_id] + other_sizes)
            * numerator
            // (numerator + denominator)
        )

    def _candidates(self, set_id: int) -> np.ndarray:
        """Return the ids of the sets that pass the prefix, length and position filters."""
        size = self._sizes[set_id]
        tokens = self._sets.item(set_id)
        numerator, denominator = self._threshold.as_integer_ratio()
        token_keys = tokens[: self._n_prefix[set_id]] * self._stride
        block_starts = self._blocks.searchsorted(
            token_keys - (-size * numerator // denominator)
        )
        block_ends = self._blocks.searchsorted(
            token_keys + min(size * denominator // numerator + 1, self._stride)
        )
        block_ids = concat_ranges(block_starts, block_ends - block_starts)
        other_sizes = self._blocks[block_ids] % self._stride
        min_overlap = self._needed(set_id, other_sizes)
        is_feasible = (
            len(tokens) - lengths_to_run_ids(block_ends - block_starts) >= min_overlap
        )
        base_keys = block_ids[is_feasible] * self._stride
        max_positions = (other_sizes - min_overlap)[is_feasible]
        starts = self._entries.searchsorted(base_keys)
        stops = self._entries.searchsorted(base_keys + max_positions, side="right")
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._members[concat_ranges(starts, stops - starts)]] = True
        return np.flatnonzero(is_candidate)

    def _overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        candidate_tokens = self._sets[candidates]
        return segment_sums(
            self._has(set_id)[candidate_tokens.values], candidate_tokens.offsets
        )

    def _has(self, set_id: int) -> np.ndarray:
        token_mask = np.zeros(len(self._holders), bool)
        token_mask[self._sets.item(set_id)] = True
        return token_mask

    def _gained(self, set_id: int, other_id: int) -> np.ndarray:
        """Return every set's overlap with the tokens in ``set_id`` but not in ``other_id``."""
        tokens = self._sets.item(set_id)
        postings = self._holders[tokens[~self._has(other_id)[tokens]]]
        return np.bincount(postings.values, minlength=len(self._sizes))

    def _linked(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            (overlaps >= self._needed(set_id, self._sizes[candidates]))
            & (candidates != set_id)
        ]

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's id with the ids of all other sets that meet the similarity threshold."""
        is_pending = np.ones(len(self._sizes), bool)
        for pivot in range(len(self._sizes)):
            if not is_pending[pivot]:
                continue
            pivot_overlaps = np.full(len(self._sizes), -1)
            candidates = self._candidates(pivot)
            pivot_overlaps[candidates] = self._overlaps(pivot, candidates)
            matches = self._linked(pivot, candidates, pivot_overlaps[candidates])
            yield pivot, matches
            for set_id in matches[is_pending[matches]]:
                candidates = self._candidates(set_id)
                overlaps = (
                    pivot_overlaps
                    + self._gained(set_id, pivot)
                    - self._gained(pivot, set_id)
                )
                if len(new_candidates := candidates[pivot_overlaps[candidates] < 0]):
                    overlaps[new_candidates] = self._overlaps(set_id, new_candidates)
                yield set_id, self._linked(set_id, candidates, overlaps[candidates])
            is_pending[pivot] = is_pending[matches] = False
