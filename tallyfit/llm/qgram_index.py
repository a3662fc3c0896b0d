"""Approximate passage search in texts, using a q-gram index.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, and these lie on ``k + 1`` adjacent diagonals. Shared q-grams
are therefore counted in overlapping diagonal bands, which gives no false negatives, and only the
bands that reach this threshold are aligned (Rasmussen, Stoye and Myers 2006).

A frequent q-gram occurs in many passages and many texts, and enumerating all those pairs would
dominate the runtime. Lookups therefore use only a passage's seeds: its rarest non-overlapping
q-grams. An edit affects at most one seed, so a band missing more than ``k`` seeds can be pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyfit.llm.support import arrays, hashing
from tallyfit.llm.support.arrays import Ragged
from tallyfit.sources import task_files

_HITS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 2**12
# Number of seeds that should remain intact after all edits. Higher values force less rare seeds.
_EXTRA_SEEDS = 2


def _gram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    return hashing.rolling_hashes(characters, q) * (hashing.GOLDEN_GAMMA % 2**32)


def _bucket_bits(n_grams: int) -> int:
    """Return enough hash bits to leave most buckets empty, capped to keep the directory small."""
    return min(n_grams.bit_length() + 4, 22)


def select_min_cost_qgrams(costs: np.ndarray, n_grams: int, q: int) -> np.ndarray:
    """Return each row's ``n_grams`` positions, at least ``q`` apart, with minimum total cost."""
    shifts = np.arange(costs.shape[1] - (n_grams - 1) * q)
    total_costs = [costs[:, shifts]]
    for i in range(1, n_grams):
        total_costs.append(
            costs[:, i * q + shifts] + np.minimum.accumulate(total_costs[-1], axis=1)
        )
    positions = np.empty((len(costs), n_grams), np.int64)
    shift = np.full(len(costs), shifts[-1])
    for i in reversed(range(n_grams)):
        shift = np.where(shifts <= shift[:, None], total_costs[i], np.inf).argmin(
            axis=1
        )
        positions[:, i] = i * q + shift
    return positions


def _select_seeds(
    passages: Ragged, hashes: np.ndarray, max_edits: np.ndarray, q: int
) -> np.ndarray:
    """Return the seed start positions. Q-gram frequency is computed over these passages only."""
    _, gram_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    lengths, seeds = passages.lengths, []
    seed_counts = np.minimum(lengths // q, max_edits + _EXTRA_SEEDS)
    for length, n_seeds in np.unique([lengths, seed_counts], axis=1).T:
        starts = passages.offsets[:-1][
            (lengths == length) & (seed_counts == n_seeds), None
        ]
        costs = frequencies[gram_ids[starts + np.arange(length - q + 1)]]
        seeds.append((starts + select_min_cost_qgrams(costs, n_seeds, q)).ravel())
    return np.concatenate(seeds)


@dataclass(frozen=True)
class PassageIndex:
    """An index of passages, their q-grams and their hash-sorted seeds, with a bucket directory.

    All data is stored in flat arrays, so a saved index can be memory-mapped.
    """

    q: int
    item_ids: np.ndarray
    budgets: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray
    gram_hashes: np.ndarray
    seeds_needed: np.ndarray
    seed_hashes: np.ndarray
    seed_passages: np.ndarray
    seed_places: np.ndarray
    is_occupied: np.ndarray
    directory: np.ndarray

    @staticmethod
    def of(
        passages: Ragged, item_ids: np.ndarray, max_edits: np.ndarray, q: int
    ) -> PassageIndex:
        """Build an index. Each passage must retain an intact q-gram after ``max_edits`` edits."""
        hashes = _gram_hashes(passages.values, q)
        seeds = _select_seeds(passages, hashes, max_edits, q)
        seeds = seeds[np.argsort(hashes[seeds])]
        passage_ids = passages.owner_of(seeds)
        bits = _bucket_bits(len(seeds))
        bucket_sizes = np.bincount(hashes[seeds] >> (32 - bits), minlength=2**bits)
        return PassageIndex(
            *(q, item_ids, max_edits, passages.values, passages.offsets, hashes),
            seeds_needed=np.bincount(passage_ids) - max_edits,
            seed_hashes=hashes[seeds],
            seed_passages=passage_ids.astype(np.int32),
            seed_places=(seeds - passages.offsets[passage_ids]).astype(np.int32),
            is_occupied=(bucket_sizes > 0).view(np.uint8),
            directory=arrays.lengths_to_offsets(bucket_sizes).astype(np.int32),
        )

    def save(self, path: str) -> None:
        """Write the index as a single-row Arrow file."""
        row = {
            name: (
                [value]
                if name == "q"
                else pa.ListArray.from_arrays([0, len(value)], value)
            )
            for name, value in vars(self).items()
        }
        batch = pa.record_batch(row)
        with task_files.create_file(path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)

    @staticmethod
    def load(path: str) -> PassageIndex:
        """Memory-map a saved index without copying its arrays."""
        q, *columns = (
            pa.ipc.open_file(task_files.memory_map_file(path)).get_batch(0).columns
        )
        return PassageIndex(
            q[0].as_py(), *(column.values.to_numpy() for column in columns)
        )

    @property
    def n_bytes(self) -> int:
        """The size of the index in bytes."""
        return sum(np.asarray(value).nbytes for value in vars(self).values())

    @property
    def passages(self) -> Ragged:
        """The characters of each passage."""
        return Ragged(self.characters, self.offsets)

    @property
    def half_band(self) -> int:
        """The maximum number of adjacent diagonals spanned by the q-grams of one match."""
        return int(self.budgets.max(initial=0)) + 1

    def _seeded_bands(self, texts: Ragged, hashes: np.ndarray) -> np.ndarray:
        """Return the bands with enough seed hits, as three rows: text, passage and first diagonal.

        A band is two adjacent bins of diagonals. Texts are separated by padding so that no band
        contains hits from more than one text.
        """
        padding = int(self.passages.lengths.max(initial=0)) + 2 * self.half_band
        padded_starts = texts.offsets[:-1] + padding * np.arange(1, len(texts) + 1)
        n_bins = (texts.offsets[-1] + padding * (len(texts) + 1)) // self.half_band

        buckets = hashes >> (32 - _bucket_bits(len(self.seed_hashes)))
        positions = np.flatnonzero(self.is_occupied.view(bool).take(buckets))
        hashes = hashes[positions]
        buckets = buckets[positions]
        bucket_starts = self.directory[buckets]
        bucket_sizes = self.directory[buckets + 1] - bucket_starts
        positions += padding * (texts.owner_of(positions) + 1)

        bins, counts = np.empty(0, np.int64), np.empty(0)
        candidates = [bins]
        for batch in arrays.bounded_slices(bucket_sizes, _HITS_AT_ONCE):
            seeds = arrays.concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            diagonals = (
                np.repeat(positions[batch], bucket_sizes[batch])
                - self.seed_places[seeds]
            )
            hits = self.seed_passages[seeds] * n_bins + diagonals // self.half_band
            hits = hits[
                self.seed_hashes[seeds] == np.repeat(hashes[batch], bucket_sizes[batch])
            ]
            hit_bins, n_hits = np.unique(hits, return_counts=True)
            bins, inverse = np.unique(np.append(bins, hit_bins), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, n_hits))
            band_counts = counts + np.append(
                np.where(np.diff(bins) == 1, counts[1:], 0), 0
            )
            # A match may extend into the bin before its hits, even if that bin has no hits.
            thresholds = self.seeds_needed[bins // n_bins]
            candidates += [
                bins[band_counts >= thresholds],
                bins[counts >= thresholds] - 1,
            ]
            # Evict bins more than one padding length behind, since later hits cannot reach them.
            is_active = bins % n_bins * self.half_band >= positions[batch][-1] - padding
            bins, counts = bins[is_active], counts[is_active]
        passage_ids, bins = np.divmod(np.unique(np.concatenate(candidates)), n_bins)
        text_ids = (
            np.searchsorted(
                padded_starts - padding, bins * self.half_band, side="right"
            )
            - 1
        )
        return np.stack(
            [text_ids, passage_ids, bins * self.half_band - padded_starts[text_ids]]
        )

    def _meets_lemma(
        self, hashes: np.ndarray, passage_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each passage shares enough q-grams with its band at ``hashes[starts]``."""
        width = 2 * self.half_band
        n_grams = self.passages.lengths[passage_ids] - self.q + 1
        positions = np.arange(n_grams.max())
        passage_hashes = self.gram_hashes.take(
            self.offsets[passage_ids, None] + positions, mode="clip"
        )
        text_hashes = hashes.take(
            starts[:, None] + np.arange(len(positions) + width), mode="clip"
        )
        is_shared = np.zeros(passage_hashes.shape, bool)
        for diagonal in range(width):
            is_shared |= (
                text_hashes[:, diagonal : diagonal + len(positions)] == passage_hashes
            )
        n_shared = np.count_nonzero(is_shared & (positions < n_grams[:, None]), axis=1)
        return n_shared >= n_grams - self.budgets[passage_ids] * self.q

    def _promising_bands(self, texts: Ragged) -> np.ndarray:
        """Return the candidate bands that pass both the seed filter and the q-gram lemma."""
        hashes = _gram_hashes(texts.values, self.q)
        text_ids, passage_ids, diagonals = bands = self._seeded_bands(texts, hashes)
        starts = texts.offsets[text_ids] + diagonals
        is_candidate = np.empty(len(text_ids), bool)
        for start in range(0, len(text_ids), _BAND_BATCH_SIZE):
            batch = slice(start, start + _BAND_BATCH_SIZE)
            is_candidate[batch] = self._meets_lemma(
                hashes, passage_ids[batch], starts[batch]
            )
        return bands[:, is_candidate]

    def _align(
        self,
        texts: Ragged,
        text_ids: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the edit distance, start and end of each full passage's best banded alignment.

        Each dynamic programming cell encodes ``edits * width + starting diagonal``. Each band is a
        column of cells, so every step is vectorised across all bands.
        """
        width = 2 * self.half_band
        lengths = self.passages.lengths[passage_ids]
        rows = np.arange(lengths.max() + width)[:, None]
        passage_chars = self.characters.take(
            self.offsets[passage_ids] + rows, mode="clip"
        )
        in_bounds = (diagonals + rows >= 0) & (
            diagonals + rows < texts.lengths[text_ids]
        )
        text_chars = in_bounds * texts.values.take(
            texts.offsets[text_ids] + diagonals + rows, mode="clip"
        )
        edit_cost = np.min_scalar_type((len(rows) + 1) * width).type(width)
        cells = np.tile(rows[:width].astype(edit_cost.dtype), len(text_ids))
        final_cells = cells.copy()
        for row in range(lengths.max()):
            prev_cells = cells
            cells = cells + edit_cost * (
                text_chars[row : row + width] != passage_chars[row]
            )
            np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
            for diagonal in range(1, width):
                np.minimum(
                    cells[diagonal],
                    cells[diagonal - 1] + edit_cost,
                    out=cells[diagonal],
                )
            if (is_last_row := lengths == row + 1).any():
                final_cells[:, is_last_row] = cells[:, is_last_row]
        edits, start_diagonal = np.divmod(
            final_cells.min(axis=0).astype(np.int64), width
        )
        ends = np.minimum(
            diagonals + final_cells.argmin(axis=0) + lengths, texts.lengths[text_ids]
        )
        return np.stack([edits, np.maximum(diagonals + start_diagonal, 0), ends])

    def search(self, texts: Ragged) -> np.ndarray:
        """Return all matches as five rows: text index, item id, start, end and edit distance."""
        text_ids, passage_ids, diagonals = self._promising_bands(texts)
        alignments = np.empty((3, len(text_ids)), np.int64)
        for start in range(0, len(text_ids), _BAND_BATCH_SIZE):
            batch = slice(start, start + _BAND_BATCH_SIZE)
            alignments[:, batch] = self._align(
                texts, text_ids[batch], passage_ids[batch], diagonals[batch]
            )
        candidates = np.vstack(
            [text_ids, self.item_ids[passage_ids], alignments[1:], alignments[0]]
        )
        return candidates[:, alignments[0] <= self.budgets[passage_ids]]
