"""A byte bigram model that distributes a language model's unknown-word probability over all words.

Each byte is conditioned on the previous one. Words never contain a space, so it serves as both the
start and the end marker.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from tallyfit.llm.support import arrays, texts
from tallyfit.llm.support.arrays import Ragged

N_BYTE_BIGRAMS = 256 * 256
_WORD_BOUNDARY = ord(" ")


def byte_bigrams(words: Ragged) -> Ragged:
    """Return the byte bigram ids of each word, including its start and end markers."""
    prev_bytes = np.insert(words.values, words.offsets[:-1], _WORD_BOUNDARY).astype(
        np.int64
    )
    next_bytes = np.insert(words.values, words.offsets[1:], _WORD_BOUNDARY)
    return Ragged(
        prev_bytes << 8 | next_bytes, arrays.lengths_to_offsets(words.lengths + 1)
    )


class SpellingModel(NamedTuple):
    """For each byte bigram, the log10 probability of the second byte given the first."""

    log_probs: np.ndarray

    @staticmethod
    def of(bigram_counts: np.ndarray) -> SpellingModel:
        """Fit the model from counts, with add-one smoothing of bigrams that can occur in a word."""
        is_invalid_byte = texts.byte_lookup_table(
            string.ascii_uppercase.encode() + b"\t\n\x0b\x0c\r"
        )
        counts = (bigram_counts.reshape(256, 256) + 1) * ~is_invalid_byte
        counts[_WORD_BOUNDARY, _WORD_BOUNDARY] = 0
        with np.errstate(divide="ignore"):
            return SpellingModel(
                np.log10(counts / counts.sum(axis=1, keepdims=True)).ravel()
            )

    def scores(self, words: Ragged) -> np.ndarray:
        """Return the log10 probability of each word."""
        bigrams = byte_bigrams(words)
        return np.add.reduceat(self.log_probs[bigrams.values], bigrams.offsets[:-1])
