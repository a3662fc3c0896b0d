"""Vectorized word and line splitting for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyfit.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    lengths_to_run_ids,
    span_mask,
)
from tallyfit.llm.support.hashing import mix, span_hashes
from tallyfit.llm.support.memory import reuse_freed_memory

CHUNK_BYTES = 2**20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


class Spans:
    """Byte ranges in a batch of texts. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Ragged, mask: np.ndarray) -> None:
        """Find the maximal runs of bytes selected by ``mask``, splitting at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[texts.offsets] = False
        self.data = texts.values
        self.starts = np.flatnonzero(mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> Ragged:
        """Return the hash of each span, grouped by text."""
        hashes = span_hashes(self.data, self.starts, self.ends - self.starts, seed)
        return Ragged(hashes, self.offsets)

    def strings(self) -> pa.Array:
        """Return the bytes of each span."""
        values = self.data[span_mask(self.starts, self.ends, len(self.data))]
        return Ragged(values, lengths_to_offsets(self.ends - self.starts)).to_binary()

    def count_within(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted byte ``positions`` fall within each span."""
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )


def words(texts: Ragged) -> Spans:
    """Split texts into words on ASCII whitespace."""
    return Spans(texts, ~is_space(texts.values))


def split_lines(texts: Ragged) -> Spans:
    """Split texts into non-empty lines on line feeds."""
    return Spans(texts, texts.values != 0x0A)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    data = texts.values
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return Ragged(data | (is_upper.view(np.uint8) * 0x20), texts.offsets)


def flag_repeated_hashes(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs earlier in its sequence, and anywhere else in it."""
    keys = hashes.values ^ mix(lengths_to_run_ids(hashes.lengths))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    positions = np.arange(len(keys))
    first_positions = np.full(len(counts), len(keys))
    np.minimum.at(first_positions, inverse, positions)
    return first_positions[inverse] < positions, counts[inverse] > 1


def apply_text_udf(
    compute: Callable[[Ragged], pa.Array],
    result_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a value per text with an Arrow UDF, processing chunks to bound memory usage."""

    @arrow_udf(result_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        reuse_freed_memory()
        chunks = Ragged.from_arrow(texts).chunks(chunk_bytes)
        return pa.concat_arrays([compute(chunk) for chunk in chunks])

    # If deterministic, Spark would inline the UDF into any filter on its result and run it twice.
    return compute_batch.asNondeterministic()(text)


def with_struct_fields(
    docs: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns with the same names."""
    temp_column = field_names[0]
    fields = {name: col(temp_column)[name] for name in field_names}
    return (
        docs.drop(*field_names)
        .withColumn(temp_column, struct_column)
        .withColumns(fields)
    )
