"""Encode texts to SentencePiece ids with the ``tokenizers`` library, and decode ids to text.

Where the vocabulary allows it, a batch of texts is split into words and each distinct word is
encoded once. Each full text is also encoded with the SentencePiece library as a parity check.
"""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.sentencepiece_model import SPACE_MARKER, SentencePieceModel
from tallyfit.llm.support import arrays, texts
from tallyfit.llm.support.arrays import Ragged
from tallyfit.sources import task_files

DEFAULT_MODEL = "piece_bpe_32k.model"
_CHUNK_BYTES = 4 * 2**20
_UNIT_BATCH_SIZE = 2**15
_WORDS_PER_STRING = 32
_CACHE_BYTES = 32 * 2**20
_VERIFIED_BYTES = 2**18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_UNITS_SCHEMA = pa.schema({"unit": pa.large_binary(), "ids": _TOKEN_IDS_TYPE})
_SPACE = ord(" ")
_ENCODED_SCHEMA = "struct<token_ids array<int>, parity boolean, round_trip boolean>"


class SentencePieceCodec:
    """Batch encoder and decoder for one SentencePiece model, for use inside a Spark task."""

    def __init__(self, model_bytes: bytes, threads: int = 1) -> None:
        model = SentencePieceModel.parse(model_bytes)
        self._tokenizer = model.tokenizer()
        self._normaliser = model.normaliser()
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._by_word = model.keeps_words_apart
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._is_marked = np.array(
            [piece.text[0] == SPACE_MARKER for piece in model.pieces]
        )
        self._only_markers = np.array(
            [not piece.text.strip(SPACE_MARKER) for piece in model.pieces]
        )
        self._opens_text = self._is_marked & (model.adds_prefix or model.trims_spaces)
        is_trimmed = np.array(
            [model.trims_spaces and p.text == SPACE_MARKER for p in model.pieces]
        )
        self._blank_at_start = is_trimmed | (
            Ragged.from_arrow(self._surfaces).lengths == 0
        )
        self._threads = threads
        self._remembered = _UNITS_SCHEMA.empty_table()

    def _normalise(self, chunk: Ragged) -> Ragged:
        strings = map(
            self._normaliser, arrays.binary_to_string(chunk.to_binary()).to_pylist()
        )
        return Ragged.from_arrow(pa.array(strings, pa.large_string()))

    def _units(self, normalised: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Split texts into encoding units, and return the units with each text's offsets into them.

        A unit is a word with its leading spaces, or the whole text if pieces can span words.
        """
        data = normalised.values
        offsets = normalised.offsets
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return Ragged(data, starts).to_binary(), np.searchsorted(starts, offsets)

    def _encode_strings(self, batch: pa.Array) -> pa.ListArray:
        # The tokenizers library sizes its thread pool on first use in a process.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        strings = arrays.binary_to_string(batch).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_units(self, units: pa.Array) -> pa.Table:
        """Encode units into a table with ``_UNITS_SCHEMA``.

        Several words are concatenated into each string to amortise the per-string overhead.
        """
        if not self._by_word:
            return pa.table([units, self._encode_strings(units)], schema=_UNITS_SCHEMA)
        words = Ragged.from_arrow(units)
        boundaries = words.offsets[1:-1]
        is_space = words.values == _SPACE
        can_join = is_space[boundaries] & ~is_space[boundaries - 1]
        can_join[::_WORDS_PER_STRING] = False
        strings = Ragged(
            words.values, np.delete(words.offsets, np.flatnonzero(can_join) + 1)
        )
        ids = self._per_word(
            Ragged.from_arrow(self._encode_strings(strings.to_binary()))
        )
        return pa.table([units, ids.to_lists()], schema=_UNITS_SCHEMA)

    def _per_word(self, ids: Ragged) -> Ragged:
        """Split token ids by word.

        A piece with a leading space marker starts a word, unless the previous piece is all markers.
        """
        is_start = np.zeros(len(ids.values) + 1, bool)
        is_start[1:-1] = (
            self._is_marked[ids.values[1:]] & ~self._only_markers[ids.values[:-1]]
        )
        is_start[ids.offsets] = True
        return Ragged(ids.values, np.flatnonzero(is_start))

    def _look_up(self, units: pa.Array) -> pa.Table:
        """Encode distinct units with ``_encode_units``, using a size-bounded cache."""
        indices = pc.index_in(units, self._remembered["unit"].combine_chunks())
        misses = units.filter(indices.is_null())
        batches = (
            misses[i : i + _UNIT_BATCH_SIZE]
            for i in range(0, len(misses), _UNIT_BATCH_SIZE)
        )
        cache = pa.concat_tables([self._remembered, *map(self._encode_units, batches)])
        indices = indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = np.arange(len(self._remembered), len(cache))
        if cache.nbytes <= _CACHE_BYTES:
            self._remembered = cache = cache.combine_chunks()
        return cache.take(indices)

    def _original_ids(self, chunk: Ragged) -> Ragged:
        strings = arrays.binary_to_string(chunk.to_binary()).to_pylist()
        return Ragged.from_arrow(
            pa.array(self._original.encode(strings, num_threads=1), _TOKEN_IDS_TYPE)
        )

    def encode(self, chunk: Ragged, repair: bool = False) -> pa.StructArray:
        """Return each text's token ids with the results of the parity and round-trip checks."""
        units, offsets = self._units(self._normalise(chunk))
        distinct_units, unit_codes = arrays.dictionary_encode_strings(units)
        unit_ids = Ragged.from_arrow(
            self._look_up(distinct_units)["ids"].take(unit_codes)
        )
        ids = Ragged(unit_ids.values, unit_ids.offsets[offsets])
        expected = Ragged.concatenate(
            [*map(self._original_ids, chunk.chunks(_VERIFIED_BYTES))]
        )
        parity = pc.equal(ids.to_binary(), expected.to_binary())
        ids = expected if repair else ids
        round_trip = pc.equal(self.decode(ids), chunk.to_binary())
        columns = {
            "token_ids": ids.to_lists(),
            "parity": parity,
            "round_trip": round_trip,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each sequence of ids to bytes, stripping the leading space added by encoding."""
        pieces = Ragged.from_arrow(self._surfaces.take(ids.values))
        non_blank = np.append(
            np.flatnonzero(~self._blank_at_start[ids.values]), len(ids.values)
        )
        firsts = non_blank[non_blank.searchsorted(ids.offsets[:-1])]
        ends = ids.offsets[1:]
        starts = pieces.offsets[np.minimum(firsts, ends)]
        stops = pieces.offsets[ends]
        starts[firsts < ends] += self._opens_text[ids.values[firsts[firsts < ends]]]
        data = pieces.values[arrays.span_mask(starts, stops, len(pieces.values))]
        return Ragged(data, arrays.lengths_to_offsets(stops - starts)).to_binary()

    def __len__(self) -> int:
        return len(self._surfaces)


def _load(model_path: str | None, threads: int = 1) -> SentencePieceCodec:
    """Load the model on the Spark driver. A path without a URI scheme is local to the driver."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    with task_files.open_file(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    ) as file:
        return SentencePieceCodec(file.read(), threads)


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    threads: int = 2,
    repair: bool = False,
) -> DataFrame:
    """Add ``token_ids``, ``parity`` and ``round_trip``, replacing any columns of those names.

    ``parity`` is true if the SentencePiece library produces the same ids for the full text. With a
    unigram model they can differ when two segmentations of a word tie on score; ``repair`` uses
    SentencePiece's ids for such rows and leaves ``parity`` false. ``round_trip`` is true if the ids
    decode to the exact input, which fails if normalisation changes the text or it contains U+2581.

    The model defaults to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory. Each Python worker
    encodes with ``threads`` threads. No BOS or EOS ids are added, and literal special tokens are
    encoded as ordinary text. NULL text yields no ids; invalid UTF-8 is read as U+FFFD. Duplicate
    rows are each encoded, and empty input gives empty output. A text is never split across tasks,
    so task memory scales with text size.
    """
    text = make_valid_utf8(col(quoted(text_column)))
    encode = partial(_load(model_path, threads).encode, repair=repair)
    encoded = texts.apply_text_udf(encode, _ENCODED_SCHEMA, text, _CHUNK_BYTES)
    return texts.with_struct_fields(
        docs, encoded, ["token_ids", "parity", "round_trip"]
    )


def decode_tokens(
    docs: DataFrame, model_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids to text, adding or replacing the ``decoded`` column.

    A NULL array is treated as empty. Control ids, NULL ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _load(model_path)
    valid_ids = F.filter(
        quoted(ids_column), lambda token: token.between(0, len(codec) - 1)
    )
    decoded = texts.apply_text_udf(
        lambda ids: codec.decode(ids).cast(pa.binary()), "binary", valid_ids
    )
    return docs.withColumn("decoded", make_valid_utf8(decoded.cast("string")))
