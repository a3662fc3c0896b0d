"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tallyfit.llm.character_map import CharacterMap

SPACE_MARKER = "▁"
# Piece type and model type enum values from SentencePiece's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = tag & 7 == _LENGTH_DELIMITED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_FIXED_BYTES[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and the encoding and decoding settings from a model file."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @staticmethod
    def parse(model_bytes: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model, rejecting features that cannot be converted exactly."""
        fields = list(_fields(model_bytes))
        entries = (dict(_fields(value)) for number, value in fields if number == 1)
        pieces = tuple(
            Piece(
                entry[1].decode(),
                *struct.unpack("<f", entry.get(2, bytes(4))),
                entry.get(3, NORMAL),
            )
            for entry in entries
        )
        trainer_spec, normaliser_spec = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        model = SentencePieceModel(
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            trims_spaces=bool(normaliser_spec.get(4, True)),
        )
        marks_word_starts = normaliser_spec.get(5, True) and not trainer_spec.get(
            24, False
        )
        if model.algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    @property
    def keeps_words_apart(self) -> bool:
        """Whether no piece spans a word boundary, so words can be encoded independently."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def normaliser(self) -> Callable[[str], str]:
        """Return the model's text normalisation function, which emits spaces instead of markers."""
        character_map = CharacterMap(self.character_map) if self.character_map else None
        trims_spaces = self.trims_spaces
        prefix = " " * self.adds_prefix

        def normalise(text: str) -> str:
            mapped = character_map.apply(text) if character_map else text
            if trims_spaces:
                text = mapped = (
                    re.sub("  +", " ", mapped).lstrip(" ").rstrip(f" {SPACE_MARKER}")
                )
            return text and prefix + mapped.replace(SPACE_MARKER, " ")

        return normalise

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text that already has its leading space."""
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>", which would otherwise match a byte piece.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Model:
        """Build the unigram model.

        Special pieces are prefixed with a literal space so that they never match the input, whose
        spaces have been replaced with markers.
        """
        vocab = [
            (f" {text}" if kind in (UNKNOWN, CONTROL) else text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, with a merge for any two pieces that concatenate to a third.

        Merges are ranked by the merged piece's score. SentencePiece breaks ties by merging
        leftmost; ranking the longer left part first has the same effect.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in ranked_merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
