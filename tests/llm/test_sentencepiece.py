"""Test the rebuilt tokenizer against SentencePiece's encoding and decoding of whole texts."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyfit.llm.sentencepiece_codec import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode_tokens,
    encode_texts,
)
from tallyfit.llm.sentencepiece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)
from tallyfit.llm.support.arrays import Ragged
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    create_documents_df,
    generate_text,
)

MODEL_BYTES = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
BASIC_PIECES = "▁ a b c t h e ab abc bc ▁a ▁the th é =".split()
FRAGMENTS = [*"abc .=-\n\t1é字😀▁", "  ", "ab", "the", "<s>", "<unk>", "<0x41>", "\x00"]
# Characters that the default character map composes, decomposes, widens, maps to a space or drops.
FRAGMENTS += [*"ｶﾞｷﬁ①㍿¨Ａ\u0301\u0323\u1100\u1161\u3000\u200b\x01", "ｶﾞｷﾞ", "\r\n"]
NMT_NFKC_CHAR_MAP = SentencePieceModel.parse(
    MODEL_BYTES + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
).character_map


def generate_edge_case_texts(n):
    rng = random.Random(n)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(n)]
    return texts + [f"a{char * length}b" for char in " =a." for length in range(70)]


def field(field_number, payload):
    size, varint_bytes = len(payload), []
    while size >= 128:
        size, varint_bytes = size >> 7, [*varint_bytes, size & 127 | 128]
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def build_unigram_model(byte_fallback, normaliser_spec=b"", more_pieces=()):
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(1)
    pieces = [("<unk>", UNKNOWN), ("<s>", CONTROL), ("</s>", CONTROL), *more_pieces]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, NORMAL) for text in BASIC_PIECES]
    scores = (
        struct.pack("<f", -rng.uniform(1, 9) * (piece_type == NORMAL))
        for _, piece_type in pieces
    )
    entries = (
        field(1, field(1, text.encode()) + b"\x15" + score + bytes([0x18, piece_type]))
        for (text, piece_type), score in zip(pieces, scores)
    )
    return b"".join(
        [
            *entries,
            field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback])),
            field(3, normaliser_spec),
        ]
    )


MODELS = {
    "bpe": MODEL_BYTES,
    "unigram with bytes": build_unigram_model(True),
    "unigram without bytes": build_unigram_model(False),
    "unigram without prefix or trimming": build_unigram_model(
        True, b"\x18\x00\x20\x00"
    ),
    "unigram with a character map": build_unigram_model(
        True, field(2, NMT_NFKC_CHAR_MAP)
    ),
    "unigram with a map but no trimming": build_unigram_model(
        True, field(2, NMT_NFKC_CHAR_MAP) + b"\x20\x00"
    ),
    "unigram across words": build_unigram_model(True, more_pieces=[("a▁b", NORMAL)]),
}


@pytest.mark.parametrize("name", MODELS)
def test_encode_and_decode_match_sentencepiece(name):
    codec = SentencePieceCodec(MODELS[name])
    reference = SentencePieceProcessor(model_proto=MODELS[name])
    texts = generate_edge_case_texts(2_000)
    encoded = codec.encode(Ragged.from_arrow(pa.array(texts)))
    assert encoded.field("token_ids").to_pylist() == reference.encode(texts)
    assert encoded.field("parity").false_count == 0
    decoded = codec.decode(Ragged.from_arrow(encoded.field("token_ids"))).to_pylist()
    assert [text.decode() for text in decoded] == reference.decode(
        reference.encode(texts)
    )


def test_parity_flags_matching_rows_and_repair_fixes_mismatches():
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randint(1, 600)) + "." * rng.randint(0, 9)
        for _ in range(300)
    ]
    escaped = "▁".join(texts[:20]).replace(" ", "▁")
    pieces = {
        escaped[pos : pos + size]
        for size in range(1, 5)
        for pos in range(len(escaped) - 4)
    }
    extra_pieces = sorted(
        p for p in pieces - set(BASIC_PIECES) if "▁" not in p[1:] and "\n" not in p
    )
    model = build_unigram_model(
        True, field(2, NMT_NFKC_CHAR_MAP), [(piece, NORMAL) for piece in extra_pieces]
    )
    codec = SentencePieceCodec(model)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    # Inject a fault so that some rows mismatch even when no segmentations of a word tie on score.
    normalise = codec._normaliser
    codec._normaliser = lambda text: normalise(text).replace("." * 9, "")
    encoded, repaired = (
        codec.encode(Ragged.from_arrow(pa.array(texts)), r) for r in (False, True)
    )
    matches = list(map(list.__eq__, encoded.field("token_ids").to_pylist(), expected))
    assert (
        encoded.field("parity").to_pylist()
        == repaired.field("parity").to_pylist()
        == matches
    )
    assert (
        150 < sum(matches) < 300 and repaired.field("token_ids").to_pylist() == expected
    )


def test_dataframe_round_trip(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 50) for _ in range(20)),
        generate_text(rng, 100_000),
        "twice",
        "twice",
    ]
    docs = create_documents_df(spark, texts).selectExpr(
        "*", "'x' AS token_ids", "1 AS parity", "2 AS decoded"
    )
    rows = collect_sorted_records(decode_tokens(encode_texts(docs)))
    expected_texts = [text or "" for text in texts]
    reference = SentencePieceProcessor(model_proto=MODEL_BYTES)
    assert [row["token_ids"] for row in rows] == reference.encode(expected_texts)
    assert [row["decoded"] for row in rows] == expected_texts
    assert all(row["parity"] and row["round_trip"] for row in rows)


def test_flags_lossy_round_trip_and_replaces_invalid_utf8(spark):
    docs = spark.sql("SELECT explode(array('a▁b', string(X'61FF'))) AS text")
    result_df = decode_tokens(encode_texts(docs)).select("decoded", "round_trip")
    assert_rows_equal(result_df, [("a b", False), ("a\ufffd", True)])


def test_handles_invalid_token_ids_and_empty_input(spark):
    bos_id, the_id, lead_byte_id = 1, 272, 3 + 0xC3
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [None, [], [bos_id, the_id, None, -1, 10**6, lead_byte_id]],
    )
    assert_rows_equal(
        decode_tokens(ids_df).select("decoded"), [("",), ("",), ("the\ufffd",)]
    )
    assert_rows_equal(encode_texts(create_documents_df(spark, [])), [])


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceCodec(
            build_unigram_model(True, more_pieces=[("<tag>", USER_DEFINED)])
        )
