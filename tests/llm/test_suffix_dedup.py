"""Test the column-wise index against a suffix sort, and deduplication against window counts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tallyfit.llm.collection_bwt import build_index
from tallyfit.llm.suffix_dedup import remove_repeated_bytes
from tallyfit.llm.support.arrays import Ragged, lengths_to_offsets
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    collect_sorted_records,
    create_documents_df,
    generate_text,
    generate_texts_with_duplicates,
)


def brute_force_dedup(texts, size):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[pos : pos + size] for c in contents for pos in range(len(c) - size + 1)
    )
    results = []
    for content in contents:
        spans = []
        for pos in range(len(content) - size + 1):
            if counts[content[pos : pos + size]] > 1:
                start = spans.pop()[0] if spans and pos <= spans[-1][1] else pos
                spans.append((start, pos + size))
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        kept_bytes = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append(
            (len(content), len(content) - len(kept_bytes), spans, kept_bytes)
        )
    return results


def collect_results(df):
    return [
        (
            r["n_bytes"],
            r["n_removed"],
            [(s["start"], s["end"]) for s in r["removed"]],
            r["kept"],
        )
        for r in collect_sorted_records(df)
    ]


@pytest.mark.parametrize("buffer_rows", [1, 7, 1_000])
@pytest.mark.parametrize("seed", range(8))
def test_index_matches_naive_suffix_sort(seed, buffer_rows, tmp_path):
    rng = random.Random(seed)
    width = [8, 1, 32, 3][seed % 4]
    alphabet = [bytes(rng.choices(b"\x00 a\xff", k=width)) for _ in range(seed + 1)]
    alphabet.append(bytes(width))
    strings = [rng.choices(alphabet, k=rng.randint(0, 12)) for _ in range(30)]
    offsets = lengths_to_offsets([len(string) for string in strings])
    symbols = np.frombuffer(b"".join(map(b"".join, strings)), f"S{width}")
    buffers = build_index(Ragged(symbols, offsets), f"file:{tmp_path}", buffer_rows)
    index = np.concatenate(list(buffers))

    expected = sorted(
        (
            b"".join(string[pos:]),
            offsets[i] + pos,
            string[pos - 1].rstrip(b"\0") if pos else b"",
        )
        for i, string in enumerate(strings)
        for pos in range(len(string))
    )
    suffixes, starts, preceding = map(list, zip(*expected))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    actual = [index[name].tolist() for name in ("suffix", "preceding", "common")]
    assert actual == [starts, preceding, lcp_lengths]
    assert not list(tmp_path.iterdir())


def test_peak_memory_does_not_grow_with_row_count(tmp_path):
    def measure_peak_memory(length):
        symbols = np.frombuffer(random.Random(1).randbytes(500 * length * 8), "S8")
        strings = Ragged(symbols, np.arange(501) * length)
        tracemalloc.start()
        try:
            assert sum(
                map(len, build_index(strings, f"file:{tmp_path}", 1_000))
            ) == len(symbols)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * measure_peak_memory(10) > measure_peak_memory(60)


@pytest.mark.parametrize(
    ("size", "options"),
    [
        (400, {}),
        (
            400,
            {"block_bytes": 8_000, "max_pieces_per_anchor": 2, "measured_bytes": 133},
        ),
        (37, {"block_bytes": 10_000, "max_pieces_per_anchor": 3}),
        (8, {"block_bytes": 20_000, "measured_bytes": 24}),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, size, options):
    texts = generate_texts_with_duplicates(size)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, texts), size, **options
    )
    result_df = spark.createDataFrame(result_df.toArrow())
    assert collect_results(result_df) == brute_force_dedup(texts, size)
    expected = brute_force_dedup(texts, options.get("measured_bytes", size))
    assert [row["n_repeated"] for row in collect_sorted_records(result_df)] == [
        row[1] for row in expected
    ]


def test_handles_repeats_near_minimum_length_at_every_alignment(spark):
    rng, texts = random.Random(2), []
    for length in range(392, 410):
        shared = "".join(rng.choices("abcdefgh", k=length))
        texts += [f"{'x' * (length % 9)}{shared}y", f"{'z' * (length % 5)}{shared}"]
    full_text = "".join(rng.choices("abcdefgh", k=600))
    texts += [full_text, full_text[:300], full_text[300:], "q" * 400, "r" * 401]
    assert collect_results(
        remove_repeated_bytes(create_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 400)


def test_detects_duplicates_at_end_of_long_text(spark):
    long_text = generate_text(random.Random(1), 60_000)
    texts = [long_text, long_text[-500:]]
    assert collect_results(
        remove_repeated_bytes(create_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 400)


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = create_documents_df(spark, ["1é0123456789é2", "3©0123456789è4"])
    assert [
        row["kept"] for row in collect_sorted_records(remove_repeated_bytes(docs, 10))
    ][0] == b"1\xc3\xa92"
    result_df = remove_repeated_bytes(docs, 10, whole_characters=True)
    assert [row["kept"] for row in collect_sorted_records(result_df)] == [b"12", b"34"]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "twice over", 1, "x"),
        (1, "twice over", 1, "x"),
        (None, "just the once", 2, None),
    ]
    docs = create_df(spark, "doc_id bigint, text string, kept int, others string", rows)
    result_df = remove_repeated_bytes(docs, 10).select(
        "doc_id", "others", "n_removed", "kept"
    )
    assert_rows_equal(
        result_df,
        [(1, "x", 10, b""), (1, "x", 10, b""), (None, None, 0, b"just the once")],
    )


def test_handles_empty_input_and_null_text(spark):
    assert collect_results(remove_repeated_bytes(create_documents_df(spark, []))) == []
    assert collect_results(
        remove_repeated_bytes(create_documents_df(spark, [None]))
    ) == [(0, 0, [], b"")]
