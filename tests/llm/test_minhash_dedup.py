"""Test HyperMinHash sketches against their definition, and clusters against brute-force comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyfit.llm import hyper_minhash
from tallyfit.llm.hyper_minhash import N_BUCKETS, Sketches, compute_registers
from tallyfit.llm.minhash_dedup import find_near_duplicates
from tallyfit.llm.support.arrays import Ragged
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text
from tests.llm.similarity import (
    brute_force_clusters,
    generate_templated_pages,
    generate_texts_with_large_clusters,
)


def compute_sketches(hash_sets):
    return compute_registers(
        Ragged(
            np.sort(hash_sets).ravel(),
            np.arange(len(hash_sets) + 1) * hash_sets.shape[1],
        )
    )


def generate_sketch_pairs(n_pairs, n_common, n_unique):
    """Return left and right registers for set pairs with the given common and unique hash counts."""
    hashes = np.random.default_rng(n_unique).integers(
        0, 2**64, (n_pairs, n_common + 2 * n_unique), "u8"
    )
    return compute_sketches(hashes[:, : n_common + n_unique]), compute_sketches(
        hashes[:, n_unique:]
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.random.default_rng(1).integers(0, 2**64, (1, 400), "u8")
    expected = [0] * N_BUCKETS
    for bits in sorted((f"{value:064b}" for value in hashes[0].tolist()), reverse=True):
        leading_zeros, _, remaining_bits = bits[8:].partition("1")
        expected[int(bits[:8], 2)] = (len(leading_zeros) + 1) * 1024 + int(
            remaining_bits[:10], 2
        )
    assert compute_sketches(hashes).tolist() == [expected]


@pytest.mark.parametrize("size", [150, 1_000])
def test_disjoint_sets_collide_at_expected_rate(size):
    left, right = generate_sketch_pairs(300, 0, size)
    observed = ((left[:, None] == right) & (right > 0)).sum(axis=2).mean()
    expected = hyper_minhash.expected_collisions(size, np.array([size]))[0]
    assert observed == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize(
    ("n_common", "n_own"), [(12, 1), (34, 3), (340, 30), (3_400, 300)]
)
def test_lsh_bands_and_similarity_filter_keep_pairs_at_threshold(n_common, n_own):
    left, right = generate_sketch_pairs(1_000, n_common, n_own)
    band_width = hyper_minhash.choose_band_width(0.85, 1e-6)
    similarity = n_common / (n_common + 2 * n_own)
    keys = [
        hyper_minhash.band_keys(registers, band_width) for registers in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all() and not (
        keys[0][1:] == keys[1][:-1]
    ).any()
    candidates = np.array([1])
    sizes = np.full(2, n_common + n_own)
    pairs = [Sketches(np.stack(pair), sizes) for pair in zip(left, right)]
    assert all(len(pair.plausible(0, candidates, 0.85, 1e-6)) for pair in pairs)
    estimates = [pair.similarities(0, candidates)[0] for pair in pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.005)


def test_similarity_filter_prunes_pairs_far_below_threshold():
    left, right = generate_sketch_pairs(200, 600, 300)
    pairs = (Sketches(np.stack(pair), np.full(2, 900)) for pair in zip(left, right))
    assert not any(len(pair.plausible(0, np.array([1]), 0.85, 1e-6)) for pair in pairs)


def get_expected_clusters(texts, width, threshold):
    return [
        (i, n, component_id, i == component_id)
        for i, n, component_id, _ in brute_force_clusters(texts, width, threshold)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "slice_size"), [(5, 0.85, 6_000), (2, 1, 10**6)]
)
def test_matches_brute_force_clusters(spark, width, threshold, slice_size):
    borderline_texts = [
        " ".join(f"w{i}" for i in range(n)) for n in (21, 24, 28, 10, 11)
    ]
    texts = generate_texts_with_large_clusters(width) + borderline_texts
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width, threshold, slice_shingles=slice_size
    )
    assert_rows_equal(result_df, get_expected_clusters(texts, width, threshold))


def test_templated_pages_avoid_all_pairs_comparison(spark, tile_rows):
    texts = generate_templated_pages([10, 11, 12, 20] * 150 + [0])
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), 5, 0.85, slice_shingles=16_000
    )
    assert_rows_equal(result_df, get_expected_clusters(texts, 5, 0.85))
    # Each set is in at most one neighbourhood per band, where it is compared only with the bare template.
    assert sum(tile_rows) < 15 * len(texts)


def test_near_duplicates_of_long_text_are_linked_by_chaining_alone(spark, tile_rows):
    rng = random.Random(5)
    long_text = generate_text(rng, 20_000)
    result_df = find_near_duplicates(
        create_documents_df(
            spark, [replace_random_words(rng, long_text, 40) for _ in range(150)]
        )
    )
    assert_rows_equal(result_df.groupBy("component_id").count(), [(0, 150)])
    assert len(tile_rows) == 1


def test_handles_edge_case_rows_conflicting_columns_and_long_text(spark):
    long_text = generate_text(random.Random(3), 60_000)
    other_text = generate_text(random.Random(4), 60_000)
    cases = [
        *(
            (2, f"{long_text} more", 1),
            (1, long_text, 1),
            (3, f"{long_text} {other_text}", 3),
        ),
        *(
            (4, "same row", 4),
            (4, "same row", 4),
            (None, "SAME row", 4),
            (None, "no id", None),
        ),
        *((5, None, 5), (6, "", 6), (7, " ", 7)),
    ]
    rows = [(doc_id, text, "x", "y") for doc_id, text, _ in cases]
    docs_df = create_df(
        spark, "doc_id bigint, text string, rank string, kept string", rows
    )
    expected = [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, _, component_id in cases
    ]
    assert_rows_equal(find_near_duplicates(docs_df).drop("n_shingles"), expected)


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, [])), [])
