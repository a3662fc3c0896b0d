"""Test the Jaccard join's links and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyfit.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from tallyfit.llm.set_join import SetCollection
from tallyfit.llm.support.arrays import Ragged, lengths_to_offsets
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import create_documents_df, generate_text
from tests.llm.similarity import (
    brute_force_clusters,
    build_adjacency_list,
    generate_templated_pages,
    generate_texts_with_large_clusters,
)


@pytest.mark.parametrize("threshold", ["1/3", "1/2", "4/5", "9/10", "1"])
def test_pruning_and_result_reuse_preserve_all_matches(threshold):
    rng = random.Random(threshold)
    threshold = Fraction(threshold)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(12)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(200), rng.randint(0, 5)))
        for _ in range(200)
    ]
    sets = [token_set for token_set in sets if token_set]
    counts = Counter(token for token_set in sets for token in token_set)
    shared_tokens = [
        sorted((t for t in s if counts[t] > 1), key=lambda t: (counts[t], t))
        for s in sets
    ]
    tokens = Ragged(
        np.concatenate(shared_tokens), lengths_to_offsets(list(map(len, shared_tokens)))
    )
    matches = SetCollection(np.array(list(map(len, sets))), tokens, threshold).answers()
    actual = sorted((set_id, neighbours.tolist()) for set_id, neighbours in matches)
    assert actual == list(enumerate(build_adjacency_list(sets, threshold)))


def test_components_are_complete_when_neighbourhoods_are_split(spark):
    texts = generate_texts_with_large_clusters(1)
    docs_df = create_documents_df(spark, texts)
    result_df = cluster_similar_documents(
        docs_df, 3, 0.9, slice_shingles=2_000, block_bytes=20_000
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force_clusters(texts, 3, 0.9)]
    )


def test_counts_each_link_once(spark):
    texts = generate_texts_with_large_clusters(2)
    result_df = cluster_similar_documents(
        create_documents_df(spark, texts), count_links=True, slice_shingles=5_000
    )
    assert_rows_equal(result_df, brute_force_clusters(texts, 5, 0.8))


def test_pages_sharing_only_a_template_produce_no_tiles(spark, tile_rows):
    texts = generate_templated_pages([7] * 300)
    result_df = cluster_similar_documents(
        create_documents_df(spark, texts), 3, 0.9, slice_shingles=8_000
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force_clusters(texts, 3, 0.9)]
    )
    assert sum(tile_rows) == 0


def test_tile_rows_scale_linearly_when_pages_link_only_via_bare_template(
    spark, tile_rows
):
    tile_row_counts = []
    for n_pages in (250, 500):
        texts = generate_templated_pages([7, 8, 9, 12, 20] * (n_pages // 5) + [0])
        result_df = cluster_similar_documents(
            create_documents_df(spark, texts), 3, 0.9, slice_shingles=8_000
        )
        assert_rows_equal(
            result_df, [row[:3] for row in brute_force_clusters(texts, 3, 0.9)]
        )
        tile_row_counts.append(sum(tile_rows) - sum(tile_row_counts))
    assert 0 < tile_row_counts[1] <= 2.2 * tile_row_counts[0]


def test_keeps_one_row_per_cluster_with_edge_case_rows_and_long_text(spark):
    long_text = generate_text(random.Random(3), 60_000)
    other_text = generate_text(random.Random(4), 60_000)
    expected = [
        (1, long_text, "x"),
        (3, f"{long_text} {other_text}", None),
        (4, "same row", "y"),
        (5, None, "z"),
    ]
    expected += [(6, "", "z"), (7, "has an id", ""), (None, "has no id at all", "")]
    duplicates = [
        (2, f"{long_text} more", "x"),
        (4, "same row", "y"),
        (5, None, "z"),
        (None, "has an id", ""),
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string, rank string", duplicates + expected
    )
    assert_rows_equal(drop_near_duplicates(docs_df), expected)


def test_empty_input(spark):
    assert_rows_equal(cluster_similar_documents(create_documents_df(spark, [])), [])
