"""Test the contracted trie against a dict-based reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tallyfit.llm import tree_contraction
from tallyfit.llm.conversation_trie import build_prefix_trie
from tallyfit.llm.tree_contraction import compute_subtree_totals, with_child_counts
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import words_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OUTPUT_COLS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def group_turns_by_conversation(rows):
    """Map each conversation ID to its ordered list of (role, text) turns."""
    conversations = defaultdict(list)
    sortable_rows = (
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    )
    for conv_id, _, _, *content in sorted(sortable_rows):
        conversations[conv_id].append(tuple(content))
    return dict(conversations)


def brute_force_prefix_stats(conversations):
    """Map each prefix to its ``OUTPUT_COLS`` values and a digest of the conversation IDs ending there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    results = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[prefix], [
            subtree_totals[child] for child in children[prefix]
        ]
        saved_tokens = (len(ids) - 1) * len(words_of(prefix[-1][1] if prefix else ""))
        subtree_totals[prefix] = sum(
            n for n, _ in child_totals
        ) or 1, saved_tokens + sum(n for _, n in child_totals)
        children[prefix[:-1]].append(prefix)
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        results[prefix] = (
            ids[0],
            len(prefix),
            parent_id,
            len(ids),
            len(child_totals),
            *subtree_totals[prefix],
            digest,
        )
    return results


def generate_turns(seed):
    """Generate branching and repeated conversations with NULLs, ties, duplicate rows and a long text."""
    rng = random.Random(seed)
    texts = ["hi", "how are\tyou", "fine , thanks", "", None, "é 😀"]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [None, 0]),
            rng.choice(["user"] * 5 + [None]),
            text,
        )
        for conv_id in [*range(-25, 90), *range(101, 119), *range(9, 10**7, 99_991)]
        for turn, text in enumerate(
            rng.choices(texts, [9, 3, 1, 1, 1, 1], k=rng.randint(1, 6))
        )
    ]
    long_rows = [(conv_id, 0, "user", "word " * 100_000) for conv_id in (200, 220)]
    concat_collision_rows = [(240, 0, "ab", "c"), (260, 0, "a", "bc")]
    return rows + rng.sample(rows, 20) + long_rows + concat_collision_rows


@pytest.mark.parametrize("segment_turns", [2, 100])
def test_matches_reference_trie_for_single_and_multi_segment_conversations(
    spark, segment_turns
):
    rows = generate_turns(1)
    turns_df = create_df(
        spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "no conversation")]
    )
    conflicting_df = turns_df.withColumns(
        {name: lit("x") for name in ("depth", "place", "node", "key")}
    )
    known_ids_df = create_df(spark, "conv_id bigint", [-99, 3, None, -99])
    trie = build_prefix_trie(conflicting_df, known_ids_df, segment_turns)
    result_df = trie.nodes_with_texts().join(trie.end_digests(), "node", "left")
    result_df = result_df.selectExpr(
        *OUTPUT_COLS, "coalesce(ends_sha256, sha2('', 256))", "role", "text"
    )
    expected = brute_force_prefix_stats(group_turns_by_conversation(rows) | {-99: []})
    last_turns = (prefix[-1] if prefix else (None, None) for prefix in expected)
    assert_rows_equal(
        result_df, [(*row, *turn) for row, turn in zip(expected.values(), last_turns)]
    )


def test_empty_input_has_no_nodes(spark):
    trie = build_prefix_trie(create_df(spark, TURNS_SCHEMA, []))
    assert trie.nodes.count() == trie.end_digests().count() == 0


def test_single_conversation_forms_one_path_from_root(spark):
    rows = [(7, 0, "user", "hi there"), (7, 1, "assistant", "hello")]
    trie = build_prefix_trie(create_df(spark, TURNS_SCHEMA, rows))
    expected = [
        row[:-1]
        for row in brute_force_prefix_stats(group_turns_by_conversation(rows)).values()
    ]
    assert_rows_equal(trie.nodes.select(*OUTPUT_COLS), expected)
    assert_rows_equal(
        trie.ends.join(trie.nodes, ["node", "conv_id"]).select("depth"), [(2,)]
    )


def test_deep_and_wide_forest_contracts_in_few_rounds(spark, monkeypatch):
    rng = random.Random(2)
    parents = {0: None, 1: None, 2: None, 3: 2}
    for node in range(4, 600):
        parents[node] = (
            node - 1 if node < 150 else rng.choice([1, rng.randrange(2, node)])
        )
    totals = {node: node % 7 - 2 for node in parents}
    for node in reversed(range(3, 600)):
        totals[parents[node]] += totals[node]
    rake_calls = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    nodes_df = with_child_counts(
        create_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert_rows_equal(
        compute_subtree_totals(nodes_df, {"total": expr("node % 7 - 2")}),
        totals.items(),
    )
    assert len(rake_calls) < 20


def test_cycle_raises_value_error(spark):
    nodes_df = with_child_counts(
        create_df(spark, "node bigint, parent bigint", [(1, 2), (2, 1), (3, 1)])
    )
    with pytest.raises(ValueError, match="cycle"):
        compute_subtree_totals(nodes_df, {"total": lit(1)})
