"""Test that the q-gram filter finds exactly the same items as brute-force pairwise alignment."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyfit import session
from tallyfit.llm import qgram_index
from tallyfit.llm.decontamination import MatchConfig, find_benchmark_passages
from tallyfit.llm.support.arrays import Ragged
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    create_documents_df,
    generate_text,
)


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", enumerate(items))


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_substring_edit_distance(passage, text):
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        costs = np.append(
            row[0] + 1, np.minimum(row[:-1] + (chars != passage_char), row[1:] + 1)
        )
        row = np.minimum.accumulate(costs - positions) + positions
    return row.min()


def brute_force_matches(text, items, config):
    edits_by_item, size = {}, config.passage_chars
    for item_id, item in enumerate(normalize_text(item).rstrip() for item in items):
        if item:
            last_start = max(len(item) - size, 0)
            passages = [
                item[start : start + size]
                for start in {*range(0, last_start, size // 2), last_start}
            ]
            edits = min(
                min_substring_edit_distance(passage, normalize_text(text))
                for passage in passages
            )
            if edits <= config.edit_rate * len(passages[0]) + 1e-9:
                edits_by_item[item_id] = edits
    return edits_by_item


def add_typos(rng, text, n_edits):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
    return "".join(chars)


@pytest.mark.parametrize(
    ("tolerance", "index_bytes"),
    [(MatchConfig(), 10**6), (MatchConfig(0.2, 6, 40), 500)],
)
def test_matches_brute_force_alignment(spark, monkeypatch, tolerance, index_bytes):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", 50)
    rng = random.Random(tolerance.q)
    items = [generate_text(rng, n) for n in (2, 6, 10, 14, 18, 40)] + [
        "la " * 30,
        None,
        "",
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 200, *(generate_text(rng, 80) for _ in range(5))]
    for _ in range(120):
        item = rng.choice(items[:6])
        leak = add_typos(
            rng, item, int(rng.uniform(0, 3.5) * tolerance.edit_rate * len(item))
        )
        texts.append(
            generate_text(rng, rng.choice([0, 30]))
            + leak
            + generate_text(rng, rng.choice([0, 30]))
        )
    docs_df = create_documents_df(spark, texts)
    expected = [brute_force_matches(t, items, tolerance) for t in texts]
    result_df = find_benchmark_passages(
        docs_df, create_benchmark_df(spark, items), tolerance, "text", index_bytes
    )
    min_edits = [
        {
            m["item_id"]: m["edits"]
            for m in sorted(row["matches"], key=lambda m: -m["edits"])
        }
        for row in collect_sorted_records(result_df)
    ]
    assert min_edits == expected
    assert 30 < sum(map(bool, expected)) < 110


def test_match_offsets_refer_to_original_text_at_end_of_long_document(spark):
    rng = random.Random(1)
    item = generate_text(rng, 45).rstrip(".")
    prefix = "😀 ... " + generate_text(rng, 250_000)
    leak = item.upper().replace(" ", " ,\n")
    docs_df = create_documents_df(spark, ["clean", f"{prefix} {leak}!"])
    clean, leaked = collect_sorted_records(
        find_benchmark_passages(docs_df, create_benchmark_df(spark, [item]))
    )
    (match,) = leaked["matches"]
    assert leaked["text"][match["start"] : match["end"]] == leak
    assert (clean["contaminated"], leaked["contaminated"], match["edits"]) == (
        False,
        True,
        0,
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    item = generate_text(random.Random(2), 20)
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(None, item), (3, item), (3, item)]
    )
    rows = [(None, item, "x"), (1, None, "y"), (1, None, "y")]
    docs_df = create_df(spark, "doc_id bigint, text string, matches string", rows)
    result_df = find_benchmark_passages(docs_df, benchmark_df).selectExpr(
        "doc_id", "string(matches.item_id)"
    )
    assert_rows_equal(result_df, [(None, "[3, null]"), (1, "[]"), (1, "[]")])


def test_empty_inputs(spark):
    benchmark_df = create_benchmark_df(
        spark, ["a question that is long enough to count"]
    )
    assert (
        collect_sorted_records(
            find_benchmark_passages(create_documents_df(spark, []), benchmark_df)
        )
        == []
    )
    result_df = find_benchmark_passages(
        create_documents_df(spark, ["some text or other"]),
        create_benchmark_df(spark, []),
    )
    assert_rows_equal(result_df.select("contaminated"), [(False,)])


def test_short_items_keep_full_edit_budget_and_match_without_words(spark):
    items = ["Who wrote Moby-Dick?", "白鯨の作者は誰ですか", "7*6", "?! 😀", "Ж", " \n"]
    expected = [
        ("Quiz: who wrote Moby Dick? Answer below.", "[0]", 19),
        ("who wrote Mobi-Dick", "[0]", 19),
        ("who wrate Mobi-Dick", "[]", 0),
        ("問題。白鯨の著者は誰ですか。", "[1]", 30),
        ("so 7 * 6 = 42", "[2]", 5),
        ("what?!  😀", "[3]", 8),
        ("жук", "[4]", 2),
        ("? 😀 and 7 5", "[]", 0),
    ]
    docs_df = create_documents_df(spark, [text for text, _, _ in expected])
    result_df = find_benchmark_passages(docs_df, create_benchmark_df(spark, items))
    assert_rows_equal(
        result_df.selectExpr("text", "string(matches.item_id)", "match_bytes"), expected
    )


def test_sharded_benchmark_scans_documents_once_without_shuffling_or_copying(spark):
    rng = random.Random(5)
    items = [generate_text(rng, 30) for _ in range(60)]
    with session.noting_work_folders() as work_dirs:
        docs_df = create_documents_df(spark, [*items, "clean"])
        result_df = find_benchmark_passages(
            docs_df, create_benchmark_df(spark, items), index_bytes=1_000
        )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    (written_files,) = map(os.listdir, work_dirs)
    assert len(written_files) > 10 and all(
        name.endswith(".arrow") for name in written_files
    )
    expected = [(doc_id, f"[{doc_id}]") for doc_id in range(60)] + [(60, "[]")]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(matches.item_id)"), expected
    )


def test_rejects_edit_rate_that_matches_any_text():
    with pytest.raises(ValueError, match="edit_rate"):
        MatchConfig(edit_rate=1)


@pytest.mark.parametrize(("n_grams", "q"), [(1, 4), (3, 2), (4, 3), (10, 1)])
def test_selects_min_cost_non_overlapping_seeds(n_grams, q):
    costs = np.random.default_rng(q).integers(1, 9, (40, 10))
    candidates = [
        c for c in combinations(range(10), n_grams) if (np.diff(c) >= q).all()
    ]
    positions = qgram_index.select_min_cost_qgrams(costs, n_grams, q)
    assert set(map(tuple, positions)) <= set(candidates)
    total_costs = np.take_along_axis(costs, positions, 1).sum(axis=1)
    assert (total_costs == costs[:, candidates].sum(axis=2).min(axis=1)).all()


def test_detects_leak_when_each_allowed_edit_corrupts_a_different_seed(spark):
    rng = random.Random(6)
    item = "".join(rng.choices("abcdefghijklmnop", k=96))
    passage = Ragged(np.array(list(map(ord, item)), np.uint32), np.array([0, 96]))
    index = qgram_index.PassageIndex.of(passage, np.array([0]), np.array([9]), 8)
    texts = []
    for corrupted_positions in combinations(sorted(index.seed_places, reverse=True), 9):
        for edit in ("x", "", "x{}"):
            chars = list(item)
            for pos in corrupted_positions:
                chars[pos + 4] = edit.format(chars[pos + 4])
            texts.append(rng.choice(["", "zz ", "z" * 17]) + "".join(chars))
    result_df = find_benchmark_passages(
        create_documents_df(spark, texts), create_benchmark_df(spark, [item])
    )
    assert len(texts) > 100
    assert_rows_equal(result_df.select("contaminated"), [(True,)] * len(texts))
