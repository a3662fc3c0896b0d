"""Test that relays bound each sender's fan-out, pre-aggregate hot keys and preserve results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyfit.llm.substring_dedup import remove_repeated_windows
from tallyfit.llm.suffix_dedup import remove_repeated_bytes
from tallyfit.llm.support import routing
from tallyfit.llm.support.blocks import BlockedCorpus, Request
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize("n_shards", [1, 1024, 1025, 1024**2, 1024**2 + 1, 25_000_000])
def test_router_reaches_every_shard_with_bounded_fan_out(n_shards):
    router = routing.ShardRouter.to(n_shards)
    assert router.fan_out <= routing.MAX_FAN_OUT
    assert router.fan_out * router.stride >= n_shards


@pytest.mark.parametrize(
    ("operator", "width"), [(remove_repeated_windows, 5), (remove_repeated_bytes, 40)]
)
def test_relayed_routing_matches_direct_routing(spark, monkeypatch, operator, width):
    # Generate texts of numbered words, where every third text ends with a shared passage.
    rng = random.Random(3)
    passage, *unique_texts = (
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(61)
    )
    texts = [
        f"{text} {passage}" if n % 3 == 0 else text
        for n, text in enumerate(unique_texts)
    ]
    docs = spark.createDataFrame(
        list(enumerate([*texts, "", None])), "doc_id long, text string"
    )

    def run_operator():
        return sorted(operator(docs, width, block_bytes=512).collect())

    direct_rows = run_operator()
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 3)
    assert run_operator() == direct_rows
    assert sum(row.n_removed > 0 for row in direct_rows) >= 19


def test_hot_key_is_pre_aggregated_before_reaching_its_shard(spark, monkeypatch):
    def build_request(block, _):
        return Request(
            np.zeros(1, np.uint64), [np.zeros(1, np.uint32), np.array([len(block.ids)])]
        )

    def aggregate_counts(keys, counts):
        return np.full(len(keys), counts.sum() * 1_000 + len(keys))

    def build_columns(block, reply):
        return {"seen": np.repeat(reply.values, len(block.ids))}

    monkeypatch.setattr(routing, "MAX_FAN_OUT", 4)
    blocks = BlockedCorpus(
        create_documents_df(spark, [""] * 640), "doc_id", "text", block_bytes=640
    )
    result_df = blocks.with_columns(
        build_columns, "seen bigint", blocks.ask(build_request, aggregate_counts, 64)
    )
    assert {divmod(row.seen, 1_000) for row in result_df.collect()} == {(640, 4)}
