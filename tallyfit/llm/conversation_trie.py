"""Build a prefix trie of conversations to measure the tokens saved by prefix sharing.

A node is a distinct prefix of turns. Its fingerprint is the XOR of the 128-bit hashes of each turn
and its depth. The XOR can be accumulated per segment, so no conversation has to fit in one task,
and a single aggregation finds the nodes at all depths. Most nodes belong to one conversation, whose
turns determine their descendants, so only shared nodes are looked up as parents.
``tree_contraction`` then computes the subtree totals of all nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.llm.tree_contraction import compute_subtree_totals, with_child_counts
from tallyfit.operators import number_rows
from tallyfit.session import materialize

SEGMENT_TURNS = 4_096
_HASH_HALVES = ("upper", "lower")
_TURN_ORDER = ("has_turn", "turn", "role", "text")
_NUMBERED_COLUMNS = ("conv_id", "role", "text", "depth", "n_turns")
# Avoids ID collisions: ``place`` is negative for long conversations, 0 for the root, else positive.
_LONG_CONVERSATION_OFFSET = -(2**62)
_RUN_BITS = 16
_DIGEST_BATCH_SIZE = 10_000


class Trie(NamedTuple):
    """The DataFrames that make up a prefix trie."""

    nodes: DataFrame
    """One row per ``node``, with its ``parent``, ``depth``, ``n_children`` and the ``n_words`` of
    its last turn. ``n_convs`` counts the conversations that pass through it, ``conv_id`` is their
    minimum ID, and ``parent_conv_id`` is the parent's. ``n_leaves`` and ``saved_tokens`` (words
    that need no reprocessing) are subtree totals."""
    ends: DataFrame
    """Each ``conv_id`` with the ``node`` at which it ends."""
    turns: DataFrame
    """The result of ``number_turns``."""

    def nodes_with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (NULL for the root)."""
        joined = self.nodes.join(self.turns, ["conv_id", "depth"], "left")
        return joined.select(*self.nodes.columns, "role", "text")

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per end ``node``: a hash of its sorted, comma-separated conv IDs.

        The digest identifies a group of identical conversations across runs. ID ranges are
        concatenated in parallel; only the hashing is sequential, and it streams over a group's
        ranges in constant memory.
        """
        id_ranges = self.ends.groupBy(
            "node", shiftright("conv_id", _RUN_BITS).alias("run")
        ).agg(expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids"))
        sorted_ranges = id_ranges.repartition("node").sortWithinPartitions(
            "node", "run"
        )
        return sorted_ranges.mapInArrow(
            _iter_digest_batches, "node bigint, ends_sha256 string"
        )


def _iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        row for b in batches for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
    )
    for node, id_ranges in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(id_ranges)[1].encode())
        for _, ids in id_ranges:
            digest.update(f",{ids}".encode())
        yield {"node": node, "ends_sha256": digest.hexdigest()}


def _iter_digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = _iter_digests(batches)
    while chunk := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


class _NumberedTurns(NamedTuple):
    """Numbered turns, each with a unique ``place`` that is consecutive within its conversation."""

    short: DataFrame
    """Turns of conversations that fit in one segment."""
    long: DataFrame
    """Turns of conversations that span multiple segments."""

    def together(self) -> DataFrame:
        """Return the union of all turns, without the ``place`` column."""
        return self.short.select(*_NUMBERED_COLUMNS).union(
            self.long.select(*_NUMBERED_COLUMNS)
        )


def _number_by_window(rows: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    depth = row_number().over(turn_window).cast("bigint")
    n_turns = count("*").over(full_window)
    numbered = rows.withColumns({"depth": depth, "n_turns": n_turns})
    return numbered.selectExpr(
        *_NUMBERED_COLUMNS, "monotonically_increasing_id() + 1 AS place"
    )


def _number_by_range_partition(long_turns: DataFrame) -> DataFrame:
    sort_columns = ["conv_id", *_TURN_ORDER]
    indexed = number_rows(
        long_turns, sort_columns, "place", keep=lambda df: materialize(df, "turns")
    )
    starts = materialize(
        indexed.groupBy("conv_id").agg(expr("min(place) AS start")), "first-turns"
    )
    numbered = skew_aware_left_join(indexed, starts, "conv_id").withColumn(
        "depth", expr("place - start + 1")
    )
    return numbered.selectExpr(
        *_NUMBERED_COLUMNS, f"{_LONG_CONVERSATION_OFFSET} + place AS place"
    )


def _build_numbered_turns(
    conversations: DataFrame, segment_turns: int
) -> _NumberedTurns:
    rows = conversations.dropna(subset="conv_id").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NOT NULL AS has_turn",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = rows.groupBy("conv_id").agg(expr("count(*) AS n_turns"))
    long_convs = materialize(
        turn_counts.filter(col("n_turns") > segment_turns), "long-conversations"
    )
    if long_convs.isEmpty():
        short_turns = _number_by_window(rows)
        return _NumberedTurns(short_turns, short_turns.filter(lit(False)))
    joined = skew_aware_left_join(rows, long_convs, "conv_id")
    short_turns = joined.filter("n_turns IS NULL")
    long_turns = joined.filter("n_turns IS NOT NULL")
    return _NumberedTurns(
        _number_by_window(short_turns), _number_by_range_partition(long_turns)
    )


def number_turns(
    conversations: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text``, 1-based ``depth`` and ``n_turns``.

    Turns are ordered by ``turn`` (NULLs first), then by role and text, where NULL is treated as an
    empty string. Rows without a ``conv_id`` are dropped. A conversation of up to ``segment_turns``
    turns is numbered in one task; a longer one is range-partitioned across tasks.
    """
    return _build_numbered_turns(conversations, segment_turns).together()


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and text with ``n_words`` and the two halves of its hash."""
    with_digest = turns.selectExpr(
        "* EXCEPT (role, text)",
        "sha2(concat(octet_length(role), ':', role, text), 256) AS digest",
        r"bigint(regexp_count(text, r'\S+')) AS n_words",
    )
    hash_columns = {
        half: xxhash64(lit(half), "depth", "digest") for half in _HASH_HALVES
    }
    return with_digest.withColumns(hash_columns).drop("digest")


def _add_fingerprints(
    hashed_turns: DataFrame, running_xor: Mapping[str, Column]
) -> DataFrame:
    return hashed_turns.withColumns(
        {f"running_{half}": running_xor[half] for half in _HASH_HALVES}
    ).selectExpr(
        *("conv_id", "place", "depth", "n_words", "depth = n_turns AS is_end"),
        f"({', '.join(f'running_{half} AS {half}' for half in _HASH_HALVES)}) AS key",
        f"({', '.join(f'running_{half} ^ {half} AS {half}' for half in _HASH_HALVES)}) AS parent_key",
    )


def _build_prefixes(turns: _NumberedTurns, segment_turns: int) -> DataFrame:
    """Fingerprint the prefix including each turn (``key``) and excluding it (``parent_key``)."""

    def cumulative_xor(half: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy("depth")
        return bit_xor(half).over(window.rowsBetween(Window.unboundedPreceding, 0))

    long_turns = _hash_turns(turns.long).withColumn(
        "segment", expr(f"(depth - 1) DIV {segment_turns}")
    )
    preceding_window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = long_turns.groupBy("conv_id", "segment").agg(
        *(
            bit_xor(bit_xor(half)).over(preceding_window).alias(f"carried_{half}")
            for half in _HASH_HALVES
        )
    )
    long_xor = {
        half: cumulative_xor(half, "conv_id", "segment").bitwiseXOR(
            zeroifnull(f"carried_{half}")
        )
        for half in _HASH_HALVES
    }
    short_xor = {half: cumulative_xor(half, "conv_id") for half in _HASH_HALVES}
    return _add_fingerprints(_hash_turns(turns.short), short_xor).union(
        _add_fingerprints(long_turns.join(carry_in, ["conv_id", "segment"]), long_xor)
    )


def _build_root_prefixes(prefixes: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    """Return one empty-prefix row per conversation, which assigns it to the root node."""
    root_rows = prefixes.filter("depth = 1").selectExpr("conv_id", "false AS is_end")
    if known_ids is not None:
        combined = root_rows.union(
            known_ids.selectExpr("bigint(conv_id)", "true").dropna()
        )
        root_rows = combined.groupBy("conv_id").agg(bool_and("is_end").alias("is_end"))
    key_sql = ", ".join(f"0L AS {half}" for half in _HASH_HALVES)
    return root_rows.selectExpr(
        "*", "0L AS place", "0L AS depth", "0L AS n_words", f"({key_sql}) AS key"
    )


def _linked(nodes: DataFrame, shared_nodes: DataFrame) -> DataFrame:
    """Add each node's parent: a shared node, or else the previous turn of its only conversation."""
    parents = shared_nodes.selectExpr(
        "key AS parent_key", "node AS parent", "conv_id AS parent_conv_id"
    )
    return skew_aware_left_join(nodes, parents, "parent_key").selectExpr(
        *("node", "conv_id", "depth", "n_words", "n_convs"),
        "IF(depth > 0, coalesce(parent, node - 1), NULL) AS parent",
        "IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
    )


def build_prefix_trie(
    conversations: DataFrame,
    known_ids: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build the trie from a DataFrame of integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their role and text match; see ``number_turns`` for NULLs and ties. A
    duplicate row counts as another turn, and other columns are ignored. ``known_ids`` may list
    additional ``conv_id`` values, which have no turns and end at the root. A very long text is
    hashed whole and then represented by its fingerprint. With no conversations the trie has no
    nodes, not even a root. ``segment_turns`` limits task size and does not affect the result.
    """
    turns = _build_numbered_turns(conversations, segment_turns)
    prefixes = materialize(_build_prefixes(turns, segment_turns), "prefixes")
    prefixes = prefixes.unionByName(
        _build_root_prefixes(prefixes, known_ids), allowMissingColumns=True
    )
    distinct_prefixes = prefixes.groupBy("key", "parent_key", "depth", "n_words").agg(
        expr("min(place) AS node"),
        expr("min(conv_id) AS conv_id"),
        expr("count(*) AS n_convs"),
    )
    distinct_prefixes = materialize(distinct_prefixes, "distinct-prefixes")
    shared_nodes = distinct_prefixes.filter("n_convs > 1 OR depth = 0")
    nodes = materialize(
        with_child_counts(_linked(distinct_prefixes, shared_nodes)), "nodes"
    )
    node_metrics = {
        "n_leaves": expr("n_children = 0"),
        "saved_tokens": expr("(n_convs - 1) * n_words"),
    }
    ends = prefixes.filter("is_end").select("conv_id", "key", "place")
    ends = skew_aware_left_join(ends, shared_nodes.select("key", "node"), "key")
    return Trie(
        nodes.join(compute_subtree_totals(nodes, node_metrics), "node"),
        ends.selectExpr("conv_id", "coalesce(node, place) AS node"),
        turns.together(),
    )
