"""Multi-pass processing of document blocks, with corpus-wide aggregations between passes.

Each pass reduces its block to distinct keys, such as window hashes, and Spark partitions the keys
of all blocks into shards by hash range. Each shard computes a value per key, which Spark joins back
to the blocks for the next pass. A hot key costs one record per block, and ``routing`` pre-aggregates
those further. The texts are shuffled only once, because every pass reuses the same exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfit.functions.sql_text import quoted
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.hashing import hash_to_shard
from tallyfit.llm.support.memory import reuse_freed_memory
from tallyfit.llm.support.packets import Columns
from tallyfit.llm.support.routing import (
    MESSAGE_SCHEMA,
    ResponseFunction,
    CombineFunction,
    ShardRouter,
    add_up,
    unpack_replies,
)

BLOCK_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64


class Block(NamedTuple):
    """The documents of one block, in the same order in every pass. NULL ids become max int64."""

    ids: np.ndarray
    texts: Ragged


class Request(NamedTuple):
    """Records with 64-bit ``keys``, sorted by shard. ``notes`` is state for the block's next pass."""

    keys: np.ndarray
    records: Columns
    notes: Columns = ()


class Reply(NamedTuple):
    """One value per request record (None if there were no records), and the request's ``notes``."""

    values: np.ndarray | Ragged | None
    notes: Columns


def estimate_text_bytes(docs: DataFrame, text: Column) -> int:
    """Estimate the total text size in bytes, including a fixed overhead per row."""
    row_bytes = (
        coalesce(octet_length(text), lit(0)).cast("bigint") + _ROW_OVERHEAD_BYTES
    )
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def choose_num_partitions(
    docs: DataFrame, total_size: float, partition_size: float
) -> int:
    """Choose a partition count that bounds partition size and keeps the cores busy."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_size / partition_size),
        min(4 * parallelism, math.ceil(total_size / 2**16)),
        1,
    )


def _load_block(rows: pa.Table) -> tuple[pa.Table, Block]:
    reuse_freed_memory()
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return rows, Block(ids, Ragged.from_arrow(rows["text"]))


class BlockedCorpus:
    """A DataFrame of documents, hash-partitioned by id and text into blocks of bounded size."""

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        ids = docs[quoted(id_column)]
        text = docs[quoted(text_column)]
        self._docs, self._text_column = docs, text_column
        self._others = [name for name in docs.columns if name != text_column]
        self.size = estimate_text_bytes(docs, text)
        n_blocks = choose_num_partitions(docs, self.size, block_bytes)
        self._rows = docs.select(
            pmod(xxhash64(ids, text), lit(n_blocks)).alias("block"),
            ids.try_cast("bigint").alias("id"),
            text.alias("text"),
            struct(*map(quoted, self._others)).alias("others"),
        )

    def _each(
        self,
        block_fn: Callable[[pa.Table, Reply | None], pa.Table],
        schema: StructType | str,
        replies: DataFrame | None,
    ) -> DataFrame:
        # Create fresh column references to avoid an ambiguous self-join with the derived replies.
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        if replies is None:
            return blocks.applyInArrow(lambda rows: block_fn(rows, None), schema)
        cogrouped = blocks.cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, reply_rows: block_fn(rows, Reply(*unpack_replies(reply_rows))),
            schema,
        )

    def n_shards(self, shard_bytes: int) -> int:
        """Return the number of shards needed to have one per ``shard_bytes`` of text."""
        return choose_num_partitions(self._docs, self.size, shard_bytes)

    def ask(
        self,
        request_fn: Callable[[Block, Reply | None], Request],
        response_fn: ResponseFunction,
        n_shards: int,
        replies: DataFrame | None = None,
        combine: CombineFunction = add_up,
    ) -> DataFrame:
        """Run one pass and its aggregation, and return the ``replies`` for the next pass.

        ``response_fn`` receives the columns of all records in a shard and returns one value per
        record. The records may be pre-aggregated by ``combine``, which by default sums the last
        column, grouped by the other columns.
        """
        router = ShardRouter.to(n_shards)

        def send_request(rows: pa.Table, reply: Reply | None) -> pa.Table:
            keys, records, state = request_fn(_load_block(rows)[1], reply)
            return router.send(
                rows["block"][0].as_py(), hash_to_shard(keys, n_shards), records, state
            )

        return router.answered(
            self._each(send_request, MESSAGE_SCHEMA, replies), response_fn, combine
        )

    def with_columns(
        self,
        compute_fn: Callable[[Block, Reply], Mapping[str, pa.Array | np.ndarray]],
        schema: str,
        replies: DataFrame,
        keep_text: bool = True,
    ) -> DataFrame:
        """Run a final pass and add its columns to the documents, replacing any of the same name."""
        added_schema = StructType.fromDDL(schema)
        passthrough_columns = ["others", *["text"] * keep_text]

        def compute_columns(rows: pa.Table, reply: Reply) -> pa.Table:
            rows, block = _load_block(rows)
            return pa.table(
                {name: rows[name] for name in passthrough_columns}
                | compute_fn(block, reply)
            )

        fields = [
            *(self._rows.schema[name] for name in passthrough_columns),
            *added_schema,
        ]
        retained_columns = [
            (col("text") if name == self._text_column else col("others")[name]).alias(
                name
            )
            for name in (self._docs.columns if keep_text else self._others)
            if name.lower() not in added_schema.names
        ]
        return self._each(compute_columns, StructType(fields), replies).select(
            *retained_columns, *added_schema.names
        )
