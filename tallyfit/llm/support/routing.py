"""Route packets from blocks to shards and responses back, for any number of blocks and shards.

If every block wrote to every shard, the packet count would grow quadratically with corpus size
until each packet held a single record. Each sender is therefore limited to ``MAX_FAN_OUT``
destinations. With more shards than that, a destination is a shard range, and a relay collects the
records that a group of senders has for one range and repartitions them into narrower ranges. This
is a tree aggregation: each relay combines records with equal keys, so even for a hot key, no task
receives it from more than about ``MAX_FAN_OUT`` senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id

from tallyfit.llm.support import arrays, packets
from tallyfit.llm.support.arrays import Ragged
from tallyfit.llm.support.memory import reuse_freed_memory
from tallyfit.llm.support.packets import Columns

MAX_FAN_OUT = 1024
PACKET_SCHEMA = "shard bigint, packet binary"
# A note is opaque sender state. It is passed through unread and returned with the responses.
MESSAGE_SCHEMA = "block bigint, shard bigint, packet binary, is_note boolean"


class CombinedRecords(NamedTuple):
    """Pre-aggregated records, sorted by shard."""

    shards: np.ndarray
    records: Columns
    numbers: np.ndarray | None = None
    """Index of the combined record whose response each input record gets; -1 yields a zero."""


ResponseFunction = Callable[..., np.ndarray | Ragged]
CombineFunction = Callable[..., CombinedRecords]


def add_up(
    shards: np.ndarray, *records: np.ndarray | Ragged, n_sums: int = 1
) -> CombinedRecords:
    """Sum the last ``n_sums`` columns, grouping by shard and all other columns."""
    key_columns = records[: len(records) - n_sums]
    sum_columns = records[len(records) - n_sums :]
    keys = [shards] + [
        (
            arrays.dictionary_encode_strings(column.to_binary())[1]
            if isinstance(column, Ragged)
            else column
        )
        for column in key_columns
    ]
    order = np.lexsort(keys[::-1])
    is_group_start = arrays.run_starts(*(key[order] for key in keys))
    first_rows = order[is_group_start]
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    totals = [
        np.add.reduceat(
            column[order],
            np.flatnonzero(is_group_start),
            dtype=np.result_type(column, "i8"),
        )
        for column in sum_columns
    ]
    return CombinedRecords(
        shards[first_rows],
        [*(column[first_rows] for column in key_columns), *totals],
        group_ids,
    )


def _build_messages(
    blocks: int | np.ndarray,
    shards: int | np.ndarray,
    payloads: pa.Array | Sequence[bytes],
    is_note: bool = False,
) -> pa.Table:
    return pa.table(
        {
            "block": np.full(len(payloads), blocks, np.int64),
            "shard": np.full(len(payloads), shards, np.int64),
            "packet": pa.array(payloads).cast(pa.binary()),
            "is_note": np.full(len(payloads), is_note),
        }
    )


def unpack_replies(messages: pa.Table) -> tuple[np.ndarray | Ragged | None, Columns]:
    """Return a sender's response values (one per record, or None if it sent none) and its state."""
    responses, state = packets.split_packets_and_state(messages, "shard")
    values = (
        packets.unpack_and_concat(responses["packet"])[0][0] if len(responses) else None
    )
    return values, packets.unpack(state["packet"][0].as_py()) if len(state) else ()


def _respond(messages: pa.Table, response_fn: ResponseFunction) -> pa.Table:
    reuse_freed_memory()
    requests, state = packets.split_packets_and_state(messages, "block")
    if len(requests) == 0:
        return state
    records, offsets = packets.unpack_and_concat(requests["packet"])
    responses = packets.pack_runs([response_fn(*records)], offsets)
    return pa.concat_tables(
        [requests.set_column(2, requests.field("packet"), responses), state]
    )


def _relay_requests(
    messages: pa.Table, next_router: ShardRouter, combine: CombineFunction
) -> pa.Table:
    """Combine and forward a relay's records, saving their origins and the senders' state as its own state."""
    relay, destination = (messages[name][0].as_py() for name in ("relay", "shard"))
    requests, state = packets.split_packets_and_state(messages, "block")
    empty = np.empty(0, np.int64)
    combined = CombinedRecords(empty, [], empty)
    offsets = arrays.lengths_to_offsets([])
    if len(requests):
        (*records, shards), offsets = packets.unpack_and_concat(requests["packet"])
        combined = combine(shards, *records)
    sender_state = [state["block"].to_numpy(), Ragged.from_arrow(state["packet"])]
    relay_state = [
        requests["block"].to_numpy(),
        offsets,
        combined.numbers,
        *sender_state,
    ]
    return next_router.send(
        relay, combined.shards, combined.records, relay_state, destination
    )


def _relay_replies(messages: pa.Table) -> pa.Table:
    """Route responses, in original record order, and saved state back to each of a relay's senders."""
    destination = messages["relay"][0].as_py()
    values, (senders, offsets, response_indices, state_senders, state) = unpack_replies(
        messages
    )
    state_messages = _build_messages(
        state_senders, destination, state.to_binary(), is_note=True
    )
    if values is None:
        return state_messages
    if isinstance(values, np.ndarray):
        values = np.append(values, np.zeros(1, values.dtype))
    responses = packets.pack_runs([values[response_indices]], offsets)
    return pa.concat_tables(
        [_build_messages(senders, destination, responses), state_messages]
    )


class ShardRouter(NamedTuple):
    """Routes a sender's records to ``fan_out`` destinations, each a range of ``stride`` shards."""

    fan_out: int
    stride: int

    @staticmethod
    def to(n_shards: int) -> ShardRouter:
        """Create a router that reaches ``n_shards`` shards in the fewest hops."""
        hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
        fan_out = next(
            n for n in count(math.floor(n_shards ** (1 / hops))) if n**hops >= n_shards
        )
        return ShardRouter(fan_out, fan_out ** (hops - 1))

    @property
    def onward(self) -> ShardRouter:
        """The router for the hops after the first relay."""
        return ShardRouter(self.fan_out, self.stride // self.fan_out)

    def deal(self, shards: np.ndarray, records: Columns) -> dict[str, pa.Array]:
        """Partition records sorted by shard into packets, returned as ``PACKET_SCHEMA`` columns."""
        columns = records if self.stride == 1 else [*records, shards.astype(np.uint32)]
        return packets.deal(shards.astype(np.int64) // self.stride, columns)

    def delivered(self, packets_df: DataFrame, combine: CombineFunction) -> DataFrame:
        """Route packets that need no response to their final shards."""
        relay = pmod(spark_partition_id(), lit(self.stride)).cast("bigint")
        return self._relayed(packets_df.withColumn("relay", relay), combine)

    def _relayed(self, packets_df: DataFrame, combine: CombineFunction) -> DataFrame:
        if self.stride == 1:
            return packets_df.drop("relay")

        def forward_packets(rows: pa.Table) -> pa.Table:
            (*records, shards), _ = packets.unpack_and_concat(
                rows.sort_by("packet")["packet"]
            )
            packet_columns = self.onward.deal(*combine(shards, *records)[:2])
            relay = rows["relay"][0].as_py() // self.fan_out
            return pa.table(
                packet_columns | {"relay": np.full(len(packet_columns["shard"]), relay)}
            )

        forwarded = packets_df.groupBy("relay", "shard").applyInArrow(
            forward_packets, f"{PACKET_SCHEMA}, relay bigint"
        )
        return self.onward._relayed(forwarded, combine)

    def send(
        self,
        sender: int,
        shards: np.ndarray,
        records: Columns,
        notes: Columns,
        parent_range: int = 0,
    ) -> pa.Table:
        """Build messages for records sorted by shard, all in ``parent_range`` of the previous hop."""
        packet_columns = self.deal(shards, records)
        requests = _build_messages(
            sender, packet_columns["shard"].to_numpy(), packet_columns["packet"]
        )
        if not notes:
            return requests
        state_destination = parent_range * self.fan_out + sender % self.fan_out
        state_message = _build_messages(
            sender, state_destination, [packets.pack(notes)], is_note=True
        )
        return pa.concat_tables([requests, state_message])

    def answered(
        self,
        messages: DataFrame,
        response_fn: ResponseFunction,
        combine: CombineFunction,
    ) -> DataFrame:
        """Return the messages with each request packet replaced by the shards' responses."""
        if self.stride == 1:
            return messages.groupBy("shard").applyInArrow(
                lambda m: _respond(m, response_fn), MESSAGE_SCHEMA
            )
        requests = messages.withColumn("relay", expr(f"block DIV {self.fan_out}"))
        forwarded = requests.groupBy("relay", "shard").applyInArrow(
            lambda m: _relay_requests(m, self.onward, combine), MESSAGE_SCHEMA
        )
        responses = self.onward.answered(forwarded, response_fn, combine)
        responses = responses.selectExpr("*", f"shard DIV {self.fan_out} AS relay")
        return responses.groupBy("block", "relay").applyInArrow(
            lambda m: _relay_replies(m), MESSAGE_SCHEMA
        )
