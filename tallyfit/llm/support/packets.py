"""Pack small records into compressed packets, so that Spark shuffles one row per destination.

A corpus produces one record per word or window. As individual rows, these would take several times
the size of the text; in a columnar packet they take a few bytes each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tallyfit.llm.support.arrays import Ragged, lengths_to_offsets, run_offsets

Columns = Sequence[np.ndarray | Ragged]
# Per-array header: whether the array holds the lengths of a ragged column, its element count, and
# its dtype code (or up to four codes for a structured array).
_HEADER_FORMAT = "<?I4s"


def fields(records: np.ndarray) -> list[np.ndarray]:
    """Return the fields of a structured array, or a list of just the array if it has no fields."""
    return [records[name] for name in records.dtype.names or ()] or [records]


def _flatten_columns(columns: Columns) -> Iterator[tuple[bool, np.ndarray]]:
    for column in columns:
        if isinstance(column, np.ndarray):
            yield False, column
        else:
            yield True, column.lengths.astype(np.uint32)
            yield False, column.values


def pack(columns: Columns, compressor: zstandard.ZstdCompressor | None = None) -> bytes:
    """Serialize and compress columns. Values are byte-shuffled, which compresses much better."""
    arrays = list(_flatten_columns(columns))
    total_bytes = sum(
        struct.calcsize(_HEADER_FORMAT) + array.nbytes for _, array in arrays
    )
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(total_bytes)
    chunks = []
    for is_lengths, array in arrays:
        type_codes = "".join(field.dtype.char for field in fields(array))
        chunks.append(
            stream.compress(
                struct.pack(_HEADER_FORMAT, is_lengths, len(array), type_codes.encode())
            )
        )
        for byte_plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks.append(stream.compress(byte_plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpack(packet: bytes) -> list[np.ndarray | Ragged]:
    """Deserialize a packet created by ``pack`` into its columns."""
    payload = zstandard.decompress(packet)
    pos = 0
    columns = []
    offsets = None
    while pos < len(payload):
        is_lengths, size, type_codes = struct.unpack_from(_HEADER_FORMAT, payload, pos)
        type_codes = type_codes.rstrip(b"\0").decode()
        dtype = np.dtype(
            type_codes if len(type_codes) == 1 else [("", code) for code in type_codes]
        )
        pos += struct.calcsize(_HEADER_FORMAT)
        byte_planes = np.frombuffer(payload, np.uint8, size * dtype.itemsize, pos)
        pos += len(byte_planes)
        array = byte_planes.reshape(dtype.itemsize, size).T.ravel().view(dtype)
        if is_lengths:
            offsets = lengths_to_offsets(array)
        else:
            columns.append(array if offsets is None else Ragged(array, offsets))
            offsets = None
    return columns


def pack_runs(columns: Columns, offsets: np.ndarray) -> pa.Array:
    """Pack each run of records into its own packet."""
    compressor = zstandard.ZstdCompressor(level=1)
    runs = (
        [column[start:end] for column in columns]
        for start, end in pairwise(offsets.tolist())
    )
    return pa.array([pack(run, compressor) for run in runs], pa.binary())


def deal(shards: np.ndarray, columns: Columns) -> dict[str, pa.Array]:
    """Pack records sorted by shard into ``shard`` and ``packet`` columns, one row per shard."""
    offsets = run_offsets(shards)
    return {
        "shard": pa.array(shards[offsets[:-1]]),
        "packet": pack_runs(columns, offsets),
    }


def unpack_and_concat(
    packets: pa.Array | pa.ChunkedArray,
) -> tuple[list[np.ndarray | Ragged], np.ndarray]:
    """Unpack one or more packets, returning the concatenated columns and each packet's offset."""
    unpacked = [unpack(packet.as_py()) for packet in packets]
    columns = [
        (
            np.concatenate(parts)
            if isinstance(parts[0], np.ndarray)
            else Ragged.concatenate(parts)
        )
        for parts in zip(*unpacked)
    ]
    return columns, lengths_to_offsets([len(packet[0]) for packet in unpacked])


def split_packets_and_state(
    messages: pa.Table, order: str
) -> tuple[pa.Table, pa.Table]:
    """Split messages into record packets, sorted by ``order``, and pass-through state."""
    is_state = messages["is_note"].to_numpy()
    return messages.filter(~is_state).sort_by(order), messages.filter(is_state)
