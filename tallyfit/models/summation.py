"""Sum arrays computed from the Arrow batches of a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.session import fetch

Sums = Sequence[np.ndarray]
Batches = Iterable[pa.RecordBatch]


class PackedTable(NamedTuple):
    """A table with each Arrow batch serialized and compressed into one binary value.

    Converting Spark rows to Arrow dominates the runtime of a pass. Caching the table in this form
    lets an iterative algorithm do the conversion only once.
    """

    blocks: DataFrame
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> PackedTable:
        return cls(df.mapInArrow(_pack_batches, "block binary"), df.schema)


def _pack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def sum_batches(
    rows: DataFrame | PackedTable | pa.Table,
    compute_sums: Callable[[pa.RecordBatch], Sums],
    batch_size: int,
) -> list[np.ndarray]:
    """Sum the arrays returned by ``compute_sums`` over batches of at most ``batch_size`` rows.

    For distributed input, each task emits one partial sum and Spark adds them element-wise, so
    the size of the collected result does not depend on the number of tasks.
    """
    if isinstance(rows, pa.Table):
        batches = rows.to_batches(batch_size) or [
            pa.RecordBatch.from_pylist([], rows.schema)
        ]
        return reduce(
            lambda acc, x: list(map(np.add, acc, x)),
            map(compute_sums, batches),
            repeat(0),
        )
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(rows.schema))
    shapes = [np.shape(array) for array in compute_sums(empty_batch)]
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    df, unpack = (
        (rows.blocks, _unpack_batches)
        if isinstance(rows, PackedTable)
        else (rows, iter)
    )

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_offsets[-1])
        for batch in unpack(batches):
            for start in range(0, batch.num_rows, batch_size):
                total += np.concatenate(
                    compute_sums(batch.slice(start, batch_size)), axis=None
                )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "entry long, amount double")
    totals = fetch(
        partial_sums_df.groupBy("entry").sum("amount"), int(end_offsets[-1]), "sums"
    )
    flat = np.zeros(end_offsets[-1])
    flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return [
        array.reshape(shape)
        for array, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
    ]
