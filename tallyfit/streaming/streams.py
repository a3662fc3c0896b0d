"""Structured Streaming sources and sinks for Parquet files.

Each query stores its checkpoint in its output directory, so restarting it with the same directory
resumes it. By default it processes all available files and stops. Pass a trigger interval as
``every`` (such as "5 minutes") to keep polling for new files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyfit.session import with_settings
from tallyfit.streaming.table import StoredTable

INCREMENT_BYTES_PER_CORE = 2**30
MAX_STATE_PARTITIONS = 64


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema.

    A backlog is split into micro-batches, so an interruption loses little work. The micro-batch
    size scales with the cluster's core count unless ``max_files_per_trigger`` is set.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * INCREMENT_BYTES_PER_CORE
        )
    # Spark can only stream a single file if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def table_folder(output_path: str) -> str:
    """Return the table path within a stream's output directory."""
    return f"{output_path}/table"


def _with_checkpoint_and_trigger(
    writer: DataStreamWriter, output_path: str, every: str | None
) -> DataStreamWriter:
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", f"{output_path}/progress").trigger(
        **trigger_options
    )


def append_rows(
    rows: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink log ensures exactly-once writes."""
    return _with_checkpoint_and_trigger(rows.writeStream, output_path, every).start(
        table_folder(output_path), "parquet"
    )


def for_each_increment(
    rows: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last one."""
    return _with_checkpoint_and_trigger(
        rows.writeStream.foreachBatch(process_batch), output_path, every
    ).start()


def publish_view(
    aggregated_df: DataFrame,
    output_path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Materialize a view of a low-cardinality streaming aggregation after each micro-batch.

    No watermark is set, so late data is never dropped.
    """
    table = StoredTable(aggregated_df.sparkSession, table_folder(output_path))
    writer = _limit_state_partitions(aggregated_df).writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.replace(transform(batch_df), batch_id)
    )
    return _with_checkpoint_and_trigger(writer, output_path, every).start()


def _limit_state_partitions(aggregated_df: DataFrame) -> DataFrame:
    """Cap the number of state partitions, since each one writes a file per micro-batch.

    A query reads the partition count from its session config, so it gets a dedicated session.
    """
    spark = aggregated_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = int(spark.conf.get(conf_key))
    num_cores = spark.sparkContext.defaultParallelism
    return with_settings(
        aggregated_df,
        {conf_key: min(shuffle_partitions, num_cores, MAX_STATE_PARTITIONS)},
    )


def stored_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current table of a stream that publishes or upserts into ``output_path``."""
    return StoredTable(spark, table_folder(output_path)).read()
