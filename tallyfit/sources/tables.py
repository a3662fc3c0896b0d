"""Read input tables and write result tables so that a rerun overwrites only its own output."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfit.functions.sql_text import Value, is_in, quoted
from tallyfit.operators import stack_tables
from tallyfit.session import run_concurrently, fetch

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# NULL is written as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is set to something else, so use a Unicode noncharacter as the sentinel.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"},
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a data folder, either a Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a data folder, using its stored schema."""
    return spark.read.parquet(table_path(folder, table_name))


def partition_path(folder: str, **partition_spec: object) -> str:
    """Return a partition path such as ``cntry=AT``, escaping values to prevent path traversal."""
    segments = [
        f"{name}={quote(str(value), safe='')}" for name, value in partition_spec.items()
    ]
    return "/".join([folder.rstrip("/"), *segments])


def write_results(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    replacing: Collection[Value] = (),
) -> None:
    """Write ``df`` as Parquet, which preserves labels, or as UTF-8 CSV with headers.

    Without ``partition_by``, the whole table at ``path`` is overwritten. With it, dynamic partition
    overwrite replaces only the partitions present in ``df``, once the job succeeds. ``replacing``
    lists values of the first partition column to overwrite even if ``df`` has no rows for them.
    """
    df.write.options(
        partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[file_format]
    ).save(path, file_format, "overwrite", list(partition_by) or None)
    if replacing:
        partition_column, *subpartition_columns = partition_by
        partitions_df = (
            df.select(quoted(partition_column))
            .filter(is_in(quoted(partition_column), replacing))
            .distinct()
        )
        empty_writer = (
            df.drop(partition_column)
            .limit(0)
            .write.option("partitionOverwriteMode", "static")
        )
        written_values = fetch(partitions_df, len(replacing), "partitions")[
            0
        ].to_pylist()
        for value in set(replacing) - set(written_values):
            empty_writer.options(**_WRITE_OPTIONS[file_format]).save(
                partition_path(path, **{partition_column: value}),
                file_format,
                "overwrite",
                subpartition_columns or None,
            )


def write_partitions(
    tables: Mapping[Value, DataFrame], path: str, partition_column: str
) -> DataFrame:
    """Write each table, even if empty, as a Parquet partition with its own labels.

    Returns the written partitions, keyed by ``partition_column``, with only the labels on which
    they agree. Use ``read_partition`` to read a single partition with all its labels.
    """
    union_df = stack_tables(tables, partition_column)

    def write_partition(value: Value) -> None:
        write_results(tables[value], partition_path(path, **{partition_column: value}))

    run_concurrently(union_df.sparkSession, write_partition, tables)
    saved_df = read_results(union_df.sparkSession, path, union_df.schema)
    return saved_df.filter(is_in(quoted(partition_column), tables))


def read_partition(
    spark: SparkSession, path: str, **partition_spec: Value
) -> DataFrame:
    """Read one partition of a Parquet table, such as ``survey_round=9``, with its labels."""
    return spark.read.parquet(partition_path(path, **partition_spec))


def read_results(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_results``, with the columns in ``schema`` order."""
    saved_df = spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])
    return saved_df.select(*schema.names)
