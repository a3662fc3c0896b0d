"""Process DataFrames of labelled ``.dta`` files, stored one per row in the ``file_bytes`` column.

Large inputs are decoded in the scan stage, without shuffling file contents. Unreadable files are
reported in a column instead of failing the job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyfit import operators as ops
from tallyfit.errors import MissingColumnError, StorageError
from tallyfit.functions import percent
from tallyfit.functions.sql_text import is_in, quoted
from tallyfit.limits import DICTIONARY_ENTRIES_LIMIT
from tallyfit.session import cached, bind_to_session, with_settings
from tallyfit.sources.dta_file import (
    MISSING_CODES,
    VARIABLE_LABEL,
    DtaFile,
    UnreadableFile,
)
from tallyfit.variables import ValueLabel, Variable

CONTENT_COLUMN = "file_bytes"
MISSING_CODE_SUFFIX = "__missing_code"
# Optional output columns of ``decode_files``, as name -> (DDL type, extractor function).
_FIELD_EXTRACTORS = {
    "dta_format": ("int", lambda file: file.dta_format),
    "n_records": ("bigint", lambda file: file.n_records),
    "variables": ("array<struct<name string, type string>>", DtaFile.variables),
    "labels": (
        "array<struct<var_name string, code string, label string>>",
        DtaFile.labels,
    ),
    "missing": (
        "array<struct<var_name string, code string, n bigint>>",
        DtaFile.missing_counts,
    ),
    "numbers": (
        "struct<names array<string>, rows array<array<double>>>",
        DtaFile.all_numbers,
    ),
}
_BYTES_AT_ONCE = 8 * 2**20
# By default, a Python worker receives 64 MB Arrow batches and holds several of them in memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by total file size, since decoded records use several times more memory."""
    sizes = pc.binary_length(batch[CONTENT_COLUMN]).fill_null(0).to_numpy()
    _, starts = np.unique(np.cumsum(sizes) // _BYTES_AT_ONCE, return_index=True)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _try_open(content: bytes | None) -> tuple[DtaFile | None, str | None]:
    try:
        return DtaFile(content), None
    except UnreadableFile as error:
        return None, str(error)


def _concat_variable(files: Sequence[DtaFile], field: pa.Field) -> pa.Array:
    """Concatenate one variable across files. Values that cannot be cast losslessly become NULL."""
    if field.name.endswith(MISSING_CODE_SUFFIX):
        name = field.name.removesuffix(MISSING_CODE_SUFFIX)
        return pa.array(
            list(chain(*(file.missing_codes(name) for file in files))), field.type
        )
    if pa.types.is_string(field.type):
        return pa.array(
            list(chain(*(file.texts(field.name) for file in files))), field.type
        )
    values = np.concatenate(
        [np.empty(0), *(file.numbers(field.name) for file in files)]
    )
    with np.errstate(invalid="ignore", over="ignore"):
        converted = values.astype(field.type.to_pandas_dtype())
    is_lossless = converted == values
    if pa.types.is_integer(field.type):
        is_lossless &= values < 2.0 ** (field.type.bit_width - 1)
    return pa.array(converted, mask=~is_lossless)


def _build_record_lists(
    files: Sequence[DtaFile | None], record_type: pa.StructType
) -> pa.ListArray:
    valid_files = [file for file in files if file]
    fields = list(record_type)
    records = pa.StructArray.from_arrays(
        [_concat_variable(valid_files, f) for f in fields], fields=fields
    )
    offsets = np.cumsum([0, *(file.n_records if file else 0 for file in files)])
    return pa.ListArray.from_arrays(offsets, records)


def _chunk_records(
    decoded_batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of up to ``length`` records, and at least one row per file."""
    field_index = decoded_batch.schema.get_field_index("records")
    for row_index, records in enumerate(decoded_batch["records"]):
        for start in range(0, len(records) or 1, length):
            chunk = records.values.slice(start, length)
            chunk_column = pa.ListArray.from_arrays([0, len(chunk)], chunk)
            yield decoded_batch.slice(row_index, 1).set_column(
                field_index, "records", chunk_column
            )


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition inputs that would leave cores idle, as decoding costs far more than reading."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not files.isStreaming and files.rdd.getNumPartitions() < parallelism * 2 / 3
    )
    return files.repartition(parallelism) if is_small else files


def decode_files(
    files: DataFrame,
    parts: Sequence[str] = (),
    records: StructType | str | None = None,
    records_per_row: int | None = None,
) -> DataFrame:
    """Replace ``file_bytes`` with the decoded contents, preserving all rows and other columns.

    ``problem`` holds the error message for an unreadable file and is NULL otherwise. ``parts``
    adds any of ``dta_format``, ``n_records``, ``variables``, ``labels``, ``missing`` and
    ``numbers``. Passing a schema as ``records`` adds the records as an array of structs. Each field
    holds the variable of the same name, or NULL if the value is missing or the variable is absent.
    A string field ending in ``MISSING_CODE_SUFFIX`` distinguishes the two cases and gives the
    missing code. Spark cannot prune columns inside a Python task, so request only what you need.

    Spark buffers many rows regardless of their size. Set ``records_per_row`` to split the records
    of larger files across multiple rows, with all other columns repeated.

    For batch inputs, the result is bound to a clone of the caller's session with a smaller Arrow
    batch size, so workers receive few files at a time. Cache or materialize the result to preserve
    that limit when using it in other sessions.
    """
    field_ddls = [
        "problem string",
        *(f"{part} {_FIELD_EXTRACTORS[part][0]}" for part in parts),
    ]
    decoded_schema = StructType.fromDDL(", ".join(field_ddls))
    if records is not None:
        record_type = (
            StructType.fromDDL(records) if isinstance(records, str) else records
        )
        decoded_schema = decoded_schema.add(
            StructField("records", ArrayType(record_type))
        )
    arrow_types = {field.name: field.type for field in to_arrow_schema(decoded_schema)}

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_split_batch_by_size, batches)):
            dta_files, errors = zip(*map(_try_open, batch[CONTENT_COLUMN].to_pylist()))
            columns = {"problem": pa.array(errors, pa.string())}
            for part in parts:
                extractor = _FIELD_EXTRACTORS[part][1]
                columns[part] = pa.array(
                    [file and extractor(file) for file in dta_files], arrow_types[part]
                )
            if "records" in arrow_types:
                columns["records"] = _build_record_lists(
                    dta_files, arrow_types["records"].value_type
                )
            passthrough_columns = {
                name: batch[name]
                for name in batch.schema.names
                if name != CONTENT_COLUMN
            }
            decoded_batch = pa.record_batch(passthrough_columns | columns)
            if records_per_row and "records" in arrow_types:
                yield from _chunk_records(decoded_batch, records_per_row)
            else:
                yield decoded_batch

    passthrough_fields = [
        field for field in files.schema if field.name != CONTENT_COLUMN
    ]
    decoded_df = _repartition_if_small(files).mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )
    return (
        decoded_df
        if files.isStreaming
        else with_settings(decoded_df, _SMALL_BATCH_SETTINGS)
    )


def explode_records(decoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode decoded files to one row per record, with ``keep`` and a 1-based ``row_no``."""
    keep_columns = [quoted(name) for name in keep]
    exploded_df = decoded_df.selectExpr(
        *keep_columns, "posexplode(records) AS (_place, _record)"
    )
    return exploded_df.selectExpr(*keep_columns, "_place + 1L AS row_no", "_record.*")


def label_dictionary(decoded_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the decoded ``labels`` into ``var_name``, ``code``, ``label`` and ``n_files``.

    ``code`` is a number, a missing code such as '.a', or 'variable' for the variable label.
    ``conflicting`` flags codes whose label differs between files.
    """
    key_columns = [*by, "var_name", "code"]
    labels_df = decoded_df.selectExpr(*map(quoted, by), "inline(labels)")
    counts_df = labels_df.groupBy(*key_columns, "label").agg(
        expr("count(*) AS n_files")
    )
    return counts_df.withColumn(
        "conflicting", count("*").over(Window.partitionBy(*key_columns)) > 1
    )


def attach_file_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach labels from a ``label_dictionary``, using the most frequent label on conflict."""
    top_labels_df = (
        dictionary.filter(is_in("var_name", df.columns))
        .filter(f"NOT {is_in('code', MISSING_CODES)}")
        .groupBy("var_name", "code")
        .agg(expr("max_by(label, (n_files, label)) AS label"))
    )
    labels_by_variable: dict[str, dict[str, str]] = defaultdict(dict)
    for row in DICTIONARY_ENTRIES_LIMIT.fetch(top_labels_df).to_pylist():
        labels_by_variable[row["var_name"]][row["code"]] = row["label"]
    variables = []
    for name, labels_by_code in labels_by_variable.items():
        variable_label = labels_by_code.pop(VARIABLE_LABEL, None)
        value_labels = sorted(
            ValueLabel(int(code), text) for code, text in labels_by_code.items()
        )
        variables.append(Variable(name, variable_label, dictionary=tuple(value_labels)))
    return ops.annotate(df, variables)


def missing_reasons(files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each missing code ('.', '.a' to '.z') per numeric variable.

    The denominator of ``pct`` is the number of records in the files that contain the variable.
    """
    decoded_df = decode_files(files.select(*by, CONTENT_COLUMN), ["missing"])
    counts_df = (
        decoded_df.selectExpr(*map(quoted, by), "inline(missing)")
        .groupBy(*by, "var_name", col("code").alias("missing_code"))
        .agg(expr("sum(n) AS n"))
    )
    total_records = F.sum("n").over(Window.partitionBy(*by, "var_name"))
    return counts_df.withColumn("pct", percent(col("n"), total_records)).dropna(
        subset="missing_code"
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load ``.dta`` files from paths, folders or glob patterns as ``path`` and ``file_bytes``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.load(paths, "binaryFile", pathGlobFilter="*.dta")
    return files.selectExpr("path", f"content AS {CONTENT_COLUMN}")


def _merge_schemas(decoded_df: DataFrame, columns: Sequence[str] | None) -> str:
    """Merge the file schemas into a DDL string, widening types from int to double to string.

    Columns are in file order unless ``columns`` is given.
    """
    widest_type = (
        "max_by(variable.type, find_in_set(variable.type, 'int,double,string'))"
    )
    variables_df = (
        decoded_df.selectExpr("posexplode(variables) AS (place, variable)")
        .groupBy("variable.name")
        .agg(expr("min(place) AS place"), expr(f"{widest_type} AS type"))
    )
    variables = DICTIONARY_ENTRIES_LIMIT.fetch(variables_df).to_pylist()
    column_types = {
        v["name"]: v["type"]
        for v in sorted(variables, key=lambda v: (v["place"], v["name"]))
    }
    if missing_columns := sorted(set(columns or ()) - set(column_types)):
        raise MissingColumnError(
            f"no file has these variables: {', '.join(missing_columns)}"
        )
    if not column_types:
        raise StorageError("there is no .dta file with variables")
    return ", ".join(
        f"{quoted(name)} {column_types[name]}" for name in columns or column_types
    )


def read_dta(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read labelled ``.dta`` files into one DataFrame of raw codes, with their labels attached.

    Raises ``StorageError`` if any file is unreadable. The format is not splittable, so parallelism
    is per file; convert to Parquet once if the data is read often.
    """
    files = list_files(spark, paths)
    with cached(decode_files(files, ["variables", "labels"])) as metadata_df:
        if (
            error_row := metadata_df.filter("problem IS NOT NULL")
            .select("path", "problem")
            .first()
        ):
            raise StorageError(f"cannot read {error_row.path}: {error_row.problem}")
        decoded_df = decode_files(
            files.select(CONTENT_COLUMN), records=_merge_schemas(metadata_df, columns)
        )
        records_df = bind_to_session(decoded_df, spark).selectExpr("inline(records)")
        return attach_file_labels(records_df, label_dictionary(metadata_df))
