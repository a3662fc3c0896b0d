"""Export a DataFrame as labelled ``.dta`` files, for analysis tools that require this format."""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.io.stata import StataWriterUTF8
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from tallyfit import operators as ops
from tallyfit.functions.sql_text import quoted
from tallyfit.session import materialize
from tallyfit.sources.dta import list_files
from tallyfit.sources.folder import Folder
from tallyfit.sources.task_files import create_file
from tallyfit.variables import Variable

RECORDS_PER_FILE = 200_000
# The format has no 64-bit integer type; doubles represent integers exactly up to this magnitude.
MAX_EXACT_INTEGER = 2**53
_OUTPUT_NAME_PATTERN = r"^\w+-[0-9a-f]{16}-\d{5,}\.dta$"
_MAX_LABEL_CHARS = 80
_MAX_FIXED_TEXT_BYTES = 2_045
_FIRST_MISSING_DOUBLE = 2.0**1023
# Valid range of each integer storage type; larger values are reserved for missing codes.
_INTEGER_RANGES = {
    "Int8": (-127, 100),
    "Int16": (-32_767, 32_740),
    "Int32": (-2_147_483_647, 2_147_483_620),
}


class _ValueLabelTable(NamedTuple):
    """A variable's value labels, implementing the interface the pandas Stata writer expects."""

    labname: str
    labels: Mapping[int, str]

    def generate_value_label(self, byteorder: str) -> bytes:
        codes = sorted(self.labels)
        encoded_labels = [self.labels[code].encode() + b"\0" for code in codes]
        *offsets, text_size = accumulate(map(len, encoded_labels), initial=0)
        header = [len(codes), text_size, *offsets, *codes]
        payload = struct.pack(f"{byteorder}{len(header)}i", *header) + b"".join(
            encoded_labels
        )
        return (
            struct.pack(f"{byteorder}i132s", len(payload), self.labname.encode())
            + payload
        )


class _DtaWriter(StataWriterUTF8):
    """pandas Stata writer without the legacy limit on a variable's total value label length."""

    def _prepare_non_cat_value_labels(
        self, data: pd.DataFrame
    ) -> list[_ValueLabelTable]:
        return [
            _ValueLabelTable(self._converted_names.get(name, name), labels)
            for name, labels in self._non_cat_value_labels.items()
            if labels
        ]


def _downcast_column(
    column: pa.ChunkedArray,
) -> np.ndarray | pd.api.extensions.ExtensionArray:
    """Downcast a column to the narrowest storage type that preserves its values."""
    if pa.types.is_string(column.type):
        return column.fill_null("").to_numpy()
    # Arrow's safe cast raises for integers outside the exact range of a double.
    values = column.cast(pa.float64()).to_numpy()
    if pa.types.is_integer(column.type):
        for dtype, (min_value, max_value) in _INTEGER_RANGES.items():
            if not ((values < min_value) | (values > max_value)).any():
                return pd.array(values, dtype)
    return np.where(np.abs(values) < _FIRST_MISSING_DOUBLE, values, np.nan)


def _needs_long_text(column: pa.ChunkedArray) -> bool:
    is_long = pc.greater(pc.binary_length(column), _MAX_FIXED_TEXT_BYTES)
    return bool(pc.any(pc.or_(is_long, pc.match_substring(column, "\0"))).as_py())


def serialize_dta(records: pa.Table, variables: Sequence[Variable]) -> bytes:
    """Serialize records as a ``.dta`` file in format 118, omitting empty labels."""
    string_columns = [
        field.name for field in records.schema if pa.types.is_string(field.type)
    ]
    buffer = io.BytesIO()
    _DtaWriter(
        buffer,
        pd.DataFrame(
            {name: _downcast_column(records[name]) for name in records.column_names}
        ),
        write_index=False,
        convert_strl=[
            name for name in string_columns if _needs_long_text(records[name])
        ],
        variable_labels={
            v.name: v.label[:_MAX_LABEL_CHARS] for v in variables if v.label
        },
        value_labels={
            v.name: {entry.code: entry.text for entry in v.dictionary if entry.text}
            for v in variables
            if v.name not in string_columns
        },
    ).write_file()
    return buffer.getvalue()


def _make_file_name(group_key: Sequence[object], part_index: int) -> str:
    """Build a portable file name, with a hash to avoid collisions between sanitized group keys."""
    slug = re.sub("[^A-Za-z0-9]+", "_", "_".join(map(str, group_key)))[:40].strip("_")
    digest = hashlib.sha256(repr(list(group_key)).encode()).hexdigest()[:16]
    return f"{slug or 'records'}-{digest}-{part_index:05d}.dta"


def _truncate_stale_files(df: DataFrame, manifest_df: DataFrame, location: str) -> None:
    """Overwrite earlier output files that are not in the manifest with zero-record files."""
    name_expr = "substring_index(path, '/', -1) AS name"
    existing_df = list_files(df.sparkSession, location).selectExpr(name_expr)
    stale_df = existing_df.filter(col("name").rlike(_OUTPUT_NAME_PATTERN)).subtract(
        manifest_df.selectExpr(name_expr)
    )
    empty_table = to_arrow_schema(df.schema).empty_table()
    content = serialize_dta(
        empty_table, [Variable.of(df, column) for column in df.columns]
    )

    def write_empty_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["name"].to_pylist():
                with create_file(f"{location}/{file_name}") as file:
                    file.write(content)
            yield batch

    stale_df.mapInArrow(write_empty_files, stale_df.schema).count()


def write_dta(
    df: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write numeric and string columns to ``folder`` as self-contained, labelled ``.dta`` files.

    Output is partitioned by ``by``, and large groups are split into files of about
    ``records_per_file`` records, each written atomically by one task. NULL, NaN and magnitudes of
    2**1023 or more become the missing code '.', NULL strings become empty, and variable labels are
    truncated to 80 characters. Integers beyond ``MAX_EXACT_INTEGER`` raise an error. Returns a
    manifest with each file's group key, ``path`` and ``n_records``.

    File names are derived from the group keys, so a rerun overwrites earlier output, even after an
    interrupted run. Stale files are truncated to zero records and omitted from the manifest.
    """
    supported_types = (IntegralType, FloatType, DoubleType, StringType)
    if unsupported_columns := [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, supported_types)
    ]:
        raise TypeError(
            f"only numbers and texts can be saved as .dta, not {', '.join(unsupported_columns)}"
        )
    output_folder = Folder(df.sparkSession, folder)
    variables = [Variable.of(df, c) for c in df.columns]
    output_folder.create()
    location = output_folder.location()

    def write_part_file(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        *group_key, part_index = (value.as_py() for value in key)
        path = f"{location}/{_make_file_name(group_key, part_index)}"
        with create_file(path) as file:
            file.write(serialize_dta(records.drop_columns("_part"), variables))
        file_info = {"path": [path], "n_records": [len(records)]}
        return pa.table({name: records[name][:1] for name in by} | file_info)

    # Salt the hash with the partition ID so that even duplicate rows are spread across files.
    hashed_df = df.selectExpr(
        "*", "xxhash64(*, spark_partition_id()) AS _hash", "0 AS _all"
    )
    sized_df = ops.with_group_values(hashed_df, ["_all", *by], {"_size": count("*")})
    part_expr = expr(f"pmod(_hash, ceil(_size / {records_per_file}))")
    bucketed_df = sized_df.select(*map(quoted, df.columns), part_expr.alias("_part"))
    key_schema = StructType([df.schema[name] for name in by])
    file_groups = bucketed_df.groupBy(*map(quoted, by), "_part")
    manifest_df = file_groups.applyInArrow(
        write_part_file, key_schema.add("path", "string").add("n_records", "long")
    )
    manifest_df = materialize(manifest_df, "dta-files")
    _truncate_stale_files(df, manifest_df, location)
    return manifest_df
