"""Tests for reading labelled .dta files. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import io
import struct
from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pandas.io.stata import StataMissingValue, StataReader

from tallyfit import sources
from tallyfit.errors import MissingColumnError, StorageError
from tallyfit.plans import deliveries
from tallyfit.sources import dta
from tallyfit.study.schemas import RECORD_TYPES
from tallyfit.variables import ValueLabel, Variable
from tests import brute_force
from tests.helpers import NAN, assert_rows_equal, create_df
from tests.made_up import to_dta_bytes

DTA_VERSIONS = (114, 117, 118, 119)
TABLE = pd.DataFrame(
    {"code": np.int8([1, 2]), "share": np.float32([0.1, NAN]), "text": ["ö ", ""]}
)
LABELS = {
    "variable_labels": {"code": "Größe"},
    "value_labels": {"code": {1: "dafür", 2: ""}},
}


def test_values_not_representable_in_column_type_become_null(spark, monkeypatch):
    monkeypatch.setattr(dta, "_BYTES_AT_ONCE", 1)
    content = to_dta_bytes(
        pd.DataFrame({"x": [7.0, 7.5, 2.0**31], "y": [2.0**31, 2.0**63, -1.0]})
    )
    files_df = create_df(
        spark, "id int, file_bytes binary", [(1, content), (2, None), (3, content)]
    )
    decoded_df = sources.decode_files(files_df.coalesce(1), records="x int, y bigint")
    records = [(1, 7, 2**31), (2, None, None), (3, None, -1)]
    expected = [(file_id, *record) for file_id in (1, 3) for record in records]
    assert_rows_equal(sources.explode_records(decoded_df, ["id"]), expected)


def test_decode_files_chunks_large_files_and_keeps_empty_ones(spark):
    contents = [
        to_dta_bytes(pd.DataFrame({"x": np.arange(n, dtype="i")})) for n in (5, 0, 4)
    ]
    files_df = create_df(
        spark, "id int, file_bytes binary", enumerate([*contents, None])
    ).coalesce(1)
    decoded_df = sources.decode_files(
        files_df, ["n_records"], "x int", records_per_row=2
    )
    chunks = [
        (0, 5, [0, 1]),
        (0, 5, [2, 3]),
        (0, 5, [4]),
        (1, 0, []),
        (2, 4, [0, 1]),
        (2, 4, [2, 3]),
    ]
    expected = [*((*chunk, None) for chunk in chunks), (3, None, [], "no content")]
    assert_rows_equal(
        decoded_df.select("id", "n_records", "records.x", "problem"), expected
    )


def test_read_dta_uses_callers_spark_session(spark, tmp_path):
    (tmp_path / "a.dta").write_bytes(to_dta_bytes(TABLE))
    assert sources.read_dta(spark, str(tmp_path)).sparkSession is spark


def test_read_dta_merges_schemas_and_labels_across_files(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.dta").write_bytes(to_dta_bytes(TABLE[["code"]], **LABELS))
    other_pdf = pd.DataFrame({"code": [1.5], "text": ["x"]})
    (tmp_path / "c.dta").write_bytes(
        to_dta_bytes(other_pdf, 114, variable_labels={"code": "Size"})
    )
    df = sources.read_dta(spark, str(tmp_path))
    assert df.dtypes == [("code", "double"), ("text", "string")]
    assert_rows_equal(df, [(1.0, None), (2.0, None)] * 2 + [(1.5, "x")])
    majority_variable = Variable("code", "Größe", dictionary=(ValueLabel(1, "dafür"),))
    assert Variable.of(df, "code") == majority_variable
    with pytest.raises(MissingColumnError):
        sources.read_dta(spark, str(tmp_path), ["absent"])
    (tmp_path / "d.dta").write_bytes(b"not a data file")
    with pytest.raises(StorageError, match="d.dta"):
        sources.read_dta(spark, str(tmp_path))


def test_read_dta_preserves_thousands_of_value_labels(spark, tmp_path):
    labels = {"code": {code: f"{code:x}" for code in range(6_000)}}
    (tmp_path / "a.dta").write_bytes(to_dta_bytes(TABLE, value_labels=labels))
    dictionary = Variable.of(sources.read_dta(spark, str(tmp_path)), "code").dictionary
    assert {entry.code: entry.text for entry in dictionary} == labels["code"]


# Index of each section the reader needs in the file's <map> offset table.
SECTION_MAP_INDEXES = {
    "variable_types": 2,
    "varnames": 3,
    "value_label_names": 6,
    "data": 9,
    "strls": 10,
    "value_labels": 11,
}


def patch_section_offset(content, section, transform):
    """Return a copy of a little-endian file with `transform` applied to one section's map offset."""
    position = content.index(b"<map>") + 5 + 8 * SECTION_MAP_INDEXES[section]
    (offset,) = struct.unpack_from("<q", content, position)
    return (
        content[:position]
        + struct.pack("<q", transform(offset))
        + content[position + 8 :]
    )


OFFSET_CORRUPTIONS = {
    "far below zero": lambda offset: -(2**40),
    "just below zero": lambda offset: -4096,
    "zero": lambda offset: 0,
    "top byte set": lambda offset: offset - 2**56,
    "off by one": lambda offset: offset - 1,
    "past the end": lambda offset: 2**40,
}


def read_with_pandas(content):
    """Parse a file with pandas' public reader. Return None if parsing fails or the file is truncated."""
    try:
        options = {"convert_categoricals": False, "convert_missing": True}
        with StataReader(io.BytesIO(content), **options) as reader:
            pdf = reader.read()
            value_labels = reader.value_labels()
            variable_labels = reader.variable_labels()
    except (ValueError, struct.error):
        return None
    if not content.endswith(b"</stata_dta>" if content.startswith(b"<") else b"\0"):
        return None
    values = pdf.map(lambda v: None if isinstance(v, StataMissingValue) else v)
    records = values.reindex(columns=list(RECORD_TYPES))
    for name, dtype in RECORD_TYPES.items():
        if dtype != "string":
            numbers = records[name].astype(float)
            limit = 2 ** (31 if dtype == "int" else 63)
            is_representable = (dtype == "double") | (
                (numbers % 1 == 0) & (numbers.abs() < limit)
            )
            records[name] = numbers.where(is_representable)
    records["row_no"] = range(1, len(records) + 1)
    return SimpleNamespace(
        table=pdf, records=records, labels=value_labels, titles=variable_labels
    )


def flatten_records(files):
    return [
        vars(file) | row
        for file in files
        for row in file.read.records.to_dict("records")
    ]
