"""Tests for comparing editions and publishing files. Respondents and corrupt files are synthetic."""

from __future__ import annotations

import io
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pandas.io.stata import StataMissingValue, StataReader

from tallyfit import sources
from tallyfit import operators as ops
from tallyfit.errors import StorageError
from tallyfit.plans import deliveries
from tallyfit.study import publication
from tallyfit.variables import ValueLabel, Variable
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    column,
    create_df,
    get_physical_plan,
)

MORE_DATA = ["empty"]


def group_answers_by_respondent(pdf):
    def parse_cell(value):
        is_missing = isinstance(value, StataMissingValue)
        return (value.string, None) if is_missing else ("number", float(value))

    answers = {}
    for record in pdf.to_dict("records"):
        cells = {
            name: parse_cell(v) for name, v in record.items() if not isinstance(v, str)
        }
        country = record.get("cntry")
        respondent_id = cells.get("idno", (None, None))[1]
        if (
            isinstance(country, str)
            and respondent_id is not None
            and respondent_id.is_integer()
        ):
            answers[country, int(respondent_id)] = cells
    return answers


def load_dta(path):
    with open(path.removeprefix("file:"), "rb") as file:
        reader = StataReader(io.BytesIO(file.read()), convert_categoricals=False)
    return reader.read(), reader.variable_labels(), reader.value_labels()


def test_write_dta_round_trips_values_and_labels(spark, tmp_path):
    rows = [
        (2**53, -(2**31), 100, 0.1, " ö😀 "),
        (-(2**53), 2**31 - 1, 101, -(2.0**1023), "é" * 1_500),
        (None, None, None, INF, None),
    ]
    labels = tuple(ValueLabel(code, f" größe {code} " * 4) for code in range(-5, 1_000))
    variable = Variable("small", "字" * 90, dictionary=(*labels, ValueLabel(5_000, "")))
    df = create_df(spark, "id bigint, wide int, small int, x double, text string", rows)
    (path,) = column(
        sources.write_dta(ops.annotate(df, [variable]), f"{tmp_path}/out"), "path"
    )
    expected = [rows[0], (*rows[1][:3], None, rows[1][4]), (None, None, None, None, "")]
    assert_rows_equal(sources.read_dta(spark, path), expected, tolerance=0)
    _, variable_labels, value_labels = load_dta(path)
    assert variable_labels["small"] == "字" * 80 and value_labels == {
        "small": {e.code: e.text for e in labels}
    }


def publish_rounds(spark, rows_by_round, folder, per_file=50):
    respondents = {
        survey_round: create_df(
            spark, "idno bigint, cntry string, gndr int, pspwght double", rows
        )
        for survey_round, rows in rows_by_round.items()
    }
    key_schema = "var_name string, survey_round int"
    variable_labels_df = create_df(
        spark, f"{key_schema}, var_label string", [("gndr", 9, "Sex")]
    )
    label_schema = (
        "value_code int, value_label string, sort_order int, is_missing boolean"
    )
    value_labels_df = create_df(
        spark, f"{key_schema}, {label_schema}", [("gndr", 9, 1, "man", 0, False)]
    )
    return publication.publish_country_files(
        respondents, variable_labels_df, value_labels_df, str(folder), per_file
    )


def test_publish_partitions_by_country_and_rerun_overwrites_its_round(
    spark, tmp_path, monkeypatch
):
    countries = ["AT"] * 200 + ["at", "AT ", "../x", None, ""]
    rows = [
        (respondent_id, country, 1, 1.0)
        for respondent_id, country in enumerate(countries)
    ]
    publish_rounds(spark, {3: [*rows, (2**53 + 1, "AT", 1, 1.0)], 9: rows}, tmp_path)
    codebook_df = publish_rounds(spark, {9: [(1, "XA", 1, -2.0)]}, tmp_path)
    assert_rows_equal(codebook_df, [(9, "XA", "gndr", 1, "Sex", "man", 1, 0.0)])

    list_files = sources.list_files
    monkeypatch.setattr(sources, "list_files", lambda *args: list_files(*args).limit(1))
    with pytest.raises(StorageError, match="of 203 records"):
        publish_rounds(spark, {3: rows}, tmp_path)
    assert_rows_equal(
        sources.read_dta(spark, f"{tmp_path}/dta/round9"), [(1, "XA", 1, -2.0)]
    )

    record_counts = Counter()
    for file in spark.read.parquet(f"{tmp_path}/files").collect():
        assert load_dta(file.path)[0]["cntry"].tolist() == [file.cntry] * file.n_records
        assert file.n_records < 80
        record_counts[file.survey_round, file.cntry] += file.n_records
    assert record_counts == {
        (3, "AT"): 200,
        (3, "at"): 1,
        (3, "AT "): 1,
        (3, "../x"): 1,
        (9, "XA"): 1,
    }
    rejected_counts_df = (
        spark.read.parquet(f"{tmp_path}/set_apart")
        .groupBy("survey_round", "reason")
        .count()
    )
    assert_rows_equal(
        rejected_counts_df, [(3, "no country", 2), (3, "number too large", 1)]
    )


def test_publish_keeps_duplicates_and_handles_fully_rejected_round(spark, tmp_path):
    invalid_rows = [(1, None, 1, 1.0), (1, None, 1, 1.0), (-(2**53) - 1, "AT", 1, 1.0)]
    codebook_df = publish_rounds(
        spark, {3: invalid_rows, 9: [(None, "AT", 1, 1.0)] * 3}, tmp_path
    )
    assert_rows_equal(codebook_df, [(9, "AT", "gndr", 1, "Sex", "man", 3, 3.0)])
    rejected_df = spark.read.parquet(f"{tmp_path}/set_apart").drop("reason")
    assert_rows_equal(rejected_df, [(*row, 3) for row in invalid_rows])


def test_publish_decodes_files_once_for_counts_and_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sources, "decode_files", Mock(wraps=sources.decode_files))
    rows = [
        (1, "AT", 0, 2.0),
        (1, "AT", 1, NAN),
        (2, "AT", 1, 0.5),
        (None, "XA", None, None),
    ]
    expected = [
        (9, "AT", "gndr", 0, "Sex", None, 1, 2.0),
        (9, "AT", "gndr", 1, "Sex", "man", 2, 0.5),
        (9, "XA", "gndr", None, "Sex", None, 1, 0.0),
    ]
    assert_rows_equal(publish_rounds(spark, {9: rows}, tmp_path), expected, tolerance=0)
    assert sources.decode_files.call_count == 1


def test_multi_file_codebook_scans_aggregated_counts_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sources, "write_results", Mock(wraps=sources.write_results))
    # The codes need different storage types, so the country's files have different schemas.
    codes = [1] * 20 + [None, 1_000, 2**31 - 1]
    codebook_df = publish_rounds(
        spark, {9: [(None, "AT", code, 1.0) for code in codes]}, tmp_path, 3
    )
    counts = [
        (1, "Sex", "man", 20, 20.0),
        *((code, "Sex", None, 1, 1.0) for code in codes[20:]),
    ]
    assert_rows_equal(
        codebook_df, [(9, "AT", "gndr", *count) for count in counts], tolerance=0
    )
    assert spark.read.parquet(f"{tmp_path}/files").count() > 1
    dfs_by_path = {
        call.args[1]: call.args[0] for call in sources.write_results.call_args_list
    }
    plan = get_physical_plan(dfs_by_path[f"{tmp_path}/codebook/survey_round=9"])
    assert plan.count("FileScan") == 1 and "Aggregate" not in plan


def test_large_published_file_is_read_back_in_chunks(spark, tmp_path, monkeypatch):
    decode_files = sources.decode_files
    chunk_sizes = []

    def decode_files_spy(*args, **kwargs):
        decoded_df = decode_files(*args, **kwargs)
        chunk_sizes.extend(column(decoded_df.selectExpr("size(records) AS n"), "n"))
        return decoded_df

    monkeypatch.setattr(sources, "decode_files", decode_files_spy)
    rows = [
        (respondent_id, "AT", 1 + respondent_id % 2, 0.5)
        for respondent_id in range(20_001)
    ]
    codebook_df = publish_rounds(spark, {9: rows}, tmp_path, per_file=len(rows))
    counts = [(1, "Sex", "man", 10_001, 5_000.5), (2, "Sex", None, 10_000, 5_000.0)]
    assert_rows_equal(
        codebook_df, [(9, "AT", "gndr", *count) for count in counts], tolerance=0
    )
    assert column(spark.read.parquet(f"{tmp_path}/files"), "n_records") == [len(rows)]
    assert max(chunk_sizes) <= 2_000
