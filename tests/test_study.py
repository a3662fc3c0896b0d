"""Tests for the study jobs' saved outputs and rerun behavior."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tallyfit.study.analysis import STUDY_ROUND_3_KEPT_CODES
from tallyfit.study.schemas import interview_schema
from tests import brute_force, made_up
from tests.helpers import assert_rows_equal, column, collect_rows

COMMON_REPORTS = {
    *(
        "raw_countries",
        "raw_frequencies",
        "raw_answer_by_education",
        "raw_means_by_residence",
    ),
    *("recode_audit", "factor_frequencies", "answer_by_controls", "sample_sizes"),
    *("answer_by_treatment", "weighted_shares", "distribution_chart", "effect_chart"),
    *("linear_models", "binary_models", "models_by_sex", "tests_by_sex", "findings"),
}


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


def test_kept_codes_study_drops_perfect_predictors_from_logit_only(spark, tmp_path):
    records = made_up.generate_interviews(370, 1) + made_up.generate_interviews(
        30, 2, chldhm=8
    )
    records += made_up.generate_interviews(3, 3, edulvla=55, aftjbyc=1)
    made_up.write_parquet(records, interview_schema(3), tmp_path / "in.parquet")
    STUDY_ROUND_3_KEPT_CODES.run(spark, f"{tmp_path}/in.parquet", "AT", str(tmp_path))
    folder = tmp_path / "study=round3_kept_codes" / "country=AT"
    assert {path.name for path in folder.iterdir()} > COMMON_REPORTS | {"raw_codebook"}
    rows_by_item = {
        row.item: row for row in spark.read.parquet(f"{folder}/binary_models").collect()
    }
    assert (rows_by_item["n"].logit_estimate, rows_by_item["n"].lpm_estimate) == (
        400,
        403,
    )
    assert (
        rows_by_item["bildung=55"].logit_estimate is None
        and rows_by_item["bildung=55"].lpm_estimate > 0
    )
    assert 0 < rows_by_item["mcfadden"].logit_estimate < 1
    hypothesis_tests_df = spark.read.parquet(f"{folder}/tests_by_sex").select(
        "hypothesis", "df1"
    )
    assert ("child", 1) in collect_rows(hypothesis_tests_df)


def test_study_results_match_for_dta_and_parquet_input(spark, tmp_path):
    records = made_up.generate_interviews(300, 3)
    made_up.write_parquet(records, interview_schema(3), tmp_path / "in.parquet")
    float_records = [
        {k: float(v) if isinstance(v, int) else v for k, v in r.items()}
        for r in records
    ]
    (tmp_path / "in.dta").write_bytes(made_up.build_delivery_file(float_records))
    dta_result_df, parquet_result_df = (
        STUDY_ROUND_3_KEPT_CODES.run(
            spark, f"{tmp_path}/in.{file_format}", "AT", f"{tmp_path}/{file_format}"
        )
        for file_format in ("dta", "parquet")
    )
    assert_rows_equal(dta_result_df, collect_rows(parquet_result_df))
    folder = STUDY_ROUND_3_KEPT_CODES.folder(f"{tmp_path}/dta", "AT")
    assert "Weiblich" in column(
        spark.read.parquet(f"{folder}/raw_codebook"), "value_label"
    )
    answer_states_df = spark.read.parquet(f"{folder}/missing_answers").select(
        "cntry", "state", "n"
    )
    assert_rows_equal(answer_states_df, [("AT", "usable", 300)] * 7)
