"""Queries over the delivered ``.dta`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfit import sources, streaming
from tallyfit.plans import inputs
from tallyfit.session import new_work_folder
from tallyfit.study import fieldwork
from tallyfit.study.coding import CODING_SCHEMES
from tallyfit.study.schemas import RECORD_TYPES, record_schema


def ingest_dta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable files into one labelled Parquet table and read it back."""
    files_df = inputs.load_deliveries(spark, data_dir)
    output_dir = new_work_folder(spark, "ingested")
    records_df = sources.ingest_files(files_df, output_dir, record_schema())
    return records_df.select("file_id", "row_no", "survey_round", *RECORD_TYPES)


def ingest_dta_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all variable and value labels, flagging those that conflict between files."""
    files_df = inputs.load_deliveries(spark, data_dir).select(
        "survey_round", "file_bytes"
    )
    return sources.label_dictionary(
        sources.decode_files(files_df, ["labels"]), ["survey_round"]
    )


def validate_dta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file is readable, has the required variables and is a duplicate."""
    required_by_round = {
        survey_round: coding.required for survey_round, coding in CODING_SCHEMES.items()
    }
    return sources.validate_files(
        inputs.load_deliveries(spark, data_dir), required_by_round
    ).drop("problem")


def missing_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing answers by reason, which is only available in the raw files."""
    return sources.missing_reasons(
        inputs.load_deliveries(spark, data_dir), ["survey_round"]
    )


def merge_dta_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files, upsert the latest edition of each batch and return the current records."""
    input_path = sources.table_path(data_dir, "survey_files")
    output_dir = new_work_folder(spark, "editions")
    files_stream = streaming.read_stream(spark, input_path, sources.DELIVERY_SCHEMA)
    fieldwork.upsert_latest_editions(files_stream, output_dir).awaitTermination()
    return fieldwork.read_current_records(spark, output_dir).select(
        *("batch_id", "row_no", "file_id", "survey_round", "edition"),
        *("idno", "cntry", "aftjbyc", "pspwght"),
    )


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and removed respondents and revised answers for each new edition of a file."""
    files_df = inputs.load_deliveries(spark, data_dir)
    output_dir = new_work_folder(spark, "edition-changes")
    return sources.compare_editions(files_df, output_dir)
