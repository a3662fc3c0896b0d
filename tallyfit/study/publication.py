"""Publish the interviews as labelled ``.dta`` files per country, with a codebook built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, nullifzero
from pyspark.sql.types import IntegerType, StructType

from tallyfit import operators as ops
from tallyfit import sources
from tallyfit.errors import StorageError
from tallyfit.functions.sql_text import literal, usable_weight
from tallyfit.operators.reshape import (
    POSITION_COLUMN,
    select_by_position,
    unpivot_expressions,
)
from tallyfit.session import RowCounter, checkpointed, run_concurrently, materialize
from tallyfit.sources.dta_file import MISSING_CODES, VARIABLE_LABEL
from tallyfit.sources.dta_writer import MAX_EXACT_INTEGER, RECORDS_PER_FILE
from tallyfit.study.coding import ROUND_COL
from tallyfit.study.schemas import ITEMS, RECORD_TYPES

_REJECTION_REASON_SQL = f"""CASE
    WHEN cntry IS NULL OR cntry = '' THEN 'no country'
    WHEN idno NOT BETWEEN -{MAX_EXACT_INTEGER} AND {MAX_EXACT_INTEGER} THEN 'number too large' END"""
_RECORDS_PER_ROW = 2_000


def _tally_saved_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode the files once and aggregate their records by country, variable and code.

    Every record is also counted under a NULL ``var_name``. Only those rows carry ``labels``, taken
    from the first record of each batch, to avoid comparing the labels again for every answer.
    """
    coded_cols = [field.name for field in schema if field.dataType == IntegerType()]
    read_schema = StructType(
        [schema[name] for name in ("cntry", "pspwght", *coded_cols)]
    )
    decoded_df = sources.decode_files(
        files_df, ["labels"], read_schema, _RECORDS_PER_ROW
    )
    records_df = sources.explode_records(decoded_df, ["labels"])
    id_exprs = [
        "cntry",
        f"{usable_weight('pspwght')} AS w",
        "IF(row_no = 1, labels, NULL) AS labels",
    ]
    agg_df = (
        unpivot_expressions(records_df, ["0", *coded_cols], "value_code", id_exprs)
        .groupBy(
            "cntry",
            POSITION_COLUMN,
            "value_code",
            expr(f"IF({POSITION_COLUMN} = 0, labels, NULL) AS labels"),
        )
        .agg(expr("count(*) AS n"), expr("coalesce(sum(w), 0D) AS weight_sum"))
        .withColumn(
            "var_name",
            expr(select_by_position(["string(NULL)", *map(literal, coded_cols)])),
        )
    )
    return materialize(agg_df.drop(POSITION_COLUMN), "saved-tally")


def _get_saved_labels(agg_df: DataFrame) -> DataFrame:
    """Return each country's ``labels`` sets. ``n_records`` sums to the country's record count."""
    return agg_df.filter("var_name IS NULL").selectExpr(
        "cntry", "labels", "n AS n_records"
    )


def _get_saved_counts(agg_df: DataFrame) -> DataFrame:
    """Return counts and weight sums by country, variable and code."""
    counts_df = agg_df.filter("var_name IS NOT NULL")
    return counts_df.select("cntry", "var_name", "value_code", "n", "weight_sum")


def _build_codebook(counts_df: DataFrame, label_sets_df: DataFrame) -> DataFrame:
    """Join each country's counts to the variable and value labels from its files.

    All files in a round carry the same labels, so the aggregation leaves one label set per country.
    """
    labels_df = label_sets_df.selectExpr("cntry", "inline(labels)")
    var_labels_df = labels_df.filter(col("code") == VARIABLE_LABEL).drop("code")
    # Value label tables encode the missing-value codes as the highest integers.
    missing_index = nullifzero(array_position(lit(list(MISSING_CODES)), col("code")))
    value_code = coalesce(
        col("code").try_cast("int"), missing_index + (2**31 - 1 - len(MISSING_CODES))
    )
    value_labels_df = labels_df.withColumn("value_code", value_code).drop("code")
    return (
        counts_df.join(
            var_labels_df.withColumnRenamed("label", "var_label"),
            ["cntry", "var_name"],
            "left",
        )
        .join(
            value_labels_df.withColumnRenamed("label", "value_label"),
            counts_df.columns[:3],
            "left",
        )
        .select(
            "cntry",
            "var_name",
            "value_code",
            "var_label",
            "value_label",
            "n",
            "weight_sum",
        )
    )


def _publish_round(
    rows: DataFrame, folder: str, records_per_file: int
) -> dict[str, DataFrame]:
    """Write one survey round's files, read them back to verify them, and build its output tables."""
    published_cols = [name for name in rows.columns if name in (*RECORD_TYPES, *ITEMS)]
    valid_df = rows.filter(f"{_REJECTION_REASON_SQL} IS NULL").select(*published_cols)
    valid_counter = RowCounter(valid_df)
    manifest_df = sources.write_dta(
        valid_counter.rows, folder, ["cntry"], records_per_file
    )
    rejected_df = rows.withColumn("reason", expr(_REJECTION_REASON_SQL)).dropna(
        subset="reason"
    )

    agg_df = _tally_saved_files(
        sources.list_files(rows.sparkSession, folder), valid_df.schema
    )
    write_metrics = Observation()
    label_sets_df = checkpointed(
        _get_saved_labels(agg_df).observe(write_metrics, expr("sum(n_records) AS n"))
    )
    n_written = write_metrics.get["n"] or 0
    n_expected = valid_counter.count(expected=n_written)
    if n_written != n_expected:
        raise StorageError(
            f"the files in {folder} hold {n_written:,} of {n_expected:,} records"
        )
    codebook_df = _build_codebook(_get_saved_counts(agg_df), label_sets_df)
    return {"codebook": codebook_df, "set_apart": rejected_df, "files": manifest_df}


def publish_country_files(
    respondents: Mapping[int, DataFrame],
    variable_labels: DataFrame,
    value_labels: DataFrame,
    output_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write the given survey rounds as ``.dta`` files per country and return their codebook.

    The files are written to ``dta/roundN`` under ``output_dir``. Three tables are also written:
    ``files`` lists each file's country, path and record count; ``set_apart`` holds rows rejected for
    a missing country or an ``idno`` the format cannot represent; and ``codebook`` holds counts,
    weights and labels read back from the files. Raises ``StorageError`` if the files' record count
    differs from the number of valid rows. A rerun, including after an interrupted run, overwrites
    the files and tables of the given survey rounds only.
    """
    spark = value_labels.sparkSession

    def publish(survey_round: int) -> DataFrame:
        round_filter = col(ROUND_COL) == survey_round
        labelled_df = ops.attach_value_labels(
            respondents[survey_round], value_labels.filter(round_filter)
        )
        labelled_df = ops.attach_variable_labels(
            labelled_df, variable_labels.filter(round_filter)
        )
        tables = _publish_round(
            labelled_df, f"{output_dir}/dta/round{survey_round}", records_per_file
        )
        for name, table in tables.items():
            sources.write_results(
                table, f"{output_dir}/{name}/{ROUND_COL}={survey_round}"
            )
        return sources.read_partition(
            spark, f"{output_dir}/codebook", **{ROUND_COL: survey_round}
        )

    codebooks = run_concurrently(spark, publish, respondents)
    return ops.stack_tables(dict(zip(respondents, codebooks)), ROUND_COL)
