"""Detect changes between consecutive editions of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, map_from_arrays, when

from tallyfit.session import run_concurrently, materialize
from tallyfit.sources import dta
from tallyfit.sources.dta_file import ABSENT, MISSING_CODES, MISSING_DOUBLES
from tallyfit.sources.tables import read_results, write_results

_FILE_COLUMNS = ("file_id", "file_name", "survey_round", "batch_id", "edition")
_COMPARISON_KEY = ("batch_id", "file_id", "old_file_id")
_RESPONDENT_KEY = ("cntry", "idno")
_SIDES = ("old", "new")


def _pair_consecutive_editions(decoded_df: DataFrame) -> DataFrame:
    """Pair each edition's latest readable file with that of the previous edition in its batch."""
    edition_groups = decoded_df.filter("problem IS NULL").groupBy("batch_id", "edition")
    latest_files_df = edition_groups.agg(F.max("file_id").alias("file_id"))
    previous_file_id = lag("file_id").over(
        Window.partitionBy("batch_id").orderBy("edition")
    )
    pairs_df = latest_files_df.withColumn("old_file_id", previous_file_id).dropna(
        subset="old_file_id"
    )
    return materialize(pairs_df, "editions")


def _match_respondents(decoded_df: DataFrame, comparisons_df: DataFrame) -> DataFrame:
    """Return each side's record count and last record's values, per comparison and respondent.

    Records with an incomplete respondent key are counted in a row with NULL keys.
    """
    sides_df = comparisons_df.selectExpr(
        *_COMPARISON_KEY,
        "stack(2, 'old', old_file_id, 'new', file_id) AS (side, source_id)",
    )
    contents_df = decoded_df.selectExpr("file_id AS source_id", "records", "numbers")
    has_key = "record.cntry IS NOT NULL AND record.idno IS NOT NULL"
    explode_expr = "posexplode(zip_with(records, numbers.rows, (record, row) -> struct(record, row)))"
    records_df = (
        sides_df.join(contents_df, "source_id")
        .selectExpr(
            *_COMPARISON_KEY,
            "side",
            "numbers.names",
            f"{explode_expr} AS (row_no, pair)",
        )
        .selectExpr("* EXCEPT (pair)", "pair.*")
        .withColumns(
            {
                name: expr(f"IF({has_key}, record.{name}, NULL)")
                for name in _RESPONDENT_KEY
            }
        )
    )
    last_record_template = (
        "max_by(map_from_arrays(names, row), IF(side = '{0}', row_no, NULL)) AS {0}"
    )
    return records_df.groupBy(*_COMPARISON_KEY, *_RESPONDENT_KEY).agg(
        *(expr(f"count_if(side = '{side}') AS n_{side}") for side in _SIDES),
        *(expr(last_record_template.format(side)) for side in _SIDES),
    )


def _classify_changes(matched_df: DataFrame) -> DataFrame:
    """Add the ``change`` type and, for respondents in both files, the ``revised`` variables."""
    value_pairs_expr = "map_zip_with(old, new, (name, old, new) -> struct(old, new))"
    revised_expr = f"map_filter({value_pairs_expr}, (name, pair) -> NOT pair.old <=> pair.new) AS revised"
    change_expr = """CASE
        WHEN idno IS NULL THEN 'skipped' WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'withdrawn'
        WHEN size(revised) > 0 THEN 'changed' ELSE 'unchanged' END"""
    return matched_df.selectExpr("* EXCEPT (old, new)", revised_expr).withColumn(
        "change", expr(change_expr)
    )


def _list_differences(changes_df: DataFrame) -> DataFrame:
    diffs_df = changes_df.filter(
        "change IN ('added', 'withdrawn', 'changed')"
    ).selectExpr(
        *_COMPARISON_KEY,
        *_RESPONDENT_KEY,
        "change",
        "explode_outer(revised) AS (var_name, pair)",
    )
    missing_code_map = map_from_arrays(
        lit(list(MISSING_DOUBLES)), lit(list(MISSING_CODES))
    )
    state_columns, value_columns = {}, {}
    for side in _SIDES:
        raw_value = col("pair")[side]
        is_number = raw_value < MISSING_DOUBLES[0]
        state = coalesce(
            when(is_number, "number"), missing_code_map[raw_value], lit(ABSENT)
        )
        state_columns[f"{side}_state"] = when(col("change") == "changed", state)
        value_columns[f"{side}_value"] = when(is_number, raw_value)
    return diffs_df.withColumns(state_columns | value_columns).drop("pair")


def _summarize_changes(changes_df: DataFrame, comparisons_df: DataFrame) -> DataFrame:
    count_exprs = [
        f"count_if(change = '{change}') AS n_{change}"
        for change in ("added", "withdrawn", "changed", "unchanged")
    ]
    for side in _SIDES:
        count_exprs.append(f"sum(IF(idno IS NULL, n_{side}, 0)) AS n_{side}_skipped")
        count_exprs.append(
            f"sum(IF(idno IS NULL, 0, greatest(n_{side} - 1, 0))) AS n_{side}_repeated"
        )
    totals_df = changes_df.groupBy("file_id").agg(*map(expr, count_exprs))
    return comparisons_df.join(totals_df, "file_id", "left").fillna(
        0, totals_df.columns[1:]
    )


def compare_editions(files: DataFrame, output_path: str) -> DataFrame:
    """Return the differences between each edition of the delivered files and the previous one.

    Each edition is represented by its readable file with the highest ``file_id``, regardless of
    arrival time. Respondents are matched exactly on ``cntry`` and ``idno``. Records missing either
    key are skipped, and duplicates are resolved by keeping the last record. Each difference is an
    'added' or 'withdrawn' respondent, or a numeric variable whose value or state 'changed' for a
    respondent. The state is 'number', a missing code or 'absent'.

    Overwrites three tables under ``output_path``: ``differences``, ``comparisons`` (counts of
    respondents and of skipped and duplicate records) and ``unreadable`` (the error for each file).
    """
    input_df = files.select(*_FILE_COLUMNS, dta.CONTENT_COLUMN)
    key_schema = "cntry string, idno bigint"
    decoded_df = materialize(
        dta.decode_files(input_df, ["numbers"], key_schema), "decoded-files"
    )
    comparisons_df = _pair_consecutive_editions(decoded_df)
    changes_df = materialize(
        _classify_changes(_match_respondents(decoded_df, comparisons_df)),
        "respondent-changes",
    )
    tables = {
        "differences": _list_differences(changes_df),
        "comparisons": _summarize_changes(changes_df, comparisons_df),
        "unreadable": decoded_df.dropna(subset="problem").select(
            *_FILE_COLUMNS, "problem"
        ),
    }
    spark = files.sparkSession
    run_concurrently(
        spark, lambda name: write_results(tables[name], f"{output_path}/{name}"), tables
    )
    return read_results(
        spark, f"{output_path}/differences", tables["differences"].schema
    )
