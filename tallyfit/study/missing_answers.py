"""Report why answers are missing in the delivered files and how many cases listwise deletion drops."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyfit import operators as ops
from tallyfit import sources
from tallyfit.functions import percent
from tallyfit.functions.sql_text import is_in, literal
from tallyfit.session import cached, checkpointed
from tallyfit.sources.dta import MISSING_CODE_SUFFIX
from tallyfit.study.coding import (
    CODING_SCHEMES,
    REQUIRED_COLS,
    FACTOR_COLS,
    OUTCOME_COL,
    ROUND_COL,
    CodingScheme,
)

_REPORTED_COLS = (OUTCOME_COL, *FACTOR_COLS)


def decode_with_missing_reasons(
    files_df: DataFrame, codings: Iterable[CodingScheme]
) -> DataFrame:
    """Decode each file's records with their missing-value codes and add a ``reasons`` column.

    ``reasons`` maps the concatenated variable name and code, such as 'aftjbyc.a', to its label.
    """
    source_cols = dict.fromkeys(
        coding.source(factor) for coding in codings for factor in _REPORTED_COLS
    )
    field_ddls = (
        f"{name} double, {name}{MISSING_CODE_SUFFIX} string" for name in source_cols
    )
    decoded_df = sources.decode_files(
        files_df, ["labels"], ", ".join(["cntry string", *field_ddls])
    )
    missing_labels_sql = "filter(labels, l -> l.code LIKE '._')"
    entries_sql = (
        f"transform({missing_labels_sql}, l -> (l.var_name || l.code, l.label))"
    )
    return decoded_df.selectExpr(
        "* EXCEPT (labels)", f"map_from_entries({entries_sql}) AS reasons"
    )


def _add_state_columns(records: DataFrame, coding: CodingScheme) -> DataFrame:
    """Add a state column per factor and a ``deleted`` flag, suffixed with the coding's survey round."""
    recoded_df = coding.recode(records, _REPORTED_COLS)
    survey_round = coding.survey_round
    new_cols = {f"deleted_{survey_round}": ~ops.is_complete(recoded_df, REQUIRED_COLS)}
    for factor in _REPORTED_COLS:
        fallback_state = F.expr(f"IF({factor} IS NULL, 'unmatched', 'usable')")
        new_cols[f"{factor}_{survey_round}"] = coalesce(
            coding.source(factor) + MISSING_CODE_SUFFIX, fallback_state
        )
    return recoded_df.withColumns(new_cols)


def _case_by_round_sql(exprs_by_round: Mapping[int, str]) -> str:
    """Build a SQL CASE expression that selects the expression for each row's survey round."""
    when_clauses = " ".join(
        f"WHEN {survey_round} THEN {expr}"
        for survey_round, expr in exprs_by_round.items()
    )
    return f"CASE {ROUND_COL} {when_clauses} END"


def count_answer_states(
    decoded_df: DataFrame, codings: Mapping[int, CodingScheme]
) -> DataFrame:
    """Count the records in each ``state`` per survey round, country and raw variable.

    ``state`` is 'usable', a missing-value code, 'absent' if the file lacks the variable, or
    'unmatched' if the round's coding scheme does not map the value. ``label`` is a missing-value
    code's most frequent label, and ``n_deleted`` counts the records dropped by listwise deletion.
    Rounds without a coding scheme are excluded.
    """
    files_df = decoded_df.filter(is_in(ROUND_COL, codings))
    records_df = files_df.selectExpr(ROUND_COL, "reasons", "inline(records)")
    stack_args = []
    for factor in _REPORTED_COLS:
        var_name_sql = _case_by_round_sql(
            {n: literal(coding.source(factor)) for n, coding in codings.items()}
        )
        state_sql = _case_by_round_sql({n: f"{factor}_{n}" for n in codings})
        stack_args.append(f"{var_name_sql}, {state_sql}")
    unpivoted_df = reduce(_add_state_columns, codings.values(), records_df).selectExpr(
        ROUND_COL,
        "cntry",
        "reasons",
        _case_by_round_sql({n: f"deleted_{n}" for n in codings}) + " AS deleted",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (var_name, state)",
    )
    missing_label = F.expr(
        "IF(startswith(state, '.'), reasons[var_name || state], NULL) AS label"
    )
    group_cols = [ROUND_COL, "cntry", "var_name", "state"]
    label_counts_df = unpivoted_df.groupBy(*group_cols, missing_label).agg(
        F.expr("count(*) AS n"), F.expr("count_if(deleted) AS n_deleted")
    )
    counts_df = label_counts_df.groupBy(*group_cols).agg(
        F.expr("min_by(label, (label IS NULL, -n, label)) AS label"),
        F.expr("sum(n) AS n"),
        F.expr("sum(n_deleted) AS n_deleted"),
    )
    total_records = F.sum("n").over(Window.partitionBy(ROUND_COL, "cntry", "var_name"))
    return counts_df.select(
        *group_cols,
        "label",
        "n",
        percent(col("n"), total_records).alias("pct"),
        "n_deleted",
    )


def report_missing_answers(files_df: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``count_answer_states`` for the latest readable edition of every batch.

    The ``missing_answers`` and ``unreadable_files`` partitions are overwritten for every survey
    round that has delivered files, even if none of them are readable.
    """
    with cached(
        decode_with_missing_reasons(files_df, CODING_SCHEMES.values())
    ) as decoded_df:
        catalogue_df = checkpointed(decoded_df.drop("records", "reasons"))
        rounds = [
            survey_round
            for survey_round in sources.delivered_rounds(catalogue_df)
            if survey_round in CODING_SCHEMES
        ]
        sources.list_unreadable(catalogue_df, rounds, f"{output_path}/unreadable_files")
        states_df = checkpointed(
            count_answer_states(
                sources.newest_editions(decoded_df, catalogue_df), CODING_SCHEMES
            )
        )
        reports = {
            n: states_df.filter(f"{ROUND_COL} = {n}").drop(ROUND_COL)
            for n in CODING_SCHEMES
        }
        if not rounds:
            return ops.stack_tables(reports, ROUND_COL).limit(0)
        reports_to_write = {
            survey_round: reports[survey_round] for survey_round in rounds
        }
        return sources.write_partitions(
            reports_to_write, f"{output_path}/missing_answers", ROUND_COL
        )
