"""DataFrame-in, DataFrame-out operators that prepare and describe respondent tables.

Counting operators also accept pre-aggregated input: ``count`` then names the column holding the
number of respondents each row represents. This lets many reports share one aggregation.
"""

from tallyfit.operators.describe import (
    approximate_distinct,
    approximate_quartiles,
    group_mean,
    missing_count,
    summarize,
)
from tallyfit.operators.dictionary import (
    attach_value_labels,
    attach_variable_labels,
    undeclared_codes,
)
from tallyfit.operators.labels import (
    annotate,
    as_factor,
    decode,
    describe_labels,
    label_variables,
    level_label,
    level_position,
)
from tallyfit.operators.ordering import first_rows, number_rows, order_by_level
from tallyfit.operators.profiles import codebook, profile
from tallyfit.operators.recoding import (
    Between,
    Level,
    Recode,
    dichotomize,
    recode,
    recode_audit,
)
from tallyfit.operators.reshape import widen
from tallyfit.operators.rows import (
    complete_cases,
    exclude_rows,
    is_complete,
    keep_level,
    mark_complete,
    missing_in_row,
    sample_size,
    stack_tables,
)
from tallyfit.operators.tabulate import (
    count_by,
    count_each,
    crosstab,
    crosstab_totals,
    crosstabs,
    frequencies,
    frequency,
    label_levels,
)
from tallyfit.operators.weighted import (
    proportions_of_totals,
    survey_proportion,
    weighted_total,
    with_shares,
)

__all__ = [
    "Between",
    "Level",
    "Recode",
    "annotate",
    "approximate_distinct",
    "approximate_quartiles",
    "as_factor",
    "attach_value_labels",
    "attach_variable_labels",
    "codebook",
    "complete_cases",
    "count_by",
    "count_each",
    "crosstab",
    "crosstab_totals",
    "crosstabs",
    "decode",
    "describe_labels",
    "dichotomize",
    "exclude_rows",
    "first_rows",
    "frequencies",
    "frequency",
    "group_mean",
    "is_complete",
    "keep_level",
    "label_levels",
    "label_variables",
    "level_label",
    "level_position",
    "mark_complete",
    "missing_count",
    "missing_in_row",
    "number_rows",
    "order_by_level",
    "profile",
    "proportions_of_totals",
    "recode",
    "recode_audit",
    "sample_size",
    "stack_tables",
    "summarize",
    "survey_proportion",
    "undeclared_codes",
    "weighted_total",
    "widen",
    "with_shares",
]
