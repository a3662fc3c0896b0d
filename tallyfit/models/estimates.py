"""Estimates with standard errors, and the inference table built from them."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions import with_interval, with_test
from tallyfit.functions.inference import CONFIDENCE
from tallyfit.functions.sql_text import Value, quoted
from tallyfit.session import create_local_df
from tallyfit.variables import Variable

INFERENCE_COLUMNS = (
    "estimate",
    "std_error",
    "statistic",
    "p_value",
    "conf_low",
    "conf_high",
)
_ESTIMATE_TYPES = {
    "term": pa.string(),
    "estimate": pa.float64(),
    "std_error": pa.float64(),
    "n": pa.int64(),
    "dof": pa.int64(),
}


class Estimate(NamedTuple):
    """A coefficient or effect estimate, NaN if it is not estimable."""

    term: str
    label: str
    estimate: float
    std_error: float
    n: int
    dof: int
    group: Value | None = None


def build_inference_table(
    spark: SparkSession,
    estimates: Iterable[Estimate],
    use_t: bool,
    confidence: float = CONFIDENCE,
    group: Variable | None = None,
) -> DataFrame:
    """Build a DataFrame with ``term``, the ``INFERENCE_COLUMNS`` and ``n``.

    If the factor ``group`` is given, its column comes first.
    """
    column_types = dict(_ESTIMATE_TYPES)
    key_exprs = ["term"]
    if group:
        column_types["group"] = group.level_type
        key_exprs.insert(0, f"`group` AS {quoted(group.name)}")
    estimates_df = create_local_df(
        spark, [estimate._asdict() for estimate in estimates], column_types
    )
    dof_col = "dof" if use_t else None
    inference_df = with_interval(
        with_test(estimates_df, dof_col), dof_col, confidence=confidence
    )
    return inference_df.selectExpr(*key_exprs, *INFERENCE_COLUMNS, "n")
