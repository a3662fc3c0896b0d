"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "4g",
    # Use a non-UTC zone, since results must not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def from_pandas(spark: SparkSession, pandas_df: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to NULL."""
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in row order."""
    return df.toArrow()[name].to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(values.to_pylist() for values in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence, is_float: Sequence[bool]) -> list:
    exact_keys = [
        (v is None, v) for v, is_float_col in zip(row, is_float) if not is_float_col
    ]
    rounded_keys = [
        (v is None, v != v, float(f"{v:.6g}") if v is not None and v == v else 0)
        for v, is_float_col in zip(row, is_float)
        if is_float_col
    ]
    return exact_keys + rounded_keys


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order. NULL and NaN are distinct."""
    sort_key = partial(
        _sort_key, is_float=[dtype in ("float", "double") for _, dtype in df.dtypes]
    )
    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"columns {df.columns}\n     got {actual_row}\nexpected {tuple(expected_row)}"


def assert_records_equal(
    df: DataFrame, expected: Iterable[Mapping], tolerance: float = 1e-7
) -> None:
    """Like ``assert_rows_equal`` for dict records, treating NaN or a missing field as NULL."""
    rows = [
        [None if pd.isna(r.get(name)) else r[name] for name in df.columns]
        for r in expected
    ]
    assert_rows_equal(df, rows, tolerance)
