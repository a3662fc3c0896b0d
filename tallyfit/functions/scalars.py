"""Row-level expressions.

Missing values are always represented as NULL. Spark orders NaN above every number, so NaN must be
converted to NULL before any comparison or sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, try_divide

from tallyfit.functions import sql_text

SECONDS_PER_DAY = 86_400


def finite(name: str) -> Column:
    """Cast the column to double, mapping NaN and infinite values to NULL."""
    return expr(sql_text.finite(name))


def whole_number(name: str) -> Column:
    """Truncate the column toward zero, returning NULL if the result does not fit in an int."""
    return expr(f"try_cast({sql_text.truncate_to_bigint(name)} AS INT)")


def usable_weight(name: str) -> Column:
    """Return the weight if it is finite and positive, otherwise NULL."""
    return expr(sql_text.usable_weight(name))


def weight_or_zero(name: str) -> Column:
    """Return the weight if it is finite and positive, otherwise 0."""
    return expr(f"coalesce({sql_text.usable_weight(name)}, 0D)")


def has_usable_weight(name: str) -> Column:
    """Check that the weight is finite and positive, in a form that allows Parquet pushdown."""
    weight = sql_text.quoted(name)
    return expr(f"{weight} > 0 AND {weight} < double('inf')")


def percent(part: Column, total: Column, decimals: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total`` (NULL if ``total`` is 0), rounding half-even."""
    percentage = try_divide(part * 100.0, total)
    return percentage if decimals is None else bround(percentage, decimals)


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = (
        f"int(floor(unix_seconds({sql_text.quoted(name)}) / {SECONDS_PER_DAY}))"
    )
    return expr(f"date_from_unix_date({epoch_days})")
