"""Column expressions: missing-value handling, distributions and inference."""

from tallyfit.functions.inference import stars, with_interval, with_p_values, with_test
from tallyfit.functions.scalars import (
    finite,
    has_usable_weight,
    percent,
    usable_weight,
    utc_date,
    weight_or_zero,
    whole_number,
)

__all__ = [
    "finite",
    "has_usable_weight",
    "percent",
    "stars",
    "usable_weight",
    "utc_date",
    "weight_or_zero",
    "whole_number",
    "with_interval",
    "with_p_values",
    "with_test",
]
