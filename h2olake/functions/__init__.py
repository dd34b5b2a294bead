"""Scalar column functions used by the cleaning rules."""

from h2olake.functions.text import (
    PLACEHOLDERS,
    clock_time,
    decimal_comma,
    digits_to_int,
    null_if_placeholder,
    pad_code,
    parse_date,
    sample_year,
    trim_text,
    upper_label,
)

__all__ = [
    "PLACEHOLDERS",
    "clock_time",
    "decimal_comma",
    "digits_to_int",
    "null_if_placeholder",
    "pad_code",
    "parse_date",
    "sample_year",
    "trim_text",
    "upper_label",
]
