"""Column expressions: casts, parsing and text cleaning, all native Spark functions."""

from tabula.functions.dates import (
    days_between,
    format_month,
    parse_date_formats,
    parse_date_strict,
    parse_timestamp_formats,
    trunc_month,
)
from tabula.functions.text import (
    clean_amount,
    clean_country,
    clean_email,
    clean_name,
    is_valid_amount,
    is_valid_email,
    nan_to_null,
    parse_price,
    part_from_right,
    text_length,
    title_case_words,
    token_at,
    whole_number,
)

__all__ = [
    "clean_amount",
    "clean_country",
    "clean_email",
    "clean_name",
    "days_between",
    "format_month",
    "is_valid_amount",
    "is_valid_email",
    "nan_to_null",
    "parse_date_formats",
    "parse_date_strict",
    "parse_price",
    "parse_timestamp_formats",
    "part_from_right",
    "text_length",
    "title_case_words",
    "token_at",
    "trunc_month",
    "whole_number",
]
