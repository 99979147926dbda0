"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from staffcast.functions.dates import (
    aligned_prior_date,
    calendar_date,
    parse_day_text,
    unix_day,
    utc_calendar_date,
    weekday_name,
    weekday_number,
)
from staffcast.functions.text import contains_any_ci, first_piece, is_decimal_digits

__all__ = [
    "aligned_prior_date",
    "calendar_date",
    "contains_any_ci",
    "first_piece",
    "is_decimal_digits",
    "parse_day_text",
    "unix_day",
    "utc_calendar_date",
    "weekday_name",
    "weekday_number",
]
