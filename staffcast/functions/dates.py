"""Date expressions: parsing, weekdays and weekday-aligned prior-year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet day serials: serial 45658 is 2025-01-01.
SPREADSHEET_EPOCH = "1899-12-30"

WEEKDAY_NAME_PATTERN = "EEEE"


def calendar_date(c: Column) -> Column:
    """The calendar date of a timestamp (without time zone) or date; NULL stays NULL."""
    return F.to_date(c)


def utc_calendar_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def unix_day(d: Column) -> Column:
    """Days since 1970-01-01, negative before."""
    return F.unix_date(d)


def parse_day_text(c: Column) -> Column:
    """Parse a day that arrives as text in one of three forms; anything else is NULL.

    * ``YYYY-MM-DD``
    * ``YYYY-MM-DD HH:MM:SS`` (the time is dropped)
    * a whole number of up to six digits, counted in days from 1899-12-30
    """
    t = F.trim(c)
    iso_day = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    iso_time = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    serial = t.rlike(r"^[0-9]{1,6}\z")
    return (
        F.when(iso_day, t.try_cast("date"))
        .when(iso_time, F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"))
        .when(serial, F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), t.cast("int")))
    )


def weekday_number(d: Column) -> Column:
    """Weekday with Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d)


def weekday_name(d: Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(d, WEEKDAY_NAME_PATTERN)


def aligned_prior_date(d: Column, years_back: Column | int) -> Column:
    """The day ``years_back`` calendar years earlier, moved forward 0 to 6 days to keep the weekday.

    29 February has no counterpart in a non-leap year; the result is then NULL
    rather than 28 February, which ``add_months`` would give.
    """
    years = years_back if isinstance(years_back, Column) else F.lit(years_back)
    shifted = F.add_months(d, -12 * years)
    base = F.when(F.dayofmonth(shifted) == F.dayofmonth(d), shifted)
    step = F.pmod(F.dayofweek(d) - F.dayofweek(base), F.lit(7))
    return F.date_add(base, step)
