"""Date and time column expressions.

All parsing is strict and returns null for text that does not fit (``try_*`` forms), so
a single bad value never fails a job under ANSI mode.  Timestamps without a zone are
built from their parts, which keeps results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns take the whole text: \z, unlike $, does not pass over a final line break.
# Invoice timestamps: two-digit day and month, four-digit year, one- or two-digit hour, dot,
# two-digit minutes, e.g. "01-12-2010 8.26".
INVOICE_DATE_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{1,2})\.([0-9]{2})\z"

# Slash dates with optional leading zeros and a four-digit year, e.g. "4/5/2020".
SLASH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# A split date part that reads as a whole number: optional sign and ASCII digits,
# surrounded by optional white space.
INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _invoice_parts(text: Column) -> tuple[Column, Column, Column, Column]:
    """(well-formed, day, hour, minute) of an invoice date text; parts are only meaningful when well-formed."""
    ok = text.rlike(INVOICE_DATE_PATTERN)
    day = F.try_to_date(F.substring(text, 1, 10), "dd-MM-yyyy")
    clock = F.substring_index(text, " ", -1)
    hour = F.substring_index(clock, ".", 1).try_cast("int")
    minute = F.substring_index(clock, ".", -1).try_cast("int")
    return ok, day, hour, minute


def parse_invoice_day(text: Column) -> Column:
    """The calendar day of a ``dd-MM-yyyy H.mm`` text; null when it does not read as a real date and time.

    One regular-expression test checks the shape; the day is then parsed from the first ten
    characters and the clock checked by plain substring arithmetic.
    """
    ok, day, hour, minute = _invoice_parts(text)
    return F.when(ok & (hour < 24) & (minute < 60), day)


def parse_invoice_timestamp(text: Column) -> Column:
    """``dd-MM-yyyy H.mm`` text to a zone-less timestamp; null when it does not read as a real time."""
    ok, day, hour, minute = _invoice_parts(text)
    clock = F.make_dt_interval(F.lit(0), hour, minute, F.lit(0))
    return F.when(ok & (hour < 24) & (minute < 60), day.cast("timestamp_ntz") + clock)


def parse_slash_date(text: Column) -> Column:
    """``M/d/yyyy`` text (month and day with or without a leading zero) to a date, or null.

    One regular-expression test checks the shape; the parts then come from a plain split.
    """
    ok = text.rlike(SLASH_DATE_PATTERN)
    parts = F.split(text, "/", 3)
    ts = F.try_make_timestamp_ntz(
        parts[2].try_cast("int"), parts[0].try_cast("int"), parts[1].try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(ok, ts.cast("date"))


def integer_part(text: Column) -> Column:
    """A text part as an integer: trimmed, optional sign, digits; otherwise null (also when out of range)."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("int"))


def expand_year(year: Column, pivot: int = 21) -> Column:
    """Two-digit year expansion: below ``pivot`` gains 2000, below 100 gains 1900, others stay."""
    return (
        F.when(year < pivot, year + 2000)
        .when(year < 100, year + 1900)
        .otherwise(year)
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer parts; null when a part is null or the date does not exist."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def iso_week(day: Column) -> Column:
    """ISO 8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(day)
