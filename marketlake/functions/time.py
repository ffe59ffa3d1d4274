"""Time expressions: strict ISO parsing, calendar-day differences, month shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date-time written as yyyy-MM-dd HH:mm:ss, with a space or a T between
# date and time and optional fractional seconds.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_timestamp(text: Column) -> Column:
    """Text to ``timestamp_ntz`` when it is exactly an ISO date-time, else NULL.

    Surrounding spaces count as another layout. Other layouts (``dd/MM/yyyy HH:mm``),
    empty text, junk and impossible dates (month 13, all zeros) give NULL;
    the value is never guessed from another row's format.
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_date_or_time(text: Column) -> Column:
    """As :func:`parse_iso_timestamp`, but surrounding spaces are ignored and a
    date alone is midnight of that day."""
    trimmed = F.trim(text)
    written = trimmed.rlike(ISO_DATETIME_PATTERN) | trimmed.rlike(ISO_DATE_PATTERN)
    return F.when(written, trimmed.try_cast("timestamp_ntz"))


def is_unreadable_timestamp(text: Column) -> Column:
    """True when text is present, not blank, and no ISO date-time even without its surrounding spaces."""
    trimmed = F.trim(text)
    return (
        text.isNotNull()
        & (trimmed != F.lit(""))
        & parse_iso_timestamp(trimmed).isNull()
    )


def coerce_timestamp(value: Column) -> Column:
    """Any value to ``timestamp_ntz``; unreadable text becomes NULL."""
    return value.try_cast("timestamp_ntz")


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (dates of both), may be negative."""
    return F.datediff(end.cast("date"), start.cast("date"))


def shift_months(ts: Column, months: int) -> Column:
    """``ts`` moved by whole calendar months, keeping the time of day.

    A day past the end of the target month becomes its last day
    (2018-08-31 10:00 minus 6 months is 2018-02-28 10:00).
    """
    return ts + F.make_ym_interval(F.lit(0), F.lit(months))


def day_of_week_sunday_zero(ts: Column) -> Column:
    """Day of the week, 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def month_start(ts: Column) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "month")


def year_month_text(ts: Column) -> Column:
    """Year and month as text, e.g. ``2018-03``."""
    return F.date_format(ts, "yyyy-MM")
