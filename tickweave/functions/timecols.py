"""Time-zone independent calendar helpers.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone. Every table
here is defined in UTC, so calendar days are derived from epoch microseconds,
which gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts`` as a DateType column."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """``ts`` moved back to 00:00 UTC of its day."""
    return F.timestamp_micros(utc_day_number(ts) * F.lit(MICROS_PER_DAY))


def date_to_utc_ts(d: Column) -> Column:
    """00:00 UTC of a DateType value, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_ts_literal(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2025-01-01'``, regardless of the session zone."""
    return date_to_utc_ts(F.to_date(F.lit(text)))


def shift_months_utc(ts: Column, months: int | Column) -> Column:
    """``ts`` moved by calendar months in UTC; a day past the month's end becomes its last day.

    The time of day is kept.
    """
    day_start = utc_day_number(ts) * F.lit(MICROS_PER_DAY)
    time_of_day = F.unix_micros(ts) - day_start
    shifted = F.add_months(utc_date(ts), months)
    return F.timestamp_micros(F.unix_date(shifted).cast("long") * F.lit(MICROS_PER_DAY) + time_of_day)
