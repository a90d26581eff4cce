"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``timestamp_diff``, ``date_trunc`` and ``datetime`` literals all convert through a zoned timestamp,
which gives incorrect results around DST transitions. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    dayofmonth,
    last_day,
    lit,
    make_dt_interval,
    month,
    nullif,
    regexp_extract,
    try_add,
    try_make_interval,
    when,
    year,
)

from holdshelf.functions.arithmetic import floor_div

_SECONDS_PER_DAY = 24 * 60 * 60
_DAYS_PER_MONTH = 30


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_utc(text: Column) -> Column:
    """The UTC time in a text such as ``2019-09-01 08:00:00-04``; without an offset it is UTC."""
    offset = regexp_extract(text, r":[0-9.]+ ?([+-][0-9:]+)$", 1)
    zone = coalesce(nullif(offset, lit("")), lit("UTC"))
    return convert_timezone(zone, lit("UTC"), text.cast("timestamp_ntz"))


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour days from ``start`` to ``end``."""
    return floor_div(seconds_between(start, end), _SECONDS_PER_DAY).cast("int")


def add_days(start: Column, days: Column) -> Column:
    """Add whole days to ``start``, returning null on timestamp overflow."""
    return try_add(start, try_make_interval(days=days))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor_div(
        seconds_between(timestamp_lit(datetime.min), timestamp), bucket_seconds
    )


def calendar_age_days(timestamp: Column, as_of: datetime) -> Column:
    """Return the age in days of ``timestamp`` at the start of the ``as_of`` date.

    The age is computed in calendar months and days, with each month then counted as 30 days. It
    can differ from the elapsed days by a day or two.
    """
    day = timestamp.cast("date")
    is_partial_day = (timestamp > day.cast("timestamp_ntz")).cast("int")
    months = 12 * (as_of.year - year(day)) + as_of.month - month(day)
    days = as_of.day - dayofmonth(day) - is_partial_day
    month_adjustment = when(
        days < 0, dayofmonth(last_day(day)) - _DAYS_PER_MONTH
    ).otherwise(0)
    return _DAYS_PER_MONTH * months + days + month_adjustment
