"""Calendar keys and labels.

These are computed from timestamp fields because `date_format` converts a `timestamp_ntz` through
the session time zone, which would shift values that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def time_literal(dt: datetime) -> Column:
    """Return the wall-clock time of `dt` as a `timestamp_ntz`; `lit` would apply a time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_key(timestamp: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(timestamp) * 100 + F.dayofmonth(timestamp)


def month_key(timestamp: Column) -> Column:
    """Return the month as a yyyyMM integer, which is cheaper to group by than a string label."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_label(key: Column) -> Column:
    """Format a `month_key` as yyyy-MM."""
    return F.when(
        key.isNotNull(), F.format_string("%04d-%02d", F.floor(key / 100), key % 100)
    )


def time_key(timestamp: Column) -> Column:
    """Return the time of day as an HHmmss integer, truncating fractional seconds."""
    return F.hour(timestamp) * 10_000 + F.minute(timestamp) * 100 + F.second(timestamp)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(date: Column) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def weekday_name(date: Column) -> Column:
    """Return the English name of the day of the week."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= WEEKDAYS.index("Saturday")
