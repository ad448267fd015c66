"""Date and time arithmetic on wall-clock (``timestamp_ntz``) values.

``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time zone, which
shifts values around daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    weekday,
    year,
)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a literal that allows predicate pushdown to the Parquet scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_date_range(ts: Column | str, first_day: date, last_day: date) -> Column:
    """Return whether the date of ``ts`` is between ``first_day`` and ``last_day``, inclusive."""
    return (_to_column(ts) >= start_of_day(first_day)) & (
        _to_column(ts) < start_of_day(last_day + timedelta(days=1))
    )


def sunday_week_number(ts: Column | str) -> Column:
    """Return the week of the year (0 to 53). Week 1 starts on the first Sunday; earlier days are in week 0."""
    return floor((dayofyear(ts) + 7 - dayofweek(ts)) / 7).cast("int")


def week_start(ts: Column | str) -> Column:
    """Return the Sunday on or before ``ts``."""
    return date_sub(to_date(ts), dayofweek(ts) - 1)


def is_weekend(ts: Column | str) -> Column:
    """Return whether ``ts`` falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(to_date(ts), "month")


def month_ordinal(ts: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(ts) * 12 + month(ts)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (_to_column(end) - _to_column(start)).cast("long")


def time_bucket(ts: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``. The width is truncated to whole seconds."""
    seconds = seconds_between(start_of_day(date.min), ts)
    return call_function("div", seconds, lit(int(bucket_width.total_seconds())))


def month_keys(name: str = "month_nr", by_year: bool = False) -> list[Column]:
    """Return grouping keys for the month number of ``created_at``, including the year only if ``by_year`` is set."""
    return _period_keys(month("created_at").alias(name), by_year)


def week_keys(by_year: bool = False) -> list[Column]:
    """Return grouping keys for the week number of ``created_at``, including the year only if ``by_year`` is set."""
    return _period_keys(sunday_week_number("created_at").alias("week_nr"), by_year)


def _period_keys(period: Column, by_year: bool) -> list[Column]:
    return [year("created_at").alias("year"), period] if by_year else [period]
