"""Market time helpers: wall-clock hours, Unix time conversions and calendar periods.

``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time
zone, which shifts hours that fall in a DST gap. These expressions count seconds from a
timezone-naive epoch instead.
"""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    when,
    year,
)

from wattbook.feeds import MARKET_ZONE

SECONDS_PER_HOUR = 3600
_EPOCH = datetime(1970, 1, 1)


def to_market_datetime(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive market time. Naive input is assumed to be in market time."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None)


def wall_clock_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in market time."""
    return lit(to_market_datetime(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock minutes from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("long") / 60)


def format_year_month(timestamp: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyyMM``."""
    day = timestamp.cast("date")
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def day_sequence(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), lit((end - start).days), lit(1))
    return transform(offsets, lambda offset: date_add(lit(start), offset))


def month_sequence(start: date, end: date) -> Column:
    """Return an array with the first day of each month from ``start`` to ``end``, inclusive."""
    months = (end.year - start.year) * 12 + end.month - start.month
    offsets = sequence(lit(0), lit(months), lit(1))
    return transform(
        offsets, lambda offset: add_months(lit(start.replace(day=1)), offset)
    )


def seconds_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 to a ``timestamp_ntz``. Unix seconds yield UTC time."""
    return wall_clock_literal(_EPOCH) + seconds.cast("interval second")


def _to_wall_seconds(wall_time: Column) -> Column:
    return (wall_time - wall_clock_literal(_EPOCH)).cast("long")


def _wall_to_unix_seconds(wall_seconds: Column) -> Column:
    return F.unix_seconds(
        to_utc_timestamp(timestamp_seconds(wall_seconds), MARKET_ZONE)
    )


def _unix_to_wall_seconds(unix_seconds: Column) -> Column:
    return F.unix_seconds(
        from_utc_timestamp(timestamp_seconds(unix_seconds), MARKET_ZONE)
    )


def market_hour_to_unix_seconds(hour_start: Column, flag: Column) -> Column:
    """Return the start of a market hour in Unix seconds, or null if the hour does not exist.

    The result is null for the hour skipped when DST starts, and for flag 1 on a non-repeated hour.
    """
    wall_seconds = _to_wall_seconds(hour_start)
    unix_seconds = (
        _wall_to_unix_seconds(wall_seconds) + flag.cast("long") * SECONDS_PER_HOUR
    )
    return when(_unix_to_wall_seconds(unix_seconds) == wall_seconds, unix_seconds)


def unix_seconds_to_market_time(unix_seconds: Column) -> Column:
    """Convert Unix seconds to a ``timestamp_ntz`` in market time."""
    return seconds_to_timestamp_ntz(_unix_to_wall_seconds(unix_seconds))


def repeated_hour_flag(unix_seconds: Column) -> Column:
    """Return 1 if ``unix_seconds`` falls in the second occurrence of a repeated hour, else 0."""
    return (
        _wall_to_unix_seconds(_unix_to_wall_seconds(unix_seconds)) != unix_seconds
    ).cast("int")


def elapsed_hours_between(start_day: Column, end_day: Column) -> Column:
    """Return the elapsed hours between two midnights: 23, 24 or 25 for consecutive days."""
    start, end = (
        _wall_to_unix_seconds(_to_wall_seconds(start_of_day(day)))
        for day in (start_day, end_day)
    )
    return floor((end - start) / SECONDS_PER_HOUR)
