"""Parse report fields into typed values. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    nullifzero,
    replace,
    rint,
    substring_index,
    when,
)

from wattbook.functions.clock import start_of_day

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DELIVERY_DAY_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
# Zero-padded hours 01-24, followed by unpadded hours 1-9.
_VALID_HOUR_STRINGS = ",".join([*(f"{hour:02}" for hour in range(1, 25)), *"123456789"])


def parse_numeric_cell(cell: Column, sql_type: str) -> Column:
    """Parse a CSV cell as ``double``, ``int`` or ``long``. Unlike a plain cast, reject ``1d``."""
    number = when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))
    if sql_type == "double":
        return number
    integer_value = when(number == rint(number), number.try_cast(sql_type))
    return coalesce(cell.try_cast(sql_type), integer_value)


def parse_delivery_day(text: Column) -> Column:
    """Parse a month/day/year string, with or without zero padding, as a date."""
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_month_day = concat_ws("-", substring_index(text, "/", -1), month_day)
    return when(text.rlike(_DELIVERY_DAY_PATTERN), year_month_day.try_cast("date"))


def to_hour_beginning(hour_ending: Column) -> Column:
    """Convert hour ending (1 to 24) to hour beginning (0 to 23)."""
    return when(hour_ending.between(1, 24), hour_ending) - 1


def parse_hour_beginning(hour_ending: Column) -> Column:
    """Parse hour ending (``01:00`` to ``24:00``) as hour beginning (0 to 23), ignoring minutes."""
    position = find_in_set(
        substring_index(hour_ending, ":", 1), lit(_VALID_HOUR_STRINGS)
    )
    return (nullifzero(position) - 1) % 24


def delivery_timestamp(day: Column, hour_beginning: Column) -> Column:
    """Return the wall-clock start of an hour on ``day``, even if it falls in a DST gap."""
    return start_of_day(day) + hour_beginning.cast("interval hour")


def parse_dst_flag(dst_flag: Column) -> Column:
    """Map ``N`` to 0 and ``Y`` (the second occurrence of a repeated hour) to 1."""
    return when(dst_flag == "N", 0).when(dst_flag == "Y", 1)
