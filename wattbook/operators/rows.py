"""Parse and validate raw report rows to produce readings.

A row is *valid* if it has a delivery hour, a DST flag and a node or service, and *priced* if its
price is finite. Rows that are both are *readings*; every price in the library comes from them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    explode,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from wattbook.feeds import FLAG_COLUMN, RAW_TYPES, Feed
from wattbook.functions import delivery
from wattbook.functions.prices import is_priced

# Rejection reasons that fail a strict run. A missing name or price is incomplete, not malformed.
MALFORMED_REASONS = ("bad_date", "bad_hour", "bad_flag")

_LOOKUP_DATE_RANGE = (date(2015, 1, 1), date(2035, 1, 1))


def to_raw_layout(df: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's report or table columns to the raw schema. Other columns pass through."""
    rename_map = {
        name: field.raw
        for field in feed.fields
        for name in (field.header, field.loaded)
    }
    feed_cols = set(rename_map.values())
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in RAW_TYPES.items()
        if name not in feed_cols
    }
    return df.withColumnsRenamed(rename_map).withColumns(
        {"feed": lit(feed.name), **missing_cols}
    )


def _with_delivery_day(df: DataFrame) -> DataFrame:
    """Add ``delivery_day``.

    Date parsing would dominate the scan time, so common formats are resolved through a broadcast
    lookup table of under 15,000 rows, and only unmatched values are parsed.
    """
    start, end = _LOOKUP_DATE_RANGE
    day = date_add(lit(start), col("id").cast("int"))
    date_strings = array(date_format(day, "MM/dd/yyyy"), date_format(day, "M/d/yyyy"))
    date_lookup = df.sparkSession.range(0, (end - start).days, numPartitions=1).select(
        day.alias("delivery_day"),
        explode(array_distinct(date_strings)).alias("delivery_date"),
    )
    parsed_day = delivery.parse_delivery_day(col("delivery_date"))
    return df.join(broadcast(date_lookup), "delivery_date", "left").withColumn(
        "delivery_day", coalesce("delivery_day", parsed_day)
    )


def parse_rows(raw_df: DataFrame) -> DataFrame:
    """Add ``delivery_day``, ``hour_beginning``, ``date``, the DST flag and ``name`` to raw rows.

    ``name`` is the node or service. The other columns are null if their source values are malformed.
    """
    hour_beginning = coalesce(
        delivery.to_hour_beginning(col("delivery_hour")),
        delivery.parse_hour_beginning(col("hour_ending")),
    )
    parsed_df = raw_df.withColumns(
        {
            "hour_beginning": hour_beginning,
            FLAG_COLUMN: delivery.parse_dst_flag(col("dst_flag")),
            "name": coalesce("node", "ancillary_type"),
        }
    )
    delivery_start = delivery.delivery_timestamp(
        col("delivery_day"), col("hour_beginning")
    )
    return _with_delivery_day(parsed_df).withColumn("date", delivery_start)


def is_valid() -> Column:
    """Return whether a parsed row has a delivery day, hour, DST flag and node or service."""
    has_day, has_hour, has_flag = (
        col(name).isNotNull()
        for name in ("delivery_day", "hour_beginning", FLAG_COLUMN)
    )
    return has_day & has_hour & has_flag & (col("name") != "")


def is_reading() -> Column:
    """Return whether a parsed row is valid and has a finite price."""
    return is_valid() & is_priced(col("price"))


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed row, or null if it is a reading."""
    return (
        when(col("delivery_day").isNull(), "bad_date")
        .when(col("hour_beginning").isNull(), "bad_hour")
        .when(col(FLAG_COLUMN).isNull(), "bad_flag")
        .when(coalesce("name", lit("")) == "", "no_name")
        .when(~coalesce(is_priced(col("price")), lit(False)), "no_price")
    )


def _parse_and_filter(raw_df: DataFrame, condition: Column, strict: bool) -> DataFrame:
    if strict:
        message = concat_ws(
            " ",
            lit("malformed report row:"),
            rejection_reason(),
            to_json(struct(*RAW_TYPES)),
        )
        condition = when(
            rejection_reason().isin(*MALFORMED_REASONS), raise_error(message)
        ).otherwise(condition)
    return parse_rows(raw_df).filter(condition)


def parse_valid_rows(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse rows in the raw schema and return the valid ones, with or without a price.

    With ``strict``, a malformed date, hour or flag fails the query instead of being skipped.
    """
    return _parse_and_filter(raw_df, is_valid(), strict)


def to_readings(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse rows in the raw schema and return the readings. See `parse_valid_rows` for ``strict``."""
    return _parse_and_filter(raw_df, is_reading(), strict)
