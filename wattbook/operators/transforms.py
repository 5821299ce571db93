"""Per-feed transforms from readings to hourly prices.

``transform_dam``, ``transform_as`` and ``transform_rtm`` take a feed's source columns, named as
in a file header or a loaded table, and can be passed to ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, when
from pyspark.sql.types import NumericType

from wattbook.feeds import (
    AS,
    DAM,
    FLAG_COLUMN,
    HOUR_KEYS,
    MARKET_DAY_KEYS,
    RTM,
    SERVICE_CURVES,
    Feed,
)
from wattbook.functions.prices import is_priced, mean_price, round_price
from wattbook.operators.columns import (
    MAX_COLUMNS,
    collect_column_specs,
    drop_nulls,
    quoted,
    make_unique_names,
)
from wattbook.operators.rows import to_raw_layout, to_readings, parse_valid_rows


def _finite_or_null(value: Column) -> Column:
    return when(is_priced(value), value.cast("double"))


def hourly_means(
    readings: DataFrame, by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Average ``price`` per hour and ``by`` columns, rounded to six decimals.

    Duplicate readings are included, and a partial hour is averaged over the readings it has. The
    numeric columns in ``also`` are averaged too, each over its finite values.
    """
    means = readings.groupBy(*by, *HOUR_KEYS).agg(
        mean_price(col("price")).alias("price"),
        *(mean_price(_finite_or_null(quoted(name))).alias(name) for name in also),
    )
    return means.withColumns(
        {name: round_price(quoted(name)) for name in ("price", *also)}
    )


def filter_complete_hours(
    service_means: DataFrame, day: Sequence[str] = MARKET_DAY_KEYS
) -> DataFrame:
    """Keep the hours that have a price for every service priced on that day.

    Unknown services count too, and a service that is absent all day is not required. The input
    has one row per hour and service, so window partitions stay small even if reports are resent.
    """
    day_window = Window.partitionBy(*day)
    return (
        service_means.withColumn(
            "rank", dense_rank().over(day_window.orderBy("ancillary_type"))
        )
        .withColumn("required", F.max("rank").over(day_window))
        .withColumn("present", count("*").over(Window.partitionBy(*day, *HOUR_KEYS)))
        .filter(col("present") == col("required"))
        .drop("rank", "required", "present")
    )


def pivot_services(
    service_means: DataFrame,
    columns: Mapping[str, str] = SERVICE_CURVES,
    day: Sequence[str] = MARKET_DAY_KEYS,
) -> DataFrame:
    """Pivot to one row per hour, with a price column for each service code in ``columns``."""
    price_columns = [
        F.max(when(col("ancillary_type") == code, col("price"))).alias(name)
        for code, name in columns.items()
    ]
    if not price_columns:
        return service_means.select(*day, *HOUR_KEYS).distinct()
    return service_means.groupBy(*day, *HOUR_KEYS).agg(*price_columns)


def dam_hours(readings: DataFrame, keep: Sequence[str] = MARKET_DAY_KEYS) -> DataFrame:
    """Select hourly node prices from day-ahead readings, without averaging or deduplicating."""
    return readings.select(
        *map(quoted, keep), "date", "node", col("price").alias("dam"), FLAG_COLUMN
    )


def as_hours(readings: DataFrame, day: Sequence[str] = MARKET_DAY_KEYS) -> DataFrame:
    """Aggregate ancillary readings to complete hours, with a column for each of the four curves."""
    means = hourly_means(readings, [*day, "ancillary_type"])
    return pivot_services(filter_complete_hours(means, day), day=day)


def _alias_extra_columns(
    rows: DataFrame, feed: Feed
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows in the raw layout and a mapping from each non-feed column to its alias.

    The temporary aliases keep the caller's columns from colliding with those a transform uses.
    """
    feed_columns = {
        field.loaded for field in feed.fields if field.header not in rows.columns
    }
    feed_columns.update(feed.headers)
    aliases = {
        name: f"extra_{i}"
        for i, name in enumerate(rows.columns)
        if name not in feed_columns
    }
    renamed = rows.toDF(*(aliases.get(name, name) for name in rows.columns))
    return to_raw_layout(renamed, feed), aliases


def _restore_column_names(result: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Restore the original names of aliased columns, adding a number on a name collision."""
    originals = {
        alias: name for name, alias in aliases.items() if alias in result.columns
    }
    names = make_unique_names(
        originals.values(), taken=set(result.columns) - originals.keys()
    )
    return result.toDF(
        *(
            names[originals[name]] if name in originals else name
            for name in result.columns
        )
    )


def _resolve_key_columns(
    aliases: Mapping[str, str], requested: Sequence[str] | None, defaults: Sequence[str]
) -> list[str]:
    """Return the aliases of the ``requested`` columns or, if None, of the ``defaults`` present."""
    names = (
        [name for name in defaults if name in aliases]
        if requested is None
        else requested
    )
    return [aliases[name] for name in names]


def transform_dam(rows: DataFrame, *, strict: bool = False) -> DataFrame:
    """Transform day-ahead report rows into hourly node prices.

    Non-feed columns pass through, and rows with a missing value in any column are dropped.
    """
    raw, aliases = _alias_extra_columns(rows, DAM)
    hours = dam_hours(to_readings(raw, strict=strict), keep=list(aliases.values()))
    return _restore_column_names(
        drop_nulls(hours, but=(*HOUR_KEYS, "node", DAM.name)), aliases
    )


def transform_as(
    rows: DataFrame, *, day: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Transform ancillary report rows into one row per complete hour.

    ``day`` names the columns that identify a day. It defaults to whichever of ``iso`` and
    ``partition_date`` are present. Without any, the rows are treated as a single day's report.
    """
    raw, aliases = _alias_extra_columns(rows, AS)
    hours = as_hours(
        to_readings(raw, strict=strict),
        _resolve_key_columns(aliases, day, MARKET_DAY_KEYS),
    )
    return _restore_column_names(hours, aliases)


def transform_as_all_services(
    rows: DataFrame,
    *,
    day: Sequence[str] | None = None,
    strict: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Like `transform_as`, with an additional column for every other service code found.

    Each such column is named after its code, with a number added on a name collision. Raises an
    error if there are more than ``max_columns`` codes.
    """
    raw, aliases = _alias_extra_columns(rows, AS)
    readings, day = to_readings(raw, strict=strict), _resolve_key_columns(
        aliases, day, MARKET_DAY_KEYS
    )
    services = collect_column_specs(
        readings.select("ancillary_type").distinct(), max_columns
    )
    extra_codes = sorted(
        {row.ancillary_type for row in services} - SERVICE_CURVES.keys()
    )
    day_columns = [name for name, alias in aliases.items() if alias in day]
    names = make_unique_names(
        extra_codes, taken=[*day, *day_columns, *HOUR_KEYS, *SERVICE_CURVES.values()]
    )
    means = hourly_means(readings, [*day, "ancillary_type"])
    hours = pivot_services(
        filter_complete_hours(means, day), {**SERVICE_CURVES, **names}, day
    )
    return _restore_column_names(hours, aliases)


def transform_rtm(
    rows: DataFrame, *, by: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Aggregate real-time interval rows to one mean price per node, hour and ``by`` columns.

    ``by`` defaults to ``iso`` if present. Every other numeric non-feed column is averaged too,
    over all valid rows, and hours with any missing mean are dropped.
    """
    raw, aliases = _alias_extra_columns(rows, RTM)
    by = _resolve_key_columns(aliases, by, ["iso"])
    extra_fields = (raw.schema[name] for name in aliases.values() if name not in by)
    measures = [
        field.name for field in extra_fields if isinstance(field.dataType, NumericType)
    ]
    valid_rows = parse_valid_rows(raw, strict=strict).withColumn(
        "price", _finite_or_null(col("price"))
    )
    means = hourly_means(valid_rows, [*by, "node"], measures).dropna(
        subset=["price", *measures]
    )
    hours = means.select(
        *by, "node", FLAG_COLUMN, col("price").alias(RTM.name), "date", *measures
    )
    return _restore_column_names(hours, aliases)
