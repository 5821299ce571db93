"""Long-format price table shared by all feeds: one row per series, month, hour and price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, when, zeroifnull

from wattbook.feeds import (
    ANCILLARY_CURVES,
    AS,
    DAM,
    ENERGY_CURVES,
    FEEDS,
    FLAG_COLUMN,
    HOUR_KEYS,
    NODE_KEYS,
    PRICE_COLUMNS,
    RTM,
    SERIES_KEYS,
    SERVICE_HUBS,
    STORED_HOUR_KEYS,
    Feed,
)
from wattbook.functions.clock import (
    SECONDS_PER_HOUR,
    market_hour_to_unix_seconds,
    format_year_month,
)
from wattbook.functions.prices import is_priced, mean_price, round_price
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import repartition_by_row_count, tasks_for
from wattbook.operators.transforms import as_hours, hourly_means


def with_partition_month(df: DataFrame) -> DataFrame:
    """Add ``year_month``, derived from the report's partition date, not the delivery hour."""
    return df.withColumn("year_month", format_year_month(col("partition_date")))


def unpivot_curves(hours: DataFrame) -> DataFrame:
    """Unpivot wide ancillary hours to one row per curve, keeping null prices."""
    id_columns = [name for name in hours.columns if name not in ANCILLARY_CURVES]
    return hours.unpivot(id_columns, list(ANCILLARY_CURVES), "curve", "price")


def fan_out_hubs(df: DataFrame, hubs: Sequence[str] = SERVICE_HUBS) -> DataFrame:
    """Explode market-wide rows to one row per hub, with the hub in ``node``."""
    return df.withColumn("node", explode(lit(list(hubs))))


def _dam_hours(readings: DataFrame) -> DataFrame:
    return (
        with_partition_month(readings)
        .select(*NODE_KEYS, "year_month", *HOUR_KEYS, "price")
        .distinct()
    )


def _ancillary_hours(readings: DataFrame) -> DataFrame:
    return with_partition_month(as_hours(readings)).drop("partition_date")


def _rtm_hours(readings: DataFrame) -> DataFrame:
    return hourly_means(with_partition_month(readings), [*NODE_KEYS, "year_month"])


def to_feed_hours(readings: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Reduce the readings of ``feeds`` to compact hourly rows that `to_price_rows` expands cheaply.

    Energy rows are deduplicated. Ancillary rows stay wide: one per hour, with a column per curve.
    """
    transforms = {DAM: _dam_hours, AS: _ancillary_hours, RTM: _rtm_hours}
    return stack(
        transforms[feed](_filter_by_feed(readings, feed)).withColumn(
            "feed", lit(feed.name)
        )
        for feed in feeds
    )


def _filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(col("feed") == feed.name)


def _feed_to_price_rows(hours: DataFrame, feed: Feed) -> DataFrame:
    if feed == AS:
        prices = fan_out_hubs(unpivot_curves(hours.drop("price")))
    else:
        prices = hours.withColumn("curve", lit(feed.name))
    return prices.withColumnRenamed("date", "hour_start").select(*PRICE_COLUMNS)


def to_price_rows(
    hours: DataFrame, feeds: Sequence[Feed] = FEEDS, n_rows: int = 0
) -> DataFrame:
    """Expand the output of `to_feed_hours` into price rows.

    If the output row count ``n_rows`` needs more than one task per core, the ancillary hours are
    repartitioned before each is exploded into twenty rows.
    """
    by_feed = {feed: _filter_by_feed(hours, feed) for feed in feeds}
    spark = hours.sparkSession
    if AS in by_feed and tasks_for(spark, n_rows) > tasks_for(spark, 0):
        by_feed[AS] = repartition_by_row_count(
            by_feed[AS], "iso", "year_month", n_rows=n_rows
        )
    return stack(_feed_to_price_rows(by_feed[feed], feed) for feed in feeds)


def count_price_rows(hours: DataFrame) -> int:
    """Count the rows that `to_price_rows` would produce, without exploding ``hours``."""
    rows_per_hour = when(
        col("feed") == AS.name, len(ANCILLARY_CURVES) * len(SERVICE_HUBS)
    )
    return hours.agg(zeroifnull(F.sum(rows_per_hour.otherwise(1)))).first()[0]


def get_series_months(hours: DataFrame) -> DataFrame:
    """Return the series and months in `to_feed_hours` output, without exploding every hour."""
    node = (
        col("node")
        if "node" in hours.columns
        else lit(None).cast("string").alias("node")
    )
    return with_series(hours.select("feed", "iso", node, "year_month").distinct())


def with_series(df: DataFrame) -> DataFrame:
    """Explode each (``feed``, ``node``) row into the (``curve``, ``node``) series it maps to."""
    is_ancillary = col("feed") == AS.name
    curves = when(is_ancillary, lit(list(ANCILLARY_CURVES))).otherwise(array("feed"))
    nodes = when(is_ancillary, lit(list(SERVICE_HUBS))).otherwise(array("node"))
    return df.withColumn("curve", explode(curves)).withColumn("node", explode(nodes))


def dam_prices(readings: DataFrame) -> DataFrame:
    """Convert day-ahead readings to price rows without aggregating or deduplicating them."""
    return _feed_to_price_rows(with_partition_month(readings), DAM)


def as_prices(readings: DataFrame) -> DataFrame:
    """Convert ancillary readings to price rows: four curves at five hubs per complete hour."""
    return _feed_to_price_rows(_ancillary_hours(readings), AS)


def rtm_prices(readings: DataFrame) -> DataFrame:
    """Convert real-time readings to price rows, averaging each hour across a month's reports."""
    return _feed_to_price_rows(_rtm_hours(readings), RTM)


def to_prices(readings: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Convert readings to price rows with each feed's transform, and union the results."""
    transforms = {DAM: dam_prices, AS: as_prices, RTM: rtm_prices}
    return stack(transforms[feed](_filter_by_feed(readings, feed)) for feed in feeds)


def round_prices(df: DataFrame) -> DataFrame:
    """Round ``price`` to six decimals."""
    return df.withColumn("price", round_price(col("price")))


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Keep the rows with a finite price."""
    return prices.filter(is_priced(col("price")))


def filter_by_curves(prices: DataFrame, curves: Sequence[str]) -> DataFrame:
    """Keep the price rows of the given curves."""
    return prices.filter(col("curve").isin(*curves))


def pivot_curves(
    prices: DataFrame, keys: Sequence[str], curves: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with a column per curve holding its maximum price or null."""
    columns = (
        F.max(when(col("curve") == name, col("price"))).alias(name) for name in curves
    )
    return prices.groupBy(*keys).agg(*columns)


def mean_per_hour(
    prices: DataFrame, partition_by: Sequence[str] = (), n_rows: int | None = None
) -> DataFrame:
    """Average the distinct prices of each series and hour, rounded to six decimals.

    ``partition_by`` names the series or hour columns to repartition on, so that the next step
    can reuse this shuffle. See `repartition_by_row_count` for ``n_rows``.
    """
    df = filter_finite_prices(prices).select(*SERIES_KEYS, *STORED_HOUR_KEYS, "price")
    deduped = repartition_by_row_count(
        df, *(partition_by or df.columns), n_rows=n_rows
    ).distinct()
    means = deduped.groupBy(*SERIES_KEYS, *STORED_HOUR_KEYS).agg(
        mean_price(col("price")).alias("price")
    )
    return round_prices(means)


def max_per_hour(prices: DataFrame) -> DataFrame:
    """Return the maximum finite price of each series and hour."""
    df = repartition_by_row_count(filter_finite_prices(prices), *SERIES_KEYS)
    return df.groupBy(*SERIES_KEYS, *STORED_HOUR_KEYS).agg(
        F.max("price").alias("price")
    )


def energy_hours(prices: DataFrame) -> DataFrame:
    """Return the maximum ``dam`` and ``rtm`` price per node and hour; one of them may be null."""
    energy_prices = filter_finite_prices(filter_by_curves(prices, ENERGY_CURVES))
    return pivot_curves(energy_prices, [*NODE_KEYS, *STORED_HOUR_KEYS], ENERGY_CURVES)


def filter_valid_hours(hourly: DataFrame) -> DataFrame:
    """Keep the hours that exist in market time and add ``hour_no``, the hours since the epoch."""
    unix_seconds = market_hour_to_unix_seconds(col("hour_start"), col(FLAG_COLUMN))
    numbered = hourly.withColumn("hour_no", floor(unix_seconds / SECONDS_PER_HOUR))
    return numbered.filter(col("hour_no").isNotNull())
