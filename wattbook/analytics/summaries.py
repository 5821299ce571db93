"""Wide-format price tables and price aggregates by trading block and calendar period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    row_number,
    struct,
    substring_index,
    weekday,
    when,
)

from wattbook.feeds import (
    ANCILLARY_CURVES,
    ENERGY_CURVES,
    HOUR_KEYS,
    NODE_KEYS,
    SERIES_KEYS,
    SERVICE_HUBS,
    STORED_HOUR_KEYS,
)
from wattbook.functions.clock import format_year_month
from wattbook.functions.prices import mean_price, round_price
from wattbook.operators.series import (
    pivot_curves,
    max_per_hour,
    mean_per_hour,
    filter_by_curves,
)

# The peak block is the hours beginning 06:00 to 21:00.
PEAK_HOURS = (6, 21)
_SATURDAY = 5


def build_price_matrix(
    prices: DataFrame, service_hub: str = SERVICE_HUBS[0]
) -> DataFrame:
    """Pivot to one row per node-hour with two energy prices and the market's four ancillary prices."""
    market_hour_keys = ["iso", *STORED_HOUR_KEYS]
    energy = filter_by_curves(prices, ENERGY_CURVES)
    ancillary = filter_by_curves(prices, ANCILLARY_CURVES).filter(
        col("node") == service_hub
    )
    # Co-partition both sides so the join needs no additional shuffle.
    n_rows = energy.union(ancillary).count()
    energy, ancillary = (
        mean_per_hour(df, market_hour_keys, n_rows) for df in (energy, ancillary)
    )
    return (
        pivot_curves(energy, [*NODE_KEYS, *STORED_HOUR_KEYS], ENERGY_CURVES)
        .join(
            pivot_curves(ancillary, market_hour_keys, ANCILLARY_CURVES),
            market_hour_keys,
            "left",
        )
        .select(
            *NODE_KEYS,
            *STORED_HOUR_KEYS,
            *ENERGY_CURVES,
            "regup",
            "regdown",
            "spin",
            "nonspin",
        )
    )


def compute_daily_spread(readings: DataFrame) -> DataFrame:
    """Compute the real-time minus day-ahead spread per node and day, over hours with both prices.

    ``readings`` contains both feeds, so a conditional aggregation aligns them without a join.
    """

    def mean_feed_price(feed: str) -> Column:
        return mean_price(when(col("feed") == feed, col("price"))).alias(feed)

    spread = col("rtm") - col("dam")
    hourly_prices = (
        readings.groupBy(*NODE_KEYS, *HOUR_KEYS)
        .agg(*map(mean_feed_price, ENERGY_CURVES))
        .dropna()
    )
    return hourly_prices.groupBy(
        *NODE_KEYS, col("date").cast("date").alias("delivery_day")
    ).agg(
        count("*").alias("n_hours"),
        avg("dam").alias("mean_dam"),
        avg("rtm").alias("mean_rtm"),
        avg(F.abs(spread)).alias("mean_abs_spread"),
        round_price(F.min(spread)).alias("min_spread"),
        round_price(F.max(spread)).alias("max_spread"),
    )


def compute_block_averages(prices: DataFrame) -> DataFrame:
    """Compute each series' monthly mean by trading block: weekday peak, weekend peak and night."""
    hour_start = col("hour_start")
    block = (
        when(~hour(hour_start).between(*PEAK_HOURS), "night")
        .when(weekday(hour_start.cast("date")) < _SATURDAY, "weekday_peak")
        .otherwise("weekend_peak")
    )
    return (
        mean_per_hour(prices, SERIES_KEYS)
        .groupBy(
            *SERIES_KEYS,
            format_year_month(hour_start).alias("calendar_month"),
            block.alias("block"),
        )
        .agg(count("*").alias("n_hours"), avg("price").alias("mean_price"))
    )


def compute_calendar_rollup(prices: DataFrame) -> DataFrame:
    """Aggregate each series by day once, then roll the daily results up to month and year."""
    daily_stats = (
        mean_per_hour(prices, SERIES_KEYS)
        .groupBy(*SERIES_KEYS, col("hour_start").cast("date").alias("day"))
        .agg(
            count("*").alias("n_hours"),
            count_if(col("price") < 0).alias("negative_hours"),
            F.sum("price").alias("total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    day = col("day").cast("string")
    periods = [
        struct(
            lit(grain).alias("grain"),
            substring_index(day, "-", n_parts).alias("period"),
        )
        for n_parts, grain in enumerate(("year", "month", "day"), start=1)
    ]
    return (
        daily_stats.select("*", inline(array(*periods)))
        .groupBy(*SERIES_KEYS, "grain", "period")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            F.sum("negative_hours").alias("negative_hours"),
            (F.sum("total") / F.sum("n_hours")).alias("mean_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def get_top_hours(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-priced node-hours per energy curve, market and month.

    Spark applies the limit before shuffling by market, so a large market does not cause skew.
    """
    partition_keys = ("curve", "iso", "calendar_month")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("price"), *STORED_HOUR_KEYS, "node"
    )
    return (
        max_per_hour(filter_by_curves(prices, ENERGY_CURVES))
        .withColumn("calendar_month", format_year_month(col("hour_start")))
        .select(
            *partition_keys,
            row_number().over(rank_window).alias("position"),
            "node",
            *STORED_HOUR_KEYS,
            "price",
        )
        .filter(col("position") <= top_n)
    )
