"""Time series analytics in elapsed time: a repeated DST hour counts twice, a skipped one not at all.

Every window here runs over one row per series and hour, so a window partition has under 9,000
rows per year regardless of how many duplicates and corrections are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattbook.feeds import (
    ENERGY_CURVES,
    FLAG_COLUMN,
    NODE_KEYS,
    RTM,
    SERIES_KEYS,
    SPIKE_PRICE,
    STORED_HOUR_KEYS,
)
from wattbook.functions import clock
from wattbook.functions.prices import interpolate
from wattbook.operators.series import (
    max_per_hour,
    mean_per_hour,
    filter_by_curves,
    filter_valid_hours,
)

HOURS_PER_WEEK = 168


def with_utc_start(prices: DataFrame) -> DataFrame:
    """Add the UTC start time of each row's hour, or null if it does not exist in market time."""
    unix_seconds = clock.market_hour_to_unix_seconds(
        col("hour_start"), col(FLAG_COLUMN)
    )
    return prices.withColumn("utc_start", clock.seconds_to_timestamp_ntz(unix_seconds))


def _running_moments(price: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return struct(
        count(price).over(running_window).alias("n"),
        coalesce(avg(price).over(running_window), lit(0.0)).alias("mean"),
        coalesce(var_pop(price).over(running_window), lit(0.0)).alias("variance"),
    )


def compute_rolling_stats(prices: DataFrame, hours: int = HOURS_PER_WEEK) -> DataFrame:
    """Compute each energy series' mean and sample standard deviation over the trailing ``hours``.

    Spark would recompute a sliding frame for every row. Instead, time is split into window-sized
    blocks, so each window is a prefix of the current block plus a suffix of the previous one.
    Both are running aggregates, and their moments combine without catastrophic cancellation.
    """
    current_block = floor(col("hour_no") / hours)
    block_rows = (
        filter_valid_hours(mean_per_hour(filter_by_curves(prices, ENERGY_CURVES)))
        .withColumn("block", explode(array(current_block, current_block + 1)))
        .withColumns(
            {
                "offset": pmod("hour_no", lit(hours)),
                "is_own": col("block") == current_block,
            }
        )
    )
    block_window = Window.partitionBy("block", *SERIES_KEYS)
    is_current_block = col("is_own")
    price = col("price")
    partial_moments = block_rows.withColumns(
        {
            "head": _running_moments(
                when(is_current_block, price), block_window.orderBy("offset")
            ),
            "tail": _running_moments(
                when(~is_current_block, price),
                block_window.orderBy(desc("offset"), is_current_block.desc()),
            ),
        }
    )
    head, tail = col("head"), col("tail")
    n = head.n + tail.n
    delta = tail.mean - head.mean
    sum_of_squares = (
        head.n * head.variance
        + tail.n * tail.variance
        + head.n * tail.n / n * delta * delta
    )
    return partial_moments.filter(is_current_block).select(
        *SERIES_KEYS,
        *STORED_HOUR_KEYS,
        "price",
        n.alias("n_hours"),
        (head.mean + delta * tail.n / n).alias("mean_price"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("stddev_price"),
    )


def find_spike_episodes(prices: DataFrame, threshold: float = SPIKE_PRICE) -> DataFrame:
    """Find runs of consecutive hours in which a node's real-time price is at least ``threshold``."""
    spikes = filter_by_curves(prices, [RTM.name]).filter(col("price") >= threshold)
    # Gaps and islands: hour number minus row number is constant across consecutive hours.
    episode_id = col("hour_no") - row_number().over(
        Window.partitionBy(*NODE_KEYS).orderBy("hour_no")
    )
    return (
        filter_valid_hours(max_per_hour(spikes))
        .withColumn("episode", episode_id)
        .groupBy(*NODE_KEYS, "episode")
        .agg(
            min_by("hour_start", "hour_no").alias("start_hour"),
            min_by(FLAG_COLUMN, "hour_no").alias("start_flag"),
            max_by("hour_start", "hour_no").alias("end_hour"),
            count("*").alias("n_hours"),
            F.max("price").alias("peak_price"),
            avg("price").alias("mean_price"),
        )
        .drop("episode")
    )


def fill_short_gaps(prices: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return one price per series and hour, interpolating gaps of up to ``max_gap_hours``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_no")
    hours_to_next = lead("hour_no").over(series_window) - col("hour_no")
    spans = filter_valid_hours(mean_per_hour(prices, SERIES_KEYS)).withColumns(
        {
            "span": when(hours_to_next <= max_gap_hours + 1, hours_to_next).otherwise(
                1
            ),
            "next_price": lead("price").over(series_window),
        }
    )
    step = col("step")
    unix_seconds = (col("hour_no") + step) * clock.SECONDS_PER_HOUR
    fill_values = {
        "hour_start": clock.unix_seconds_to_market_time(unix_seconds),
        FLAG_COLUMN: clock.repeated_hour_flag(unix_seconds),
        "price": interpolate(col("price"), col("next_price"), step, col("span")),
    }
    return spans.withColumn("step", explode(sequence(lit(0), col("span") - 1))).select(
        *SERIES_KEYS,
        *(
            when(step > 0, fill_value).otherwise(col(name)).alias(name)
            for name, fill_value in fill_values.items()
        ),
        (step > 0).alias("filled"),
    )
