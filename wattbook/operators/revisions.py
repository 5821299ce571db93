"""Price revisions in arrival order: corrections, version history and point-in-time views.

These functions expect readings with their report's arrival time in ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lag, lead, row_number, struct

from wattbook.feeds import FLAG_COLUMN, HOUR_KEYS, NODE_KEYS
from wattbook.functions.prices import mean_price, round_price
from wattbook.operators.asof import asof_max

INTERVALS_PER_HOUR = 4


def has_valid_interval() -> Column:
    """Return whether a real-time row's interval is one of the hour's four 15-minute intervals."""
    return col("delivery_interval").between(1, INTERVALS_PER_HOUR)


def recency_order() -> Column:
    """Return a sort key that orders real-time readings by delivery interval before arrival time."""
    return struct(*HOUR_KEYS, "delivery_interval", "received_at", "price")


def get_latest_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last received reading and ``n_rows`` per key, breaking ties by highest price."""
    latest = readings.groupBy(*keys).agg(
        F.max(struct("received_at", "price")).alias("latest"),
        count("*").alias("n_rows"),
    )
    return latest.select(*keys, "latest.received_at", "latest.price", "n_rows")


def corrected_hourly_means(rtm_readings: DataFrame) -> DataFrame:
    """Compute hourly mean real-time prices using only the latest version of each interval."""
    intervals = get_latest_readings(
        rtm_readings.filter(has_valid_interval()),
        [*HOUR_KEYS, *NODE_KEYS, "delivery_interval"],
    )
    hourly_means = intervals.groupBy(*NODE_KEYS, *HOUR_KEYS).agg(
        mean_price(col("price")).alias("rtm"),
        count("*").alias("n_intervals"),
        F.sum(col("n_rows") - 1).alias("n_superseded"),
    )
    return hourly_means.withColumn("rtm", round_price(col("rtm")))


def _drop_resends(arrivals: DataFrame, window: WindowSpec) -> DataFrame:
    is_resend = col("price").eqNullSafe(lag("price").over(window))
    return (
        arrivals.withColumn("is_resend", is_resend)
        .filter(~col("is_resend"))
        .drop("is_resend")
    )


def build_price_history(dam_readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per node and hour, with each version's validity period.

    If prices arrive at the same time, the highest is kept. Resending the current price does not
    create a version. Resends are first deduplicated within each arrival hour, so that no single
    task has to sort all the resends of a hot key.
    """
    arrivals = dam_readings.groupBy(*NODE_KEYS, *HOUR_KEYS, "received_at").agg(
        F.max("price").alias("price")
    )
    history_window = Window.partitionBy(*HOUR_KEYS, *NODE_KEYS).orderBy("received_at")
    arrival_hour = (col("received_at").cast("date"), hour("received_at"))
    arrival_hour_window = Window.partitionBy(
        *HOUR_KEYS, *NODE_KEYS, *arrival_hour
    ).orderBy("received_at")
    changes = _drop_resends(
        _drop_resends(arrivals, arrival_hour_window), history_window
    )
    return changes.select(
        *NODE_KEYS,
        *HOUR_KEYS,
        row_number().over(history_window).alias("version"),
        "price",
        col("received_at").alias("valid_from"),
        lead("received_at").over(history_window).alias("valid_to"),
    )


def rtm_prices_asof(arrivals: DataFrame, rtm_readings: DataFrame) -> DataFrame:
    """Return each node's latest real-time price as of each ``received_at`` in ``arrivals``."""
    candidates = rtm_readings.filter(has_valid_interval())
    return asof_max(
        arrivals, candidates, NODE_KEYS, "received_at", recency_order()
    ).select(
        *NODE_KEYS,
        "received_at",
        col("known.date").alias("rtm_date"),
        f"known.{FLAG_COLUMN}",
        "known.delivery_interval",
        col("known.price").alias("rtm"),
    )
