"""Hedge effectiveness metrics: node-to-hub basis and real-time vs. day-ahead hedge ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from wattbook.feeds import ENERGY_CURVES, NODE_KEYS, SERIES_KEYS, STORED_HOUR_KEYS
from wattbook.functions.clock import format_year_month
from wattbook.operators.series import energy_hours, mean_per_hour, filter_by_curves

HUB_PREFIX = "HB_"
MIN_HOURS = 24


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def compute_hub_basis(prices: DataFrame) -> DataFrame:
    """Compute the monthly mean basis and correlation between each node and each hub in its market.

    The join key includes the hour, which spreads a large market across partitions, and the
    joined rows are partially aggregated before the shuffle.
    """
    energy = filter_by_curves(prices, ENERGY_CURVES)
    is_hub = col("node").startswith(HUB_PREFIX)
    join_keys = [*STORED_HOUR_KEYS, "curve", "iso"]
    n_rows = energy.count()
    hubs = (
        mean_per_hour(energy.filter(is_hub), join_keys, n_rows)
        .withColumnsRenamed({"node": "hub", "price": "hub_price"})
        .withColumn("calendar_month", format_year_month(col("hour_start")))
    )
    correlation = try_divide(
        covar_pop("price", "hub_price"), stddev_pop("price") * stddev_pop("hub_price")
    )
    has_valid_correlation = (
        (count("*") >= MIN_HOURS) & _has_variance("price") & _has_variance("hub_price")
    )
    return (
        mean_per_hour(energy.filter(~is_hub), join_keys, n_rows)
        .join(hubs.hint("merge"), join_keys)
        .groupBy(*SERIES_KEYS, "hub", "calendar_month")
        .agg(
            count("*").alias("n_hours"),
            avg(col("price") - col("hub_price")).alias("mean_basis"),
            when(has_valid_correlation, correlation).alias("correlation"),
        )
    )


def compute_hedge_ratios(prices: DataFrame) -> DataFrame:
    """Regress real-time on day-ahead price (OLS) for each node with enough hours and variance."""
    regressions = (
        energy_hours(prices)
        .dropna(subset=list(ENERGY_CURVES))
        .groupBy(*NODE_KEYS)
        .agg(
            count("*").alias("n_hours"),
            regr_slope("rtm", "dam").alias("slope"),
            regr_intercept("rtm", "dam").alias("intercept"),
            when(_has_variance("rtm"), regr_r2("rtm", "dam")).alias("r2"),
            _has_variance("dam").alias("has_slope"),
        )
    )
    return regressions.filter(col("has_slope") & (col("n_hours") >= MIN_HOURS)).drop(
        "has_slope"
    )
