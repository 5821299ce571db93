"""Summaries and models for trading and risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattbook.analytics import (
    battery,
    forecast,
    hedging,
    outliers,
    shapes,
    sketches,
    summaries,
    timeline,
    zones,
)
from wattbook.feeds import DAM, RTM
from wattbook.sources.dataset import Dataset

HOLDOUT_START_DATE = date(2022, 11, 1)


def prices_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices with each hour's start time in UTC."""
    return timeline.with_utc_start(Dataset(spark, data_dir).stored_prices())


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day mean and volatility of each energy series."""
    return timeline.compute_rolling_stats(Dataset(spark, data_dir).stored_prices())


def price_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with a real-time price of at least 100."""
    return timeline.find_spike_episodes(Dataset(spark, data_dir).stored_prices())


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series to one price per hour and interpolate short gaps."""
    return timeline.fill_short_gaps(Dataset(spark, data_dir).stored_prices())


def hourly_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six price curves into one row per node and hour."""
    return summaries.build_price_matrix(Dataset(spark, data_dir).stored_prices())


def dam_rtm_daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the real-time minus day-ahead spread per node and day from the loaded feeds."""
    return summaries.compute_daily_spread(Dataset(spark, data_dir).readings(DAM, RTM))


def peak_offpeak_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean prices for the peak and off-peak trading blocks."""
    return summaries.compute_block_averages(Dataset(spark, data_dir).stored_prices())


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by day, month and year."""
    return summaries.compute_calendar_rollup(Dataset(spark, data_dir).stored_prices())


def top_price_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced node-hours per energy curve, market and month."""
    return summaries.get_top_hours(Dataset(spark, data_dir).stored_prices())


def node_hub_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly basis and correlation between each node and its market's hubs."""
    return hedging.compute_hub_basis(Dataset(spark, data_dir).stored_prices())


def rtm_on_dam_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's hedge ratio by regressing real-time prices on day-ahead prices."""
    return hedging.compute_hedge_ratios(Dataset(spark, data_dir).stored_prices())


def battery_arbitrage_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum arbitrage value of a four-hour battery per node and month."""
    return battery.compute_arbitrage_values(Dataset(spark, data_dir).stored_prices())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of real-time interval prices per node and month."""
    return sketches.estimate_price_quantiles(Dataset(spark, data_dir).readings(RTM))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of nodes and node-hours per feed and month."""
    return sketches.estimate_feed_cardinality(Dataset(spark, data_dir).readings())


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier clipping bounds for real-time prices per node and month."""
    return outliers.clip_outliers(Dataset(spark, data_dir).readings(RTM))


def price_zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each market's nodes into zones with nearly equal day-ahead prices."""
    return zones.compute_price_zones(Dataset(spark, data_dir).stored_prices())


def node_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all nodes into four clusters by the daily profile of their day-ahead prices."""
    return shapes.cluster_daily_profiles(Dataset(spark, data_dir).stored_prices())


def rtm_price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return predicted and actual real-time prices from ``cutoff`` onwards."""
    return forecast.forecast_rtm(Dataset(spark, data_dir).stored_prices(), cutoff)


def rtm_spike_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return real-time spike probabilities and actual labels from ``cutoff`` onwards."""
    return forecast.spike_probabilities(
        Dataset(spark, data_dir).stored_prices(), cutoff
    )
