"""Data quality checks for the loaded feeds and the stored price table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattbook.audits import feeds, series
from wattbook.feeds import AS, DAM, RTM
from wattbook.operators.rows import parse_valid_rows
from wattbook.plans.landing import quarantine_rows
from wattbook.plans.maintenance import repartition_by_calendar_month
from wattbook.queries.workspace import price_table
from wattbook.scratch import create_scratch_folder
from wattbook.sources.dataset import Dataset

LAST_LOADED_DAY = date(2023, 3, 31)
LAST_STORED_DAY = date(2022, 12, 31)
CHECK_TIME = datetime(2022, 11, 9, 8)


def daily_partition_coverage(
    spark: SparkSession, data_dir: str, last: date = LAST_LOADED_DAY
) -> DataFrame:
    """Return the load status for each market, feed and day."""
    return feeds.compute_daily_coverage(Dataset(spark, data_dir).raw(), last)


def raw_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that the transforms drop and return them with rejection reasons."""
    return quarantine_rows(Dataset(spark, data_dir).raw(), create_scratch_folder(spark))


def as_incomplete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ancillary services missing from each incomplete hour."""
    return feeds.find_incomplete_service_hours(
        parse_valid_rows(Dataset(spark, data_dir).raw(AS))
    )


def rtm_interval_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and misnumbered real-time intervals per node and day."""
    return feeds.compute_interval_completeness(Dataset(spark, data_dir).readings(RTM))


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery day's hours and DST flags against the market time zone."""
    return feeds.audit_clock_hours(parse_valid_rows(Dataset(spark, data_dir).raw()))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows that missed their nightly run, per delivery day."""
    return feeds.find_late_arrivals(Dataset(spark, data_dir).readings())


def node_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes added or removed between a market's consecutive day-ahead reports."""
    return feeds.find_node_changes(parse_valid_rows(Dataset(spark, data_dir).raw(DAM)))


def monthly_partition_coverage(
    spark: SparkSession, data_dir: str, last: date = LAST_STORED_DAY
) -> DataFrame:
    """Count the hours with a price for each stored series and month."""
    return series.compute_monthly_coverage(
        Dataset(spark, data_dir).stored_prices(), last
    )


def freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Measure how far each stored series lags behind the most recent midnight at ``as_of``."""
    return series.check_freshness(Dataset(spark, data_dir).stored_prices(), as_of)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing hours within each stored series."""
    return series.find_gaps(Dataset(spark, data_dir).stored_prices())


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hours with more than one distinct price."""
    return series.find_price_conflicts(Dataset(spark, data_dir).stored_prices())


def as_hub_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ancillary prices match across the five hubs."""
    return series.check_hub_consistency(Dataset(spark, data_dir).stored_prices())


def refile_by_delivery_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition stored rows by delivery month and count the moved rows per series and month."""
    return repartition_by_calendar_month(price_table(Dataset(spark, data_dir)))
