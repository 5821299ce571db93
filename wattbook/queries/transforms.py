"""Queries that transform loaded report rows into hourly prices and merge them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattbook.feeds import ANCILLARY_CURVES, AS, DAM, RTM
from wattbook.operators import revisions, transforms
from wattbook.operators.series import (
    as_prices,
    dam_prices,
    filter_by_curves,
    round_prices,
    rtm_prices,
)
from wattbook.plans.current_prices import CurrentPrices
from wattbook.queries.workspace import price_table
from wattbook.scratch import create_scratch_folder
from wattbook.sources.dataset import Dataset


def dam_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform day-ahead rows into hourly node prices."""
    rows = Dataset(spark, data_dir).loaded(DAM).drop("report_id", "received_at")
    return rows.transform(transforms.transform_dam)


def as_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ancillary rows into complete hours with one column per curve."""
    return Dataset(spark, data_dir).loaded(AS).transform(transforms.transform_as)


def as_transform_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ancillary rows into complete hours with one column per service in the data."""
    return (
        Dataset(spark, data_dir)
        .loaded(AS)
        .transform(transforms.transform_as_all_services)
    )


def rtm_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate real-time intervals to a mean price per node and hour."""
    rows = Dataset(spark, data_dir).loaded(RTM).drop("report_id")
    return rows.transform(transforms.transform_rtm)


def dam_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loaded day-ahead rows into the price table and return its day-ahead prices."""
    dataset = Dataset(spark, data_dir)
    table = price_table(dataset)
    table.merge(dam_prices(dataset.readings(DAM)), exact=True)
    return filter_by_curves(table.read(), [DAM.name])


def as_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loaded ancillary rows into the price table and return its ancillary prices."""
    dataset = Dataset(spark, data_dir)
    table = price_table(dataset)
    table.merge(as_prices(dataset.readings(AS)))
    return round_prices(filter_by_curves(table.read(), ANCILLARY_CURVES))


def rtm_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hourly real-time means into the price table and return its real-time prices."""
    dataset = Dataset(spark, data_dir)
    table = price_table(dataset)
    table.merge(rtm_prices(dataset.readings(RTM)))
    return round_prices(filter_by_curves(table.read(), [RTM.name]))


def dam_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert day-ahead rows and return the current price and upsert action per node and hour."""
    dataset = Dataset(spark, data_dir)
    table = CurrentPrices(spark, create_scratch_folder(spark))
    table.seed(dataset.stored_prices())
    table.upsert(dataset.readings(DAM))
    return table.read().drop("calendar_month")


def rtm_corrected_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly real-time means from the latest version of each interval."""
    return revisions.corrected_hourly_means(Dataset(spark, data_dir).readings(RTM))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each day-ahead price with its validity period (SCD Type 2)."""
    return revisions.build_price_history(Dataset(spark, data_dir).readings(DAM))


def rtm_known_at_dam_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest real-time price per node as of each day-ahead report's arrival."""
    dataset = Dataset(spark, data_dir)
    asof_prices = revisions.rtm_prices_asof(
        dataset.readings(DAM), dataset.readings(RTM)
    )
    return asof_prices.withColumnRenamed("received_at", "dam_received_at")
