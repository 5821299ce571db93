"""Jobs that load report files into daily partitions, monthly files and the price table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from wattbook.feeds import (
    AS,
    DAM,
    FEEDS,
    HOUR_KEYS,
    RTM,
    SERIES_MONTH_KEYS,
    STORED_HOUR_KEYS,
    Feed,
)
from wattbook.functions.prices import round_price
from wattbook.operators.manifest import Days, PickRule
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.operators.series import round_prices
from wattbook.plans.backfill import backfill_by_month, backfill_range, rerun_days
from wattbook.plans.daily import publish_stored_days, store_days
from wattbook.plans.publish import publish, publish_last_day
from wattbook.queries.workspace import restore_input_bucket, restore_output_bucket
from wattbook.scratch import create_scratch_folder
from wattbook.sinks.monthly_files import FileMergeResult
from wattbook.sinks.price_table import PriceTable
from wattbook.sources.dataset import Dataset
from wattbook.sources.monthly_files import list_monthly_files, scan_monthly_files
from wattbook.sources.reports import list_reports

RUN_TIME = datetime(2022, 11, 7)
BACKFILL_RANGE = (date(2022, 11, 6), date(2023, 1, 1))
RERUN_DAYS = (
    date(2022, 11, 5),
    date(2022, 12, 1),
    date(2023, 1, 1),
    date(2023, 3, 12),
    date(2023, 6, 1),
)


def _run_daily_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    input_bucket = restore_input_bucket(Dataset(spark, data_dir))
    table, _ = store_days(spark, input_bucket.root, create_scratch_folder(spark), feed)
    return table.read()


def dam_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's day-ahead report as hourly node prices."""
    return _run_daily_load(spark, data_dir, DAM)


def as_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's ancillary-services report, keeping only complete hours."""
    return _run_daily_load(spark, data_dir, AS)


def rtm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's real-time report as typed, untransformed rows."""
    return _run_daily_load(spark, data_dir, RTM)


def _read_written_rows(merge_result: FileMergeResult) -> DataFrame:
    return merge_result.read_back().select(
        "output_key", "position", *HOUR_KEYS, "price"
    )


def _publish(
    spark: SparkSession, data_dir: str, feed: Feed, exact: bool = False
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    run = publish(
        spark,
        restore_input_bucket(dataset).root,
        restore_output_bucket(dataset).root,
        [feed],
        exact=exact,
    )
    return _read_written_rows(run.merge)


def dam_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day-ahead job and return all rows of the monthly files it wrote."""
    return _publish(spark, data_dir, DAM, exact=True)


def as_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ancillary-services job and return all rows of the monthly files it wrote."""
    return round_prices(_publish(spark, data_dir, AS))


def rtm_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job and return all rows of the monthly files it wrote."""
    return round_prices(_publish(spark, data_dir, RTM))


def rtm_publish_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job for sources with multiple files per day, writing to an empty folder."""
    input_bucket = restore_input_bucket(Dataset(spark, data_dir))
    rule = PickRule(lag_days=0, all_files=True)
    run = publish(
        spark, input_bucket.root, create_scratch_folder(spark), [RTM], rule=rule
    )
    return round_prices(_read_written_rows(run.merge))


def publish_from_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds in two batches, later dates first, then publish from the daily tables only.

    Returns all rows of the monthly files that were written.
    """
    dataset = Dataset(spark, data_dir)
    tables_root = create_scratch_folder(spark)
    reports = list_reports(spark, restore_input_bucket(dataset).root, FEEDS)
    split_date = RUN_TIME.date()
    for days in (Days(first=split_date), Days(last=split_date - timedelta(days=1))):
        for feed in FEEDS:
            store_days(spark, reports, f"{tables_root}/{feed.name}", feed, days)
    return round_prices(
        _read_written_rows(
            publish_stored_days(spark, tables_root, restore_output_bucket(dataset).root)
        )
    )


def publish_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three feeds in one run and return each monthly file's status and statistics."""
    dataset = Dataset(spark, data_dir)
    output_root = restore_output_bucket(dataset).root
    run = publish(spark, restore_input_bucket(dataset).root, output_root)
    file_stats_df = (
        scan_monthly_files(list_monthly_files(spark, output_root))
        .groupBy("output_key")
        .agg(
            count("position").alias("rows_after"),
            round_price(F.min("price")).alias("min_price"),
            round_price(F.max("price")).alias("max_price"),
        )
    )
    file_existed = col("existed")
    return file_stats_df.join(run.merge.files(), "output_key", "left").select(
        "output_key",
        when(file_existed, "merged")
        .when(~file_existed, "created")
        .otherwise("untouched")
        .alias("status"),
        coalesce("rows_before", "rows_after").alias("rows_before"),
        "rows_after",
        "min_price",
        "max_price",
    )


def nightly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly job for all feeds and return the rows added to the monthly files."""
    dataset = Dataset(spark, data_dir)
    run = publish_last_day(
        spark,
        restore_input_bucket(dataset).inventory,
        restore_output_bucket(dataset).root,
        run_time,
    )
    return round_prices(run.merge.added_rows())


def backfill_date_range(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = BACKFILL_RANGE
) -> DataFrame:
    """Backfill a date range into an empty price table and return its rows."""
    table = PriceTable(spark, create_scratch_folder(spark))
    backfill_range(
        spark, restore_input_bucket(Dataset(spark, data_dir)).root, table, *days
    )
    return round_prices(table.read().withColumnRenamed("hour_start", "date"))


def backfill_day_list(
    spark: SparkSession, data_dir: str, days: Sequence[date] = RERUN_DAYS
) -> DataFrame:
    """Rerun the given days for all feeds and return the status of each rerun."""
    dataset = Dataset(spark, data_dir)
    return rerun_days(
        spark,
        restore_input_bucket(dataset).root,
        restore_output_bucket(dataset).root,
        days,
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full backfill after one month, resume it and summarise the final table."""
    input_root = restore_input_bucket(Dataset(spark, data_dir)).root
    table = PriceTable(spark, create_scratch_folder(spark))
    checkpoint_dir = create_scratch_folder(spark)
    backfill_by_month(spark, input_root, table, checkpoint_dir, max_months=1)
    backfill_by_month(spark, input_root, table, checkpoint_dir)
    return (
        repartition_by_row_count(table.read(), *SERIES_MONTH_KEYS)
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*STORED_HOUR_KEYS).alias("n_hours"),
            round_price(F.min("price")).alias("min_price"),
            round_price(F.max("price")).alias("max_price"),
        )
    )
