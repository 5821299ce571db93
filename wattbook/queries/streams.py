"""Queries that replay a dataset through the streaming jobs, restarting between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattbook.feeds import AS, DAM, HOUR_KEYS, NODE_KEYS, RTM
from wattbook.operators.merge import merge_rows
from wattbook.operators.series import filter_by_curves, round_prices
from wattbook.queries.workspace import (
    market_prefixed_key,
    restore_output_bucket,
    price_table,
)
from wattbook.scratch import materialize, create_scratch_folder
from wattbook.sinks.objects import restore_snapshot
from wattbook.sources.dataset import Dataset
from wattbook.sources.monthly_files import (
    FILE_ROW_COLUMNS,
    filter_monthly_files,
    read_monthly_files,
    scan_monthly_files,
)
from wattbook.streaming.alerts import SpreadAlerts
from wattbook.streaming.ingest import ReportIngest
from wattbook.streaming.job import PartitionSpec
from wattbook.streaming.prices import (
    CompleteServiceHours,
    DamMerge,
    LatestPrices,
    RtmHourly,
)
from wattbook.streaming.replay import replay, build_time_span_filters

# Partition by month because each replay batch spans weeks.
_BY_MONTH = PartitionSpec(by_month=True)


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all report files into an empty output folder and return the monthly file rows."""
    job = ReportIngest(
        spark, create_scratch_folder(spark), create_scratch_folder(spark)
    )
    replay(job, Dataset(spark, data_dir).report_files(), arrival="modified_at")
    return round_prices(
        read_monthly_files(spark, job.output_root).select(*FILE_ROW_COLUMNS)
    )


def _read_output_rows(job: ReportIngest, data: Dataset) -> DataFrame:
    """Read each monthly file's distinct rows, flagging those already in the dataset's copy."""
    before = materialize(
        scan_monthly_files(filter_monthly_files(data.monthly_files())).select(
            *FILE_ROW_COLUMNS
        )
    )
    after = read_monthly_files(job.spark, job.output_root).select(*FILE_ROW_COLUMNS)
    n_rows = 2 * before.count() + job.count_added()
    rows = merge_rows(before, after, partition_by="output_key", n_rows=n_rows).filter(
        "in_new"
    )
    return round_prices(rows.select(*FILE_ROW_COLUMNS, col("in_old").alias("is_old")))


def stream_merge_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all report files into the published monthly files and return the merged rows."""
    data = Dataset(spark, data_dir)
    job = ReportIngest(
        spark, create_scratch_folder(spark), restore_output_bucket(data).root
    )
    replay(job, data.report_files(), arrival="modified_at")
    return _read_output_rows(job, data)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `stream_merge_published`, but watch an input folder that gets reports in two batches."""
    data = Dataset(spark, data_dir)
    input_root = create_scratch_folder(spark)
    job = ReportIngest(
        spark, create_scratch_folder(spark), restore_output_bucket(data).root
    )
    for batch_filter in build_time_span_filters(
        data.report_files(), arrival="modified_at", runs=2
    ):
        restore_snapshot(
            data.report_files(), input_root, market_prefixed_key(), only=batch_filter
        )
        job.catch_up(job.watch(input_root))
    return _read_output_rows(job, data)


def stream_dam_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loaded day-ahead rows into the price table and return its day-ahead prices."""
    data = Dataset(spark, data_dir)
    job = DamMerge(spark, create_scratch_folder(spark), price_table(data))
    replay(job, data.loaded(DAM))
    return filter_by_curves(job.table.read(), [DAM.name])


def stream_rtm_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all real-time intervals and return the hourly price aggregates."""
    job = RtmHourly(spark, create_scratch_folder(spark), _BY_MONTH)
    replay(job, Dataset(spark, data_dir).loaded(RTM))
    return job.table.read().select(
        *NODE_KEYS, *HOUR_KEYS, "rtm", "n_rows", "min_price", "max_price"
    )


def stream_as_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ancillary service prices and return the complete hours."""
    job = CompleteServiceHours(spark, create_scratch_folder(spark), _BY_MONTH)
    replay(job, Dataset(spark, data_dir).loaded(AS))
    return job.table.read().drop("period")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all real-time intervals and return the latest price per node."""
    job = LatestPrices(spark, create_scratch_folder(spark))
    replay(job, Dataset(spark, data_dir).loaded(RTM))
    return job.table.read().drop("feed")


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the day-ahead and real-time rows and return all spread alerts raised."""
    data = Dataset(spark, data_dir)
    job = SpreadAlerts(spark, create_scratch_folder(spark), filing=_BY_MONTH)
    replay(job, data.loaded(DAM), data.loaded(RTM))
    return job.table.read().drop("batch_id")
