"""Two-stage job: load each report once into a daily table, then publish monthly files from it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattbook.feeds import (
    ANCILLARY_CURVES,
    AS,
    DAM,
    FEEDS,
    FLAG_COLUMN,
    HOUR_KEYS,
    MARKET_DAY_KEYS,
    RTM,
    Feed,
)
from wattbook.operators.columns import stack
from wattbook.operators.manifest import (
    ALL_DAYS,
    FIRST_FILE,
    Days,
    PickRule,
    select_files,
)
from wattbook.operators.rows import to_raw_layout, to_readings
from wattbook.operators.series import to_feed_hours, with_partition_month
from wattbook.operators.transforms import as_hours, dam_hours
from wattbook.plans.load import Load, load_reports
from wattbook.plans.publish import publish_hours
from wattbook.sinks.monthly_files import FileMergeResult
from wattbook.sinks.table import WriteDistribution, Table
from wattbook.sources.reports import resolve_report_objects

log = logging.getLogger(__name__)

_DAILY_COLUMNS = {
    DAM: f"date timestamp_ntz, node string, dam double, {FLAG_COLUMN} int",
    AS: f"date timestamp_ntz, {FLAG_COLUMN} int, {' double, '.join(ANCILLARY_CURVES)} double",
    RTM: RTM.loaded_schema,
}


def daily_table(spark: SparkSession, path: str, feed: Feed) -> Table:
    """Return a feed's daily table, partitioned by ``partition_date``."""
    schema = f"iso string, partition_date date, {_DAILY_COLUMNS[feed]}"
    return Table(
        spark,
        path,
        schema,
        ["partition_date"],
        [*HOUR_KEYS, "iso"] if feed == AS else [],
    )


def to_daily_rows(load: Load, feed: Feed) -> DataFrame:
    """Build the rows for a feed's daily partitions.

    Real-time rows stay raw, including invalid ones: an hour may be split across two days'
    reports, so it can only be averaged in the monthly stage.
    """
    if feed == DAM:
        return dam_hours(load.readings())
    if feed == AS:
        return as_hours(load.readings())
    columns = (col(field.raw).alias(field.loaded) for field in feed.fields)
    return load.raw_rows().select(*MARKET_DAY_KEYS, *columns)


def store_days(
    spark: SparkSession,
    reports: str | DataFrame,
    table_path: str,
    feed: Feed,
    days: Days = ALL_DAYS,
    *,
    rule: PickRule = FIRST_FILE,
    strict: bool = False,
) -> tuple[Table, Load]:
    """Load a feed's reports for ``days`` and overwrite each market and day that has a report.

    ``reports`` is an input root or an object table. A stored day is cleared if its report now
    yields no rows, but left unchanged if its report is no longer in the input.
    """
    files = select_files(
        resolve_report_objects(spark, reports, [feed]), [feed], days, rule
    )
    load = load_reports(files, strict=strict, as_delivered=feed == RTM)
    table = daily_table(spark, table_path, feed)
    partitions = [(day,) for day in load.days]
    retained_rows = table.read(partitions).join(
        load.files(), list(MARKET_DAY_KEYS), "left_anti"
    )
    distribution = (
        WriteDistribution.ORDERED if feed == AS else WriteDistribution.BALANCED
    )
    table.rewrite(
        to_daily_rows(load, feed).unionByName(retained_rows), partitions, distribution
    )
    return table, load


def _stored_hours(days: DataFrame, feed: Feed) -> DataFrame:
    """Convert the rows of a feed's daily table to the `to_feed_hours` format."""
    if feed == RTM:
        return to_feed_hours(to_readings(to_raw_layout(days, RTM)), [RTM])
    hours = days.drop("partition_date").withColumnRenamed(DAM.name, "price")
    return hours.distinct().withColumn("feed", lit(feed.name))


def publish_stored_days(
    spark: SparkSession,
    tables_root: str,
    output_root: str,
    feeds: Sequence[Feed] = FEEDS,
    months: Sequence[str] | None = None,
) -> FileMergeResult:
    """Merge the daily partitions of ``months`` (``yyyyMM``, default all) into the monthly files.

    ``tables_root`` holds a daily table named after each feed. No report files are read, and the
    result is the same as publishing those days directly from their reports.
    """
    hourly_dfs = []
    for feed in feeds:
        table = daily_table(spark, f"{tables_root}/{feed.name}", feed)
        if not table.folder.exists():
            log.warning("there are no stored days at %s", table.folder.uri)
        daily_rows = with_partition_month(table.read())
        if months is not None:
            daily_rows = daily_rows.filter(col("year_month").isin(list(months)))
        hourly_dfs.append(_stored_hours(daily_rows, feed))
    return publish_hours(stack(hourly_dfs), output_root, feeds)
