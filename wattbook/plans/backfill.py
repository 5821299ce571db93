"""Backfill jobs: by date range, by list of days, or in resumable monthly batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, explode, lit, when, xxhash64

from wattbook.feeds import FEEDS, Feed
from wattbook.operators.manifest import (
    ALL_DAYS,
    FEED_DAY_KEY,
    FILE_KEY,
    FIRST_FILE,
    Days,
    PickRule,
    select_files,
)
from wattbook.operators.series import to_prices
from wattbook.plans.load import Load, load_reports
from wattbook.plans.publish import publish
from wattbook.scratch import materialize, scratch_scope
from wattbook.sinks.price_table import PriceTable
from wattbook.sources.reports import resolve_report_objects
from wattbook.storage import Folder, qualify_path


def _merge_files(
    files: DataFrame, table: PriceTable, feeds: Sequence[Feed], strict: bool
) -> Load:
    load = load_reports(files, strict=strict)
    table.merge(to_prices(load.readings(), feeds))
    return load


def backfill_range(
    spark: SparkSession,
    reports: str | DataFrame,
    table: PriceTable,
    start_date: date,
    end_date: date,
    feeds: Sequence[Feed] = FEEDS,
    *,
    rule: PickRule = FIRST_FILE,
    strict: bool = False,
) -> Load:
    """Merge the reports from ``start_date`` through ``end_date`` into the price table in one plan.

    The range filters files by partition date; rows are never filtered by delivery date.
    """
    files = select_files(
        resolve_report_objects(spark, reports, feeds),
        feeds,
        Days(start_date, end_date),
        rule,
    )
    return _merge_files(files, table, feeds, strict)


def rerun_days(
    spark: SparkSession,
    reports: str | DataFrame,
    output_root: str,
    days: Iterable[date],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Run `publish` for a list of days and return a status row per market, feed and day.

    ``status`` is ``no_file``, ``unreadable``, ``no_rows`` or ``loaded``. Bad input for one day
    never blocks the others.
    """
    partition_dates = Days.of(days)
    objects = resolve_report_objects(spark, reports)
    load = publish(spark, objects, output_root, feeds, partition_dates).load
    requested = (
        objects.select("iso")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in feeds])))
        .withColumn(
            "partition_date",
            explode(lit(list(partition_dates.listed)).cast("array<date>")),
        )
    )
    status = (
        when(col("object_key").isNull(), "no_file")
        .when(col("unreadable"), "unreadable")
        .when(col("n_rows") == 0, "no_rows")
        .otherwise("loaded")
    )
    return requested.join(load.files(), list(FEED_DAY_KEY), "left").select(
        *FEED_DAY_KEY,
        "object_key",
        status.alias("status"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
    )


def _build_month_markers(files: DataFrame, settings: str) -> dict[str, bytes]:
    """Build each month's completion marker from ``settings`` and its file count and fingerprint."""
    fingerprint = bit_xor(xxhash64(*FILE_KEY, "size_bytes", "modified_at"))
    month_stats = files.groupBy("year_month").agg(F.count("*"), fingerprint).collect()
    return {
        month: f"{settings} {count} {digest}".encode()
        for month, count, digest in month_stats
    }


def backfill_by_month(
    spark: SparkSession,
    reports: str | DataFrame,
    table: PriceTable,
    checkpoint_root: str,
    feeds: Sequence[Feed] = FEEDS,
    days: Days = ALL_DAYS,
    *,
    rule: PickRule = FIRST_FILE,
    strict: bool = False,
    months_per_step: int = 12,
    max_months: int | None = None,
) -> list[str]:
    """Backfill the price table in batches of whole months, resuming after a restart.

    A completion marker is written under ``checkpoint_root`` only after its month is stored. A
    stored month without a marker is merged again, which is idempotent. No mean spans two months,
    so the result does not depend on where runs stop. A marker is valid only for the files, rule
    and table that produced it, so a month is reloaded when it gains a report or a market.

    Skipped files and rows are saved next to the markers. ``max_months`` ends the run early, to
    fit a maintenance window. Returns the months still pending.
    """
    checkpoints = Folder(qualify_path(spark, checkpoint_root))
    with scratch_scope():
        files = materialize(
            select_files(
                resolve_report_objects(spark, reports, feeds), feeds, days, rule
            )
        )
        markers = _build_month_markers(files, repr((days, rule, table.folder.uri)))
        pending_months = sorted(
            m for m in markers if checkpoints.read(f"{m}.done") != markers[m]
        )
        months_to_run = pending_months[:max_months]
        for start in range(0, len(months_to_run), months_per_step):
            batch_months = months_to_run[start : start + months_per_step]
            with scratch_scope():
                batch_files = files.filter(col("year_month").isin(batch_months))
                _merge_files(batch_files, table, feeds, strict).save_skipped(
                    checkpoints.uri
                )
            for month in batch_months:
                checkpoints.write(f"{month}.done", markers[month])
    return pending_months[len(months_to_run) :]
