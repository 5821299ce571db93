"""Main job: load raw report files and merge their prices into the monthly files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattbook.feeds import FEEDS, Feed
from wattbook.functions.clock import to_market_datetime
from wattbook.operators.manifest import (
    ALL_DAYS,
    FIRST_FILE,
    Days,
    PickRule,
    select_files,
)
from wattbook.operators.partitioning import materialize_in_bounded_files
from wattbook.operators.series import (
    count_price_rows,
    to_feed_hours,
    to_price_rows,
    get_series_months,
)
from wattbook.plans.load import Load, load_reports
from wattbook.sinks.monthly_files import (
    FileMergeResult,
    OutputTargets,
    merge_monthly_files,
)
from wattbook.sources.reports import resolve_report_objects


@dataclass(frozen=True)
class Publication:
    """Audit record of a run: what was read, skipped and merged."""

    load: Load
    merge: FileMergeResult

    def save(self, folder: str) -> None:
        """Write the audit record as Parquet tables in a new ``folder``."""
        self.load.save_skipped(folder)
        self.merge.targets.unsafe_nodes.write.parquet(f"{folder}/unsafe_nodes")
        self.merge.files().write.parquet(f"{folder}/written_files")


def publish_hours(
    hours: DataFrame,
    output_root: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    exact: bool = False,
) -> FileMergeResult:
    """Merge `to_feed_hours` output into the monthly files, computing and exploding it only once."""
    hours = materialize_in_bounded_files(hours)
    targets = OutputTargets(get_series_months(hours))
    n_rows = count_price_rows(hours)
    prices = to_price_rows(hours, feeds, n_rows)
    return merge_monthly_files(
        prices, output_root, exact=exact, targets=targets, n_rows=n_rows
    )


def publish(
    spark: SparkSession,
    reports: str | DataFrame,
    output_root: str,
    feeds: Sequence[Feed] = FEEDS,
    days: Days = ALL_DAYS,
    *,
    rule: PickRule = FIRST_FILE,
    strict: bool = False,
    exact: bool = False,
) -> Publication:
    """Merge the reports for ``feeds`` and ``days`` into the monthly files under ``output_root``.

    ``reports`` is an input root with a folder per market, or an object table. All markets, feeds
    and days are processed in one plan, and reruns are idempotent. See `load_reports` for
    ``strict`` and `merge_rows` for ``exact``.

    The result is backed by scratch tables, so use a `scratch_scope` in a long-lived session.
    """
    files = select_files(
        resolve_report_objects(spark, reports, feeds), feeds, days, rule
    )
    load = load_reports(files, strict=strict)
    hours = to_feed_hours(load.readings(), feeds)
    return Publication(load, publish_hours(hours, output_root, feeds, exact=exact))


def publish_last_day(
    spark: SparkSession,
    reports: str | DataFrame,
    output_root: str,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    rule: PickRule = FIRST_FILE,
    strict: bool = False,
) -> Publication:
    """Run the nightly `publish` for the day before ``run_time``, using files received by then.

    Late-arriving files are ignored, so a delayed run or rerun matches the scheduled run's output.
    """
    days = Days.of([to_market_datetime(run_time).date() - timedelta(days=1)])
    rule = replace(rule, arrived_by=run_time)
    return publish(spark, reports, output_root, feeds, days, rule=rule, strict=strict)
