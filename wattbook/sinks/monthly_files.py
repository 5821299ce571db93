"""Publish prices as one explicitly named gzip CSV per series and month."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from wattbook.feeds import FLAG_COLUMN, NODE_KEYS, RTM, SERIES_MONTH_KEYS
from wattbook.functions.keys import PUBLISHED_ROOT, is_safe_segment, output_key
from wattbook.operators.merge import merge_rows
from wattbook.operators.partitioning import (
    bounded_scans,
    repartition_by_row_count,
    materialize_in_bounded_files,
)
from wattbook.scratch import materialize_with_metrics
from wattbook.sinks.objects import write_keyed_files
from wattbook.sources.monthly_files import (
    FILE_ROW_COLUMNS,
    with_file_location,
    scan_monthly_files,
)
from wattbook.sources.reports import is_data_row

log = logging.getLogger(__name__)


def file_sort_order() -> list[Column]:
    """Return the sort order for rows within a monthly file."""
    return [asc("date"), asc(FLAG_COLUMN), asc_nulls_last("price")]


def _get_header(key: str) -> str:
    """Return the CSV header for ``key``. Consumers expect real-time columns in reverse order."""
    curve = key.split("/")[1]
    return (
        f"{FLAG_COLUMN},{curve},date"
        if curve == RTM.name
        else f"date,{curve},{FLAG_COLUMN}"
    )


def write_monthly_files(rows: DataFrame, root: str, *, dealt: bool = False) -> None:
    """Overwrite the monthly file for each ``output_key`` in ``rows`` with its sorted rows.

    A row with a null ``date`` writes no line; on its own it produces a header-only file.
    Set ``dealt`` if the rows are already partitioned by ``output_key`` alone; otherwise they are
    counted and repartitioned first.
    """
    date = col("date").cast("string")
    flag = col(FLAG_COLUMN).cast("string")
    price = coalesce(col("price").cast("string"), lit(""))
    is_rtm = col("output_key").startswith(f"{PUBLISHED_ROOT}/{RTM.name}/")
    line = (
        when(col("date").isNull(), lit(None))
        .when(is_rtm, concat_ws(",", flag, price, date))
        .otherwise(concat_ws(",", date, price, flag))
    )
    n_rows = 0 if dealt else rows.count()
    rows = (
        rows if dealt else repartition_by_row_count(rows, "output_key", n_rows=n_rows)
    )
    with bounded_scans(rows.sparkSession, n_rows):
        write_keyed_files(
            rows.select(*FILE_ROW_COLUMNS),
            root,
            _get_header,
            line,
            file_sort_order(),
            dealt=True,
        )


def _with_output_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("output_key", output_key(*map(col, SERIES_MONTH_KEYS)))


def to_file_rows(prices: DataFrame) -> DataFrame:
    """Price rows as rows of monthly files. Nodes that are not safe for a key are left out."""
    rows = _with_output_key(prices.filter(is_safe_segment(col("node"))))
    return rows.withColumnRenamed("hour_start", "date").select(*FILE_ROW_COLUMNS)


class OutputTargets:
    """The output keys for a set of prices, and the nodes excluded for having unsafe names."""

    def __init__(self, prices: DataFrame):
        is_unsafe = col("output_key").isNull()
        series_months, metrics = materialize_with_metrics(
            _with_output_key(prices.select(*SERIES_MONTH_KEYS).distinct()),
            unsafe=count_if(is_unsafe),
        )
        if metrics["unsafe"]:
            log.warning(
                "left out %d monthly files of nodes not safe for a key",
                metrics["unsafe"],
            )
        self.keys = series_months.filter(~is_unsafe).select("output_key")
        self.unsafe_nodes = (
            series_months.filter(is_unsafe).select(*NODE_KEYS).distinct()
        )


@dataclass(frozen=True)
class FileMergeResult:
    """The result of a merge. Old rows are materialized, so it stays valid after files change."""

    root: str
    targets: OutputTargets
    old: DataFrame
    merged: DataFrame

    def files(self) -> DataFrame:
        """Return ``output_key``, ``existed`` and ``rows_before`` for each target file."""
        return self.old.groupBy("output_key").agg(
            bool_or("file_exists").alias("existed"), count("date").alias("rows_before")
        )

    def added_rows(self) -> DataFrame:
        """Return the rows inserted by the merge."""
        return self.merged.filter(~col("in_old")).select(*FILE_ROW_COLUMNS)

    def read_back(self) -> DataFrame:
        """Read the current rows of the merged files from storage."""
        return scan_monthly_files(
            with_file_location(self.targets.keys, self.root)
        ).filter(is_data_row())


def merge_monthly_files(
    prices: DataFrame,
    root: str,
    *,
    exact: bool = False,
    targets: OutputTargets | None = None,
    n_rows: int | None = None,
) -> FileMergeResult:
    """Merge price rows into their monthly files using `merge_rows`.

    Only files with incoming rows are opened. All of them are read and materialized before any is
    written, so an unreadable file fails the run with nothing changed, and a retried task never
    reads a file that this run has overwritten. The merge and the write share a single shuffle on
    the output key, so ``prices`` should already be deduplicated. Omitting ``targets`` or the
    ``n_rows`` estimate costs one extra scan of ``prices`` each.
    """
    spark = prices.sparkSession
    n_rows = prices.count() if n_rows is None else n_rows
    with bounded_scans(spark, n_rows):
        targets = targets or OutputTargets(prices)
    scanned = scan_monthly_files(with_file_location(targets.keys, root))
    existing = materialize_in_bounded_files(
        scanned.select(*FILE_ROW_COLUMNS, "file_exists")
    )
    existing_rows = existing.dropna(subset="date").select(*FILE_ROW_COLUMNS)
    n_rows += existing_rows.count()
    merged = merge_rows(
        existing_rows,
        to_file_rows(prices),
        exact=exact,
        partition_by="output_key",
        n_rows=n_rows,
    )
    with bounded_scans(spark, n_rows):
        write_monthly_files(merged, root, dealt=True)
    return FileMergeResult(root, targets, existing, merged)


def export_monthly_files(prices: DataFrame, root: str) -> OutputTargets:
    """Write one deduplicated file per series and month, overwriting it if it exists."""
    targets = OutputTargets(prices)
    n_rows = prices.count()
    rows = repartition_by_row_count(to_file_rows(prices), "output_key", n_rows=n_rows)
    with bounded_scans(prices.sparkSession, n_rows):
        write_monthly_files(rows.distinct(), root, dealt=True)
    return targets
