"""Diagnostic tables: raw report contents, per-report transform output and quarantined rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from wattbook.feeds import FEEDS, RAW_TYPES
from wattbook.functions.prices import is_priced
from wattbook.operators.extras import transform_files
from wattbook.operators.manifest import with_feed
from wattbook.operators.rows import rejection_reason, parse_rows
from wattbook.scratch import materialize_with_metrics
from wattbook.sources.reports import (
    REPORT_FILE_KEY,
    is_data_row,
    is_rejected_file,
    resolve_report_objects,
    report_format,
    scan_reports,
    unpack_reports,
)
from wattbook.storage import Folder, qualify_path

log = logging.getLogger(__name__)


def _store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    if Folder(qualify_path(df.sparkSession, path)).children():
        raise FileExistsError(f"{path} is not empty")
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def land_reports(
    spark: SparkSession, reports: str | DataFrame, table_path: str
) -> tuple[DataFrame, DataFrame]:
    """Unpack every report of every feed into one raw table, ignoring file selection rules.

    Returns the raw rows and the unreadable files. Both are partitions of a new table at
    ``table_path``, which is written in a single pass over the files.
    """
    files = with_feed(resolve_report_objects(spark, reports, FEEDS)).filter(
        report_format().isNotNull()
    )
    kind = when(is_data_row(), "row").when(is_rejected_file(), "rejected_file")
    scanned = (
        scan_reports(files)
        .withColumn("kind", kind)
        .dropna(subset="kind")
        .drop("position")
    )
    stored = _store(scanned, table_path, "kind", "feed")

    rejected = stored.filter(col("kind") == "rejected_file").select(
        *REPORT_FILE_KEY, "reason", "message"
    )
    if count := rejected.count():
        log.warning("skipped %d unreadable files", count)
    return (
        stored.filter(col("kind") == "row").select(
            *REPORT_FILE_KEY, "member", *RAW_TYPES
        ),
        rejected,
    )


def transform_reports(
    spark: SparkSession, reports: str | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `transform_files` output for all reports, dated or not, and the unreadable files."""
    files = with_feed(resolve_report_objects(spark, reports, FEEDS)).filter(
        report_format().isNotNull()
    )
    blocks, metrics = materialize_with_metrics(
        unpack_reports(files), rejected=count_if(is_rejected_file())
    )
    if metrics["rejected"]:
        log.warning("skipped %d unreadable files", metrics["rejected"])
    rejected = blocks.filter(is_rejected_file()).select(
        *REPORT_FILE_KEY, "reason", "message"
    )
    return transform_files(blocks), rejected


def quarantine_rows(raw: DataFrame, table_path: str) -> DataFrame:
    """Write the raw rows that fail validation to a new table, with their rejection ``reason``."""
    rejected = parse_rows(raw).select(
        "feed",
        "report_id",
        "iso",
        "partition_date",
        "delivery_date",
        coalesce("hour_ending", col("delivery_hour").cast("string")).alias("hour_text"),
        "name",
        when(is_priced(col("price")), col("price")).alias("price"),
        "dst_flag",
        rejection_reason().alias("reason"),
    )
    return _store(rejected.dropna(subset="reason"), table_path, "feed")
