"""Ingestion, audit and maintenance queries for the input and output buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by

from wattbook.audits import files as audits
from wattbook.audits.lineage import build_file_lineage
from wattbook.feeds import HOUR_KEYS, SERIES_MONTH_KEYS
from wattbook.operators.manifest import FILE_KEY, mark_picked
from wattbook.plans import landing, maintenance
from wattbook.queries.workspace import restore_input_bucket, restore_output_bucket
from wattbook.scratch import create_scratch_folder
from wattbook.sinks.monthly_files import export_monthly_files
from wattbook.sinks.price_table import PriceTable
from wattbook.sources import monthly_files
from wattbook.sources.dataset import Dataset
from wattbook.sources.inferred import scan_with_inferred_schema
from wattbook.sources.reports import list_reports


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input object with its feed, its dates and whether a daily run selects it."""
    bucket = restore_input_bucket(Dataset(spark, data_dir))
    return mark_picked(list_reports(spark, bucket.root)).select(
        *FILE_KEY,
        "feed",
        "size_bytes",
        "file_date",
        "partition_date",
        "year_month",
        "picked",
    )


def land_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all reports and return each row with its source file and archive member."""
    bucket = restore_input_bucket(Dataset(spark, data_dir))
    landed_df, _ = landing.land_reports(
        spark, bucket.root, create_scratch_folder(spark)
    )
    return landed_df


def transform_plain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each report independently, preserving extra source columns."""
    transformed_df, _ = landing.transform_reports(
        spark, Dataset(spark, data_dir).report_files()
    )
    return transformed_df


def scan_reports_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV and ZIP files with schema inference and union them by column name."""
    return scan_with_inferred_schema(Dataset(spark, data_dir).report_files())


def rejected_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable report files with their rejection reasons."""
    return audits.rejected_files(Dataset(spark, data_dir).report_files())


def report_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each report's header and its feed's expected header."""
    return audits.header_drift(Dataset(spark, data_dir).report_files())


def raw_object_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input object's content hash and the number of copies delivered."""
    return audits.object_digests(Dataset(spark, data_dir).report_files())


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files listed and the rows and columns loaded per market, feed and day."""
    return audits.load_counts(Dataset(spark, data_dir).report_files())


def days_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose selected file arrived after the nightly run."""
    return audits.missed_by_nightly_runs(Dataset(spark, data_dir).report_files())


def ignored_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data in each ignored report that is missing from that day's first report."""
    return audits.ignored_file_diff(Dataset(spark, data_dir).report_files())


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file against the output expected from the source reports."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile(dataset.report_files(), dataset.monthly_files())


def monthly_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each monthly file's source reports and whether they arrived after it was written."""
    dataset = Dataset(spark, data_dir)
    return build_file_lineage(dataset.report_files(), dataset.monthly_files())


def read_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published monthly files into one long-format price DataFrame."""
    root = restore_output_bucket(Dataset(spark, data_dir)).root
    return monthly_files.read_monthly_files(spark, root).select(
        *SERIES_MONTH_KEYS, *HOUR_KEYS, "price"
    )


def import_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a deduplicated price table from the published monthly files."""
    root = restore_output_bucket(Dataset(spark, data_dir)).root
    table = PriceTable(spark, create_scratch_folder(spark))
    maintenance.import_files(root, table)
    return table.read()


def export_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored prices as monthly files, then read back and summarise each file."""
    root = create_scratch_folder(spark)
    export_monthly_files(Dataset(spark, data_dir).stored_prices(), root)
    exported_df = monthly_files.scan_monthly_files(
        monthly_files.list_monthly_files(spark, root)
    )
    return exported_df.groupBy("output_key", col("header_line").alias("header")).agg(
        count("position").alias("n_rows"),
        min_by("date", "position").alias("first_date"),
        max_by("date", "position").alias("last_date"),
        max_by("price", "position").alias("last_price"),
    )


def promote_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy staged files to their published paths and return one row per target."""
    bucket = restore_output_bucket(Dataset(spark, data_dir))
    promoted_df, _ = maintenance.promote_staged(spark, bucket.root, bucket.inventory)
    return promoted_df


def repair_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite monthly files that contain duplicate or unsorted rows and return one row per file."""
    return maintenance.repair_files(
        spark, restore_output_bucket(Dataset(spark, data_dir)).root
    )
