"""Individual pipeline steps as standalone queries, for tracing a price from report to monthly file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, format_string, lit, row_number

from wattbook.feeds import (
    AS,
    DAM,
    FEEDS,
    HOUR_KEYS,
    MARKET_DAY_KEYS,
    NODE_KEYS,
    RTM,
    SERIES_MONTH_KEYS,
)
from wattbook.functions import keys
from wattbook.operators import manifest, merge, series, transforms
from wattbook.operators.columns import drop_nulls, stack
from wattbook.operators.manifest import FILE_KEY
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.operators.rows import parse_rows, to_raw_layout
from wattbook.queries.workspace import restore_input_bucket, restore_output_bucket
from wattbook.scratch import create_scratch_folder
from wattbook.sinks.keyed_csv import write_keyed_csv
from wattbook.sinks.monthly_files import file_sort_order
from wattbook.sources import monthly_files, objects, reports, unpack
from wattbook.sources.dataset import Dataset

DST_TRANSITION_DAY = date(2022, 11, 6)
_LINEAGE_COLUMNS = ("feed", "iso", "report_id")


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key and size of every object in the output bucket."""
    root = restore_output_bucket(Dataset(spark, data_dir)).root
    return objects.list_objects(spark, root).select("object_key", "size_bytes")


def scan_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bytes of every input file from storage."""
    listing = reports.list_reports(
        spark, restore_input_bucket(Dataset(spark, data_dir)).root
    )
    return objects.with_content(listing).select(*FILE_KEY, "content")


def _scan_by_format(spark: SparkSession, data_dir: str, *formats: str) -> DataFrame:
    files = manifest.with_feed(Dataset(spark, data_dir).report_files())
    return reports.scan_reports(files.filter(reports.report_format().isin(*formats)))


def _filter_data_rows(scanned: DataFrame) -> DataFrame:
    return scanned.filter(reports.is_data_row()).drop("position", "reason", "message")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uncompressed CSV reports as typed rows."""
    return _filter_data_rows(_scan_by_format(spark, data_dir, unpack.PLAIN))


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every member of every zipped report as typed rows."""
    return _filter_data_rows(_scan_by_format(spark, data_dir, unpack.ZIP))


def scan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the selected reports as typed rows, detecting the format from the file extension."""
    selected_files = manifest.select_files(Dataset(spark, data_dir).report_files())
    return _filter_data_rows(reports.scan_reports(selected_files))


def scan_skip_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's row count or the reason it was skipped."""
    scanned = _scan_by_format(spark, data_dir, unpack.PLAIN, unpack.ZIP)
    return scanned.groupBy(*FILE_KEY, "reason").agg(count("position").alias("n_rows"))


def scan_gzip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all monthly files, including each row's position within its file."""
    files = monthly_files.filter_monthly_files(Dataset(spark, data_dir).monthly_files())
    rows = monthly_files.scan_monthly_files(files).filter(reports.is_data_row())
    return rows.select("output_key", "position", *HOUR_KEYS, "price")


def file_date_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date from each input object key and derive its partition date and month."""
    files = manifest.to_manifest(Dataset(spark, data_dir).report_files())
    return files.select(*FILE_KEY, "file_date", "partition_date", "year_month")


def filter_files_for_day(
    spark: SparkSession, data_dir: str, day: date = DST_TRANSITION_DAY
) -> DataFrame:
    """List all report files for one partition date."""
    files = manifest.to_manifest(Dataset(spark, data_dir).report_files())
    return manifest.filter_manifest(files, days=manifest.Days.of([day])).select(
        *FILE_KEY, "feed"
    )


def first_file_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file to ingest per market, feed and day."""
    selected_files = manifest.select_files(Dataset(spark, data_dir).report_files())
    return selected_files.select(*manifest.FEED_DAY_KEY, "object_key")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the three loaded feeds to the raw schema and union them."""
    return Dataset(spark, data_dir).raw()


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive delivery day, hour beginning, local time and repeated-hour flag; null if malformed."""
    rows = parse_rows(Dataset(spark, data_dir).raw())
    return rows.select(*_LINEAGE_COLUMNS, "delivery_day", "hour_beginning", *HOUR_KEYS)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null or NaN in any feed column and return the rest in the raw schema."""
    dataset = Dataset(spark, data_dir)
    return stack(
        to_raw_layout(drop_nulls(dataset.loaded(feed)), feed) for feed in FEEDS
    )


def _service_means(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = Dataset(spark, data_dir).readings(AS)
    return transforms.hourly_means(readings, [*MARKET_DAY_KEYS, "ancillary_type"])


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of real-time price and delivery interval per node and partition date."""
    readings = Dataset(spark, data_dir).readings(RTM)
    return transforms.hourly_means(
        readings, [*NODE_KEYS, "partition_date"], also=["delivery_interval"]
    )


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per service, including unknown services, for complete hours only."""
    return transforms.filter_complete_hours(_service_means(spark, data_dir))


def pivot_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ancillary prices to one column per curve, including incomplete hours."""
    return transforms.pivot_services(_service_means(spark, data_dir))


def unpivot_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot complete ancillary hours to one row per curve."""
    return series.unpivot_curves(
        transforms.as_hours(Dataset(spark, data_dir).readings(AS))
    )


def fan_out_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate complete ancillary hours to each of the five hubs."""
    return series.fan_out_hubs(
        transforms.as_hours(Dataset(spark, data_dir).readings(AS))
    )


def days_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all three loaded feeds to price rows keyed by partition month."""
    return series.to_prices(Dataset(spark, data_dir).readings())


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored prices."""
    return repartition_by_row_count(
        Dataset(spark, data_dir).stored_prices(), *SERIES_MONTH_KEYS
    ).distinct()


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored rows with loaded day-ahead prices, deduplicate, and flag each row's source."""
    dataset = Dataset(spark, data_dir)
    return merge.merge_rows(
        dataset.stored_prices(), series.dam_prices(dataset.readings(DAM)), exact=True
    )


def output_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of each stored series and month; null for a node that is not safe for a key."""
    series_months = (
        Dataset(spark, data_dir).stored_prices().select(*SERIES_MONTH_KEYS).distinct()
    )
    return series_months.withColumn(
        "output_key", keys.output_key(*map(col, SERIES_MONTH_KEYS))
    )


def sort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the complete ancillary hours of all markets chronologically."""
    return transforms.as_hours(Dataset(spark, data_dir).readings(AS)).orderBy(
        *HOUR_KEYS, *MARKET_DAY_KEYS
    )


def sort_within_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored prices and add each row's position within its monthly file."""
    rows = (
        Dataset(spark, data_dir).stored_prices().withColumnRenamed("hour_start", "date")
    )
    file_window = Window.partitionBy(*SERIES_MONTH_KEYS).orderBy(*file_sort_order())
    deduplicated = repartition_by_row_count(rows, *SERIES_MONTH_KEYS).distinct()
    return deduplicated.withColumn("position", row_number().over(file_window))


def sink_keyed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write day-ahead prices to one gzip CSV per market and day, then read them back."""
    root = create_scratch_folder(spark)
    hourly_prices = transforms.dam_hours(Dataset(spark, data_dir).readings(DAM))
    key = format_string("%s/%s.csv.gz", "iso", col("partition_date").cast("string"))
    write_keyed_csv(
        hourly_prices.withColumn("output_key", key).drop(*MARKET_DAY_KEYS), root
    )

    dtypes = dict(hourly_prices.drop(*MARKET_DAY_KEYS).dtypes)
    blocks = unpack.unpack_files(
        objects.list_objects(spark, root),
        lit(unpack.GZIP),
        ["object_key"],
        missing=[""],
    )
    raw_rows = unpack.explode_blocks(
        blocks, {name: unpack.get_column_values(lit(name)) for name in dtypes}
    )
    return raw_rows.select(
        "object_key", *(col(name).cast(dtype) for name, dtype in dtypes.items())
    )
