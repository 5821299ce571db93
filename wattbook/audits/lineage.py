"""Lineage from source reports to monthly files, for impact analysis of recalled or late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if

from wattbook.feeds import AS, HOUR_KEYS, SERIES_MONTH_KEYS
from wattbook.functions.keys import output_key
from wattbook.operators.columns import stack
from wattbook.operators.manifest import FILE_KEY, select_files
from wattbook.operators.rows import to_readings
from wattbook.operators.series import with_series
from wattbook.operators.transforms import filter_complete_hours
from wattbook.scratch import materialize
from wattbook.sources.reports import scan_reports

_REPORT_COLUMNS = (*FILE_KEY, "feed", "partition_date", "year_month", "modified_at")


def build_file_lineage(reports: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row per monthly file (existing or not) and selected report that contributes hours.

    ``n_hours`` counts those hours, and ``shared_hours`` those that another report also contributes
    to the file. ``arrived_later`` is whether the report is newer than the file, or null if the file
    does not exist. Monthly files are never read. Ancillary hours are counted before fan-out.
    """
    readings = to_readings(scan_reports(select_files(reports), _REPORT_COLUMNS))
    priced_hours = materialize(
        readings.select(
            *_REPORT_COLUMNS, "node", "ancillary_type", *HOUR_KEYS
        ).distinct()
    )
    is_ancillary = col("feed") == AS.name
    ancillary_hours = (
        filter_complete_hours(priced_hours.filter(is_ancillary))
        .drop("ancillary_type")
        .distinct()
    )
    n_source_reports = count("*").over(
        Window.partitionBy("feed", "iso", "node", "year_month", *HOUR_KEYS)
    )
    contributions = (
        stack([priced_hours.filter(~is_ancillary), ancillary_hours])
        .withColumn("is_shared", n_source_reports > 1)
        .groupBy(*_REPORT_COLUMNS, "node")
        .agg(count("*").alias("n_hours"), count_if("is_shared").alias("shared_hours"))
    )

    output_files = published.select(
        col("object_key").alias("output_key"), col("modified_at").alias("written_at")
    )
    return (
        with_series(contributions)
        .withColumn("output_key", output_key(*map(col, SERIES_MONTH_KEYS)))
        .dropna(subset="output_key")
        .join(output_files, "output_key", "left")
        .select(
            "output_key",
            *FILE_KEY,
            "partition_date",
            "n_hours",
            "shared_hours",
            (col("modified_at") > col("written_at")).alias("arrived_later"),
        )
    )
