"""Maintenance jobs for existing data in the output bucket and the price table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lag,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from wattbook.feeds import SERIES_KEYS, SERIES_MONTH_KEYS
from wattbook.functions.clock import format_year_month
from wattbook.functions.keys import MONTHLY_SUFFIX, canonical_key, key_to_path
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.scratch import materialize, materialize_with_metrics
from wattbook.sinks.monthly_files import file_sort_order, write_monthly_files
from wattbook.sinks.objects import copy_objects
from wattbook.sinks.price_table import PriceTable
from wattbook.sources.monthly_files import (
    FILE_ROW_COLUMNS,
    list_monthly_files,
    read_published_prices,
    scan_monthly_files,
)
from wattbook.sources.objects import list_objects
from wattbook.sources.unpack import GZIP, unpack_files
from wattbook.storage import qualify_path

log = logging.getLogger(__name__)


def repair_files(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite only the monthly files that contain duplicate or unsorted rows.

    Returns a row per monthly file: ``rows_before``, ``rows_after``, ``was_sorted``, ``rewritten``.
    """
    deduped = (
        scan_monthly_files(list_monthly_files(spark, root))
        .groupBy(*FILE_ROW_COLUMNS)
        .agg(
            count("position").alias("copies"),
            F.min("position").alias("first_seen"),
            F.max("position").alias("last_seen"),
        )
    )
    file_window = Window.partitionBy("output_key").orderBy(*file_sort_order())
    is_out_of_order = col("first_seen") < lag("last_seen").over(file_window)
    rows = materialize(
        deduped.select(*FILE_ROW_COLUMNS, "copies", is_out_of_order.alias("too_early"))
    )

    file_stats = rows.groupBy("output_key").agg(
        F.sum("copies").alias("rows_before"),
        count("date").alias("rows_after"),
        (count_if("too_early") == 0).alias("was_sorted"),
    )
    needs_repair = (col("rows_after") < col("rows_before")) | ~col("was_sorted")
    write_monthly_files(
        rows.join(file_stats.filter(needs_repair), "output_key", "left_semi"), root
    )
    return file_stats.withColumn("rewritten", needs_repair)


def promote_staged(
    spark: SparkSession, root: str, listing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Copy staged gzip CSV files to their `canonical_key`, overwriting existing files.

    If several sources share a target, the latest is used, with ties broken by the largest key.
    Selected sources are validated before anything is copied, so a corrupt file never replaces a
    valid one. ``listing`` is an optional precomputed inventory of ``root``.

    Returns a row per target written, and the keys with too few segments to map to a target.
    """
    objects = list_objects(spark, root) if listing is None else listing
    source_key = col("object_key")
    target_key = col("output_key")
    files, metrics = materialize_with_metrics(
        objects.filter(source_key.endswith(MONTHLY_SUFFIX)).select(
            source_key,
            "path",
            "modified_at",
            canonical_key(source_key).alias("output_key"),
        ),
        too_short=count_if(target_key.isNull()),
    )
    if metrics["too_short"]:
        log.warning(
            "skipped %d staged files whose key has too few segments",
            metrics["too_short"],
        )

    is_staged = source_key != target_key
    latest = F.max(when(is_staged, struct("modified_at", source_key, "path")))
    latest_files = (
        files.dropna(subset="output_key")
        .groupBy("output_key")
        .agg(
            latest["object_key"].alias("source_key"),
            count_if(is_staged).alias("n_sources"),
            bool_or(~is_staged).alias("replaced"),
            latest["path"].alias("source_path"),
        )
        .filter(col("n_sources") > 0)
    )
    source_columns = {
        "root": lit(qualify_path(spark, root)),
        "path": col("source_path"),
    }
    blocks = unpack_files(
        latest_files.withColumns(source_columns), lit(GZIP), latest_files.columns
    )
    read_error = raise_error(
        concat(lit("cannot read "), "source_key", lit(": "), "message")
    )
    block_row_count = coalesce(array_size(get("cells", 0)), lit(0))
    n_rows = F.sum(when(col("reason").isNull(), block_row_count).otherwise(read_error))
    promoted = materialize(
        blocks.groupBy(*latest_files.columns).agg(n_rows.alias("n_rows"))
    )

    copy_objects(promoted.withColumns(source_columns), root, key_to_path(target_key))
    return promoted.drop("source_path"), files.filter(target_key.isNull()).select(
        source_key
    )


def import_files(root: str, table: PriceTable) -> None:
    """Merge the monthly files under ``root`` into the price table, without reading any reports."""
    table.merge(read_published_prices(table.spark, root), exact=True)


def repartition_by_calendar_month(table: PriceTable) -> DataFrame:
    """Repartition the price table by the calendar month of ``hour_start`` and deduplicate it.

    Returns a row per series and month that had or has rows: ``rows_before``, ``moved_out``,
    ``moved_in`` and ``rows_after``.
    """
    prices = table.read().withColumn("own_month", format_year_month(col("hour_start")))
    move_counts, partitions = table.pin_changes(
        prices.groupBy(*SERIES_MONTH_KEYS, "own_month").count()
    )
    repartitioned = prices.drop("year_month").withColumnRenamed(
        "own_month", "year_month"
    )
    n_rows = move_counts.agg(zeroifnull(F.sum("count"))).first()[0]
    repartitioned = repartition_by_row_count(
        repartitioned, *SERIES_MONTH_KEYS, n_rows=n_rows
    ).distinct()
    table.rewrite(repartitioned, partitions, n_rows=n_rows)

    n_moved = when(col("own_month") != col("year_month"), col("count"))
    source_counts = move_counts.select(
        *SERIES_MONTH_KEYS,
        col("count").alias("rows_before"),
        n_moved.alias("moved_out"),
    )
    target_counts = move_counts.select(
        *SERIES_KEYS, col("own_month").alias("year_month"), n_moved.alias("moved_in")
    )
    final_counts = table.read().select(*SERIES_MONTH_KEYS, lit(1).alias("rows_after"))
    count_columns = ("rows_before", "moved_out", "moved_in", "rows_after")
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    return (
        stack([source_counts, target_counts, final_counts])
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(*totals)
    )
