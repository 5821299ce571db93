"""Read published monthly files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    size,
    when,
)

from wattbook.feeds import FLAG_COLUMN, HOUR_KEYS, PRICE_COLUMNS, SERIES_MONTH_KEYS
from wattbook.functions.keys import PUBLISHED_ROOT, is_monthly_key, parse_monthly_key
from wattbook.sources.objects import list_objects
from wattbook.sources.reports import is_data_row
from wattbook.sources.unpack import (
    GZIP,
    MISSING,
    get_column_values,
    explode_blocks,
    unpack_files,
)
from wattbook.storage import qualify_path

FILE_ROW_COLUMNS = ("output_key", *HOUR_KEYS, "price")


def filter_monthly_files(objects: DataFrame) -> DataFrame:
    """Keep objects that exactly match the monthly key format and rename the key ``output_key``."""
    monthly_df = objects.filter(is_monthly_key(col("object_key")))
    return monthly_df.withColumnRenamed("object_key", "output_key")


def list_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """List the monthly files under an output root, excluding staged files and markers."""
    return filter_monthly_files(list_objects(spark, root, f"{PUBLISHED_ROOT}/"))


def with_file_location(keys_df: DataFrame, root: str) -> DataFrame:
    """Add ``root`` and ``path`` columns for each ``output_key`` without listing storage."""
    root = qualify_path(keys_df.sparkSession, root)
    return keys_df.withColumns({"root": lit(root), "path": col("output_key")})


def _raise_read_error(error_message: Column) -> Column:
    return raise_error(format_string("cannot read %s: %s", "output_key", error_message))


def _cast_or_fail(name: str, sql_type: str, condition: Column) -> Column:
    error_message = format_string(f"bad {name} in row %s", "position")
    return when(
        condition,
        coalesce(col(name).try_cast(sql_type), _raise_read_error(error_message)),
    ).alias(name)


def scan_monthly_files(files: DataFrame) -> DataFrame:
    """Read monthly files into rows with their series, month and ``position`` in the file.

    A file with no rows produces a placeholder row for which `is_data_row` is false; its
    ``file_exists`` distinguishes a header-only file from a missing one. An existing but unreadable
    file fails the query, because treating it as empty would lose its rows in the next merge.
    """
    key_parts = parse_monthly_key(col("output_key"))
    headers = {
        "date": lit("date"),
        FLAG_COLUMN: lit(FLAG_COLUMN),
        "price": key_parts["curve"],
    }
    has_missing_column = size(array_except(array(*headers.values()), "header")) > 0
    error_message = coalesce(
        "message", when(has_missing_column, "its header lacks a column")
    )
    is_missing_or_valid = (col("reason") == MISSING) | error_message.isNull()
    blocks = (
        unpack_files(files, lit(GZIP), ["output_key"])
        .filter(
            when(is_missing_or_valid, True).otherwise(_raise_read_error(error_message))
        )
        .withColumns({**key_parts, "header_line": array_join("header", ",")})
    )
    df = explode_blocks(
        blocks, {name: get_column_values(header) for name, header in headers.items()}
    )
    return df.select(
        "output_key",
        *SERIES_MONTH_KEYS,
        col("reason").isNull().alias("file_exists"),
        "header_line",
        col("position").cast("int"),
        _cast_or_fail("date", "timestamp_ntz", is_data_row()),
        _cast_or_fail(FLAG_COLUMN, "int", is_data_row()),
        _cast_or_fail("price", "double", col("price").isNotNull()),
    )


def read_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all monthly files under an output root into one long-format DataFrame."""
    df = scan_monthly_files(list_monthly_files(spark, root))
    return df.filter(is_data_row()).drop("file_exists", "header_line")


def read_published_prices(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly files in the price table schema expected by audits and analytics."""
    df = read_monthly_files(spark, root)
    return df.withColumnRenamed("date", "hour_start").select(*PRICE_COLUMNS)
