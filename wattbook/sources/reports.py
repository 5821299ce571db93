"""List and read market reports: CSV files and ZIP archives of CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from wattbook.feeds import FEEDS, RAW_TYPES, Feed
from wattbook.sources.objects import walk_objects
from wattbook.sources.unpack import (
    PLAIN,
    ZIP,
    get_column_values,
    explode_blocks,
    unpack_files,
)
from wattbook.storage import Folder, qualify_path

REPORT_FILE_KEY = ("iso", "object_key", "feed")


def list_reports(
    spark: SparkSession,
    root: str,
    feeds: Sequence[Feed] | None = None,
    market: str | None = None,
) -> DataFrame:
    """List the objects under an input root, with their market in the ``iso`` column.

    ``root`` contains one folder per market or, if ``market`` is given, is that market's bucket.
    If ``feeds`` is given, only those feeds' prefixes are listed.
    """
    if not Folder(qualify_path(spark, root)).exists():
        raise FileNotFoundError(f"the input root {root} does not exist")
    prefixes = ("",) if feeds is None else tuple(feed.key_prefix for feed in feeds)
    if market is not None:
        objects = walk_objects(spark, root, lambda key: key.startswith(prefixes))
        return objects.withColumn("iso", lit(market))

    def should_include(path: str) -> bool:
        _, separator, key = path.partition("/")
        return bool(separator) and (not key or key.startswith(prefixes))

    market_and_key = split("object_key", "/", 2)
    return walk_objects(spark, root, should_include).withColumns(
        {"iso": market_and_key[0], "object_key": get(market_and_key, 1)}
    )


def resolve_report_objects(
    spark: SparkSession, reports: str | DataFrame, feeds: Sequence[Feed] | None = None
) -> DataFrame:
    """Resolve a job's input to an object table: list a root path, or pass a DataFrame through."""
    return (
        reports
        if isinstance(reports, DataFrame)
        else list_reports(spark, reports, feeds)
    )


def report_format() -> Column:
    """Detect a report's file format from its case-sensitive extension; null if unsupported."""
    key = col("object_key")
    return when(key.endswith(".csv"), PLAIN).when(key.endswith(".zip"), ZIP)


def unpack_reports(
    files: DataFrame, keep: Sequence[str] = REPORT_FILE_KEY
) -> DataFrame:
    """Unpack report files into blocks of string cells; see `unpack_files`.

    Blocks are clustered by feed so that, once they are stored, a scan of one feed can skip the
    others.
    """
    return unpack_files(
        files, report_format(), keep, ["feed"] if "feed" in keep else []
    )


def _source_header(column: str) -> Column:
    """Return the feed-specific CSV header name for a column of the raw layout."""
    return coalesce(
        *(
            when(col("feed") == feed.name, field.header)
            for feed in FEEDS
            for field in feed.fields
            if field.raw == column
        )
    )


def to_raw_rows(blocks: DataFrame) -> DataFrame:
    """Convert unpacked reports to typed rows in the raw layout, using each feed's schema."""
    columns = {
        name: get_column_values(_source_header(name), sql_type)
        for name, sql_type in RAW_TYPES.items()
    }
    return explode_blocks(blocks, columns)


def scan_reports(
    files: DataFrame, keep: Sequence[str] = REPORT_FILE_KEY, *, share_rows: bool = False
) -> DataFrame:
    """Read report files from any mix of feeds into the raw layout in a single pass.

    A file with no rows produces a placeholder row for which `is_data_row` is false; if the file
    is unreadable, the placeholder has a ``reason`` and a ``message``.

    Each file is parsed by one task. For a few very large files, ``share_rows`` rebalances the rows
    before casting and validation, which dominate the runtime, at the cost of a shuffle.
    """
    blocks = unpack_reports(files, keep)
    return to_raw_rows(blocks.hint("rebalance") if share_rows else blocks).drop(
        "header"
    )


def is_data_row() -> Column:
    """Check whether a scanned row holds data, as opposed to a placeholder for a file with none."""
    return col("position").isNotNull()


def is_rejected_file() -> Column:
    """Check whether a scanned row or block represents an unreadable file."""
    return col("reason").isNotNull()
