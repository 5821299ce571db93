"""Select the report files to read for each partition date.

A manifest lists report objects with metadata parsed from their keys. Files are selected from the
manifest, so a run never opens a file that it does not need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_add, lit, row_number

from wattbook.feeds import FEEDS, FIRST_DAY, Feed
from wattbook.functions.clock import format_year_month, wall_clock_literal
from wattbook.functions.keys import extract_feed_name, key_date

FILE_KEY = ("iso", "object_key")
FEED_DAY_KEY = ("iso", "feed", "partition_date")


@dataclass(frozen=True)
class Days:
    """The partition dates of a run: an inclusive range or an explicit list."""

    first: date = FIRST_DAY
    last: date = date.max
    listed: tuple[date, ...] | None = None

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the last day, {self.last}, is before the first, {self.first}"
            )

    @classmethod
    def of(cls, days: Iterable[date]) -> Days:
        """Create an instance from explicit dates, ignoring order and duplicates."""
        return cls(first=date.min, listed=tuple(sorted(set(days))))

    def __contains__(self, day: date) -> bool:
        return (
            day in self.listed
            if self.listed is not None
            else self.first <= day <= self.last
        )

    def covers(self, day: Column) -> Column:
        if self.listed is not None:
            return day.isin(list(self.listed))
        first, last = (
            lit(bound.isoformat()).cast("date") for bound in (self.first, self.last)
        )
        return day.between(first, last)


@dataclass(frozen=True)
class PickRule:
    """Settings for assigning files to partition dates and selecting among them.

    A file's partition date is ``lag_days`` after the date in its key. Unless ``all_files`` is set,
    only the file with the smallest key is selected for each date, even if it has no rows.
    Files that arrived after ``arrived_by`` are excluded before selection.
    """

    lag_days: int = 1
    all_files: bool = False
    arrived_by: datetime | None = None


ALL_DAYS = Days()
FIRST_FILE = PickRule()


def to_manifest(objects: DataFrame, lag_days: int = FIRST_FILE.lag_days) -> DataFrame:
    """Derive ``feed``, ``file_date``, ``partition_date`` and ``year_month`` from the object key."""
    key = col("object_key")
    return (
        objects.withColumns(
            {"feed": extract_feed_name(key), "file_date": key_date(key)}
        )
        .withColumn("partition_date", date_add("file_date", lag_days))
        .withColumn("year_month", format_year_month(col("partition_date")))
    )


def with_feed(objects: DataFrame) -> DataFrame:
    """Add ``feed`` and drop objects that match no feed. Keys do not need to contain a date."""
    return objects.withColumn("feed", extract_feed_name(col("object_key"))).dropna(
        subset="feed"
    )


def filter_manifest(
    manifest: DataFrame, feeds: Sequence[Feed] = FEEDS, days: Days = ALL_DAYS
) -> DataFrame:
    """Filter the manifest to the given feeds and partition dates."""
    matches_feed = col("feed").isin([feed.name for feed in feeds])
    return manifest.filter(matches_feed & days.covers(col("partition_date")))


def first_file_per_day(files: DataFrame) -> DataFrame:
    """Return the file with the smallest object key for each market, feed and partition date."""
    rank = row_number().over(Window.partitionBy(*FEED_DAY_KEY).orderBy("object_key"))
    return files.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def select_files(
    objects: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    days: Days = ALL_DAYS,
    rule: PickRule = FIRST_FILE,
) -> DataFrame:
    """Return the manifest of files to read for the given ``feeds`` and ``days``."""
    if rule.arrived_by is not None:
        objects = objects.filter(
            col("modified_at") <= wall_clock_literal(rule.arrived_by)
        )
    files = filter_manifest(to_manifest(objects, rule.lag_days), feeds, days)
    return files if rule.all_files else first_file_per_day(files)


def mark_picked(objects: DataFrame) -> DataFrame:
    """Return the full manifest, with ``picked`` set to true for files that a daily run selects."""
    selected_files = select_files(objects.select(*FILE_KEY)).select(
        *FILE_KEY, lit(True).alias("picked")
    )
    return (
        to_manifest(objects)
        .join(selected_files, list(FILE_KEY), "left")
        .fillna({"picked": False})
    )
