"""Read a dataset: a directory of Parquet tables capturing a deployment's inputs and outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattbook.feeds import FEEDS, PRICE_SCHEMA, Feed
from wattbook.operators.columns import stack
from wattbook.operators.rows import to_raw_layout, to_readings

_ARRIVAL_SCHEMA = (
    "report_id long, iso string, partition_date date, received_at timestamp_ntz"
)
_OBJECT_SCHEMA = "object_key string, modified_at timestamp_ntz, content binary"


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _snapshot(self, name: str, schema: str) -> DataFrame:
        return self._table(name, schema).withColumn(
            "size_bytes", length("content").cast("long")
        )

    def loaded(self, feed: Feed) -> DataFrame:
        """Read a feed's report rows as loaded, with their source column names."""
        return self._table(
            f"{feed.name}_raw", f"{_ARRIVAL_SCHEMA}, {feed.loaded_schema}"
        )

    def raw(self, *feeds: Feed) -> DataFrame:
        """Union the loaded rows of the given feeds (all three by default) in the raw layout."""
        return stack(to_raw_layout(self.loaded(feed), feed) for feed in feeds or FEEDS)

    def readings(self, *feeds: Feed) -> DataFrame:
        """Return the valid, priced rows of the given feeds (all three by default)."""
        return to_readings(self.raw(*feeds))

    def stored_prices(self) -> DataFrame:
        """Read the price table written by previous runs."""
        return self._table("stored_prices", PRICE_SCHEMA)

    def report_files(self) -> DataFrame:
        """Read the snapshot of every market's input bucket."""
        return self._snapshot("report_files", f"iso string, {_OBJECT_SCHEMA}")

    def monthly_files(self) -> DataFrame:
        """Read the snapshot of the output bucket."""
        return self._snapshot("monthly_files", _OBJECT_SCHEMA)
