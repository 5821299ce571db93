"""Keyed table of current day-ahead prices, with corrections applied as upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from wattbook.feeds import DAM, NODE_KEYS, STORED_HOUR_KEYS
from wattbook.functions.clock import format_year_month
from wattbook.operators.revisions import get_latest_readings
from wattbook.operators.series import max_per_hour
from wattbook.scratch import scratch_scope
from wattbook.sinks.table import MARKET_BUCKETS, MarketTable

_KEY_COLUMNS = (*NODE_KEYS, *STORED_HOUR_KEYS)
_SCHEMA = (
    "iso string, node string, hour_start timestamp_ntz, repeated_hour_flag int, price double,"
    " received_at timestamp_ntz, action string, calendar_month string"
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("calendar_month", format_year_month(col("hour_start")))


class CurrentPrices(MarketTable):
    """One day-ahead price per node and hour, with the time its report was received.

    ``action`` records that report's effect: ``inserted``, ``updated`` or ``unchanged``. A seeded
    row that no report has matched yet is ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = MARKET_BUCKETS):
        super().__init__(
            spark, path, _SCHEMA, ["calendar_month"], _KEY_COLUMNS, buckets
        )

    def seed(self, prices: DataFrame) -> None:
        """Initialize from a price table, using the maximum day-ahead price per node and hour."""
        max_prices = max_per_hour(prices.filter(col("curve") == DAM.name))
        audit_columns = {
            "received_at": lit(None).cast("timestamp_ntz"),
            "action": lit("kept"),
        }
        self.replace(_with_month(max_prices).withColumns(audit_columns))

    def upsert(self, readings: DataFrame) -> None:
        """Upsert day-ahead readings, keeping the latest per key and breaking ties by highest price.

        The stored row is part of the comparison, so out-of-order and duplicate reports are safe.
        """
        updates = get_latest_readings(
            readings.withColumnRenamed("date", "hour_start"), _KEY_COLUMNS
        )
        with scratch_scope():
            updates, partitions = self.pin_changes(
                _with_month(
                    updates.select(
                        *_KEY_COLUMNS, struct("received_at", "price").alias("new")
                    )
                )
            )
            joined = self.read(partitions).join(
                updates, [*_KEY_COLUMNS, "calendar_month"], "full"
            )
            # Nulls sort first within a struct, so any incoming row supersedes a seeded or missing one.
            should_apply = col("new") > struct("received_at", "price")
            action = (
                when(col("price").isNull(), "inserted")
                .when(col("price") == col("new.price"), "unchanged")
                .otherwise("updated")
            )
            new_values = {
                "price": col("new.price"),
                "received_at": col("new.received_at"),
            }
            merged_columns = {
                name: when(should_apply, value).otherwise(col(name))
                for name, value in {**new_values, "action": action}.items()
            }
            self.rewrite(joined.withColumns(merged_columns), partitions)
