"""The Parquet price table, which stores the same rows as the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattbook.feeds import (
    NODE_KEYS,
    PRICE_COLUMNS,
    PRICE_SCHEMA,
    SERIES_MONTH_KEYS,
    STORED_HOUR_KEYS,
)
from wattbook.operators.merge import merge_rows
from wattbook.scratch import scratch_scope
from wattbook.sinks.table import MARKET_BUCKETS, MarketTable


class PriceTable(MarketTable):
    """Price rows, partitioned by curve, month and market bucket, and sorted by series and hour."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = MARKET_BUCKETS):
        sort_columns = (*NODE_KEYS, *STORED_HOUR_KEYS)
        super().__init__(
            spark, path, PRICE_SCHEMA, ("curve", "year_month"), sort_columns, buckets
        )

    def merge(self, prices: DataFrame, *, exact: bool = False) -> None:
        """Merge ``prices`` into the table using `merge_rows`, evaluating the input only once.

        A series and month with no incoming rows is left unchanged, including any duplicates.
        Partitions with no incoming rows are neither read nor rewritten.
        """
        with scratch_scope():
            incoming, partitions = self.pin_changes(prices.select(*PRICE_COLUMNS))
            affected_keys = incoming.select(*SERIES_MONTH_KEYS).distinct()
            stored = self.read(partitions)
            affected = stored.join(affected_keys, list(SERIES_MONTH_KEYS), "left_semi")
            unaffected = stored.join(
                affected_keys, list(SERIES_MONTH_KEYS), "left_anti"
            )
            n_rows = incoming.unionByName(stored).count()
            merged = merge_rows(
                affected,
                incoming,
                exact=exact,
                partition_by=SERIES_MONTH_KEYS,
                n_rows=n_rows,
            )
            rows = merged.select(*PRICE_COLUMNS).unionByName(unaffected)
            self.rewrite(rows, partitions, n_rows=n_rows)
