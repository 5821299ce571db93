"""Alerts for large price spreads between the real-time and day-ahead streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, when

from wattbook.feeds import DAM, HOUR_KEYS, NODE_KEYS, RTM, Feed
from wattbook.functions.prices import round_price
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import (
    repartition_by_row_count,
    repartition_for_parallelism,
)
from wattbook.operators.rows import to_raw_layout, to_readings
from wattbook.scratch import materialize
from wattbook.sinks.table import WriteDistribution, Table
from wattbook.streaming.job import PartitionSpec, StreamJob, RunningAggregates

SPREAD_ALERT_THRESHOLD = 100.0

_NUM_SALT_BUCKETS = 16
_NODE_HOUR_KEY = [*HOUR_KEYS, *NODE_KEYS]
_NODE_PERIOD_KEY = [*NODE_KEYS, "period"]
_SLOT_SCHEMA = "iso string, node string, date timestamp_ntz, repeated_hour_flag int, delivery_interval int"


class SpreadAlerts(StreamJob):
    """Joins the two streams on node and hour, with no limit on how late either side arrives.

    Each distinct alert is written to ``table`` once, by the micro-batch that completes the pair,
    so consumers can read the table incrementally by ``batch_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: float = SPREAD_ALERT_THRESHOLD,
        filing: PartitionSpec = PartitionSpec(),
    ):
        super().__init__(spark, root)
        self.threshold, self.filing = threshold, self.fix(filing)
        quote_schema = f"feed string, {_SLOT_SCHEMA}, price double"
        self._quotes = RunningAggregates(
            spark, f"{self.root}/quotes", quote_schema, "since long", filing.buckets
        )
        alert_schema = (
            f"{_SLOT_SCHEMA}, rtm double, dam double, spread double, batch_id long"
        )
        self.table = Table(spark, f"{self.root}/alerts", alert_schema, ["batch_id"])

    def prepare(self, dam_stream: DataFrame, rtm_stream: DataFrame) -> DataFrame:
        return stack([to_raw_layout(dam_stream, DAM), to_raw_layout(rtm_stream, RTM)])

    def _is_wide(self, left_column: str, right_column: str) -> Column:
        return (
            F.abs(round_price(col(left_column) - col(right_column))) >= self.threshold
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write new alerts for a micro-batch.

        Only prices at least ``threshold`` away from the other feed's hourly min or max are joined.
        """
        readings_df = to_readings(batch).select("*", self.filing.period("delivery_day"))
        new_quotes_df = readings_df.select(
            *self._quotes.key, lit(batch_id).alias("since")
        )
        partitions = self._quotes.fold(
            new_quotes_df, batch_id, {"since": F.min}, together=_NODE_PERIOD_KEY
        )
        hour_window = Window.partitionBy(*_NODE_PERIOD_KEY, *HOUR_KEYS)
        price_bounds = {
            f"{feed.name}_{bound}": agg_func(
                when(col("feed") == feed.name, col("price"))
            )
            for feed in (DAM, RTM)
            for bound, agg_func in (("low", F.min), ("high", F.max))
        }
        hourly_aggs = {**price_bounds, "last_batch": F.max("since")}

        def has_wide_spread(other_feed: Feed) -> Column:
            conditions = (
                self._is_wide("price", f"{other_feed.name}_{bound}")
                for bound in ("low", "high")
            )
            return greatest(*conditions)

        candidates_df = materialize(
            repartition_by_row_count(self._quotes.read(partitions), *_NODE_PERIOD_KEY)
            .withColumns(
                {name: agg.over(hour_window) for name, agg in hourly_aggs.items()}
            )
            .filter(col("last_batch") == batch_id)
            .filter(
                when(col("feed") == RTM.name, has_wide_spread(DAM)).otherwise(
                    has_wide_spread(RTM)
                )
            )
            .drop(*hourly_aggs)
        )

        def get_candidates(feed: Feed, *extra_keys: str) -> DataFrame:
            return (
                candidates_df.filter(col("feed") == feed.name)
                .groupBy(*_NODE_HOUR_KEY, *extra_keys, col("price").alias(feed.name))
                .agg(F.min("since").alias(f"{feed.name}_since"))
            )

        # Salt the join key to avoid skew when an hour has many corrections in both feeds.
        rtm_df = get_candidates(RTM, "delivery_interval")
        rtm_df = rtm_df.withColumn("salt", pmod(F.hash("rtm"), lit(_NUM_SALT_BUCKETS)))
        dam_df = get_candidates(DAM).withColumn(
            "salt", explode(lit(list(range(_NUM_SALT_BUCKETS))))
        )
        alerts_df = (
            repartition_for_parallelism(rtm_df, *_NODE_HOUR_KEY, "salt")
            .join(dam_df, [*_NODE_HOUR_KEY, "salt"])
            .withColumn("batch_id", greatest("rtm_since", "dam_since"))
            .filter(self._is_wide("rtm", "dam") & (col("batch_id") == batch_id))
            .withColumn("spread", round_price(col("rtm") - col("dam")))
        )
        self.table.replace(alerts_df, layout=WriteDistribution.AS_COMPUTED)
