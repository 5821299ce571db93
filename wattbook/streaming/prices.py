"""Streaming jobs that write loaded report rows to price tables. Each expects its feed's schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattbook.feeds import AS, DAM, HOUR_KEYS, MARKET_DAY_KEYS, NODE_KEYS, RTM
from wattbook.functions.prices import mean_from_sums, price_sums, round_price
from wattbook.operators.revisions import has_valid_interval, recency_order
from wattbook.operators.rows import to_raw_layout, to_readings
from wattbook.operators.series import dam_prices, unpivot_curves
from wattbook.operators.transforms import filter_complete_hours, pivot_services
from wattbook.sinks.price_table import PriceTable
from wattbook.sinks.table import WriteDistribution, MarketTable, Table
from wattbook.streaming.job import PartitionSpec, StreamJob, RunningAggregates

_HOUR_SCHEMA = "date timestamp_ntz, repeated_hour_flag int"
_SUMS_SCHEMA = "micros double, remainder double, n_rows long"
_SUM_AGGS = dict.fromkeys(("micros", "remainder", "n_rows"), F.sum)
_MIN_MAX_AGGS = {"min_price": F.min, "max_price": F.max}


def _batch_sum_exprs() -> Sequence[Column]:
    return [expr.alias(name) for name, expr in zip(_SUM_AGGS, price_sums(col("price")))]


def _mean_price_expr() -> Column:
    return round_price(mean_from_sums(*map(col, _SUM_AGGS)))


class DamMerge(StreamJob):
    """Merges day-ahead rows into a price table. The merge is a set union, so it is idempotent."""

    def __init__(self, spark: SparkSession, root: str, table: PriceTable):
        super().__init__(spark, root)
        self.table = table

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(dam_prices(to_readings(to_raw_layout(batch, DAM))), exact=True)


class RtmHourly(StreamJob):
    """Maintains each node's hourly real-time mean, count, minimum and maximum in ``table``."""

    def __init__(
        self, spark: SparkSession, root: str, filing: PartitionSpec = PartitionSpec()
    ):
        super().__init__(spark, root)
        self.filing = self.fix(filing)
        key_ddl = f"iso string, node string, {_HOUR_SCHEMA}"
        values_ddl = f"rtm double, {_SUMS_SCHEMA}, min_price double, max_price double"
        self.table = RunningAggregates(
            spark, f"{self.root}/hours", key_ddl, values_ddl, filing.buckets
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        min_max_exprs = (
            agg_func("price").alias(name) for name, agg_func in _MIN_MAX_AGGS.items()
        )
        batch_aggs = (
            to_readings(to_raw_layout(batch, RTM))
            .groupBy(*NODE_KEYS, *HOUR_KEYS, self.filing.period("delivery_day"))
            .agg(*_batch_sum_exprs(), *min_max_exprs)
        )
        self.table.fold(
            batch_aggs, batch_id, _SUM_AGGS | _MIN_MAX_AGGS, {"rtm": _mean_price_expr()}
        )


class CompleteServiceHours(StreamJob):
    """Maintains the complete ancillary service hours in ``table``, one row per curve.

    A new service changes the set required for its whole day, so completeness is re-evaluated for
    each affected day, and hours that are no longer complete are deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, filing: PartitionSpec = PartitionSpec()
    ):
        super().__init__(spark, root)
        self.filing = self.fix(filing)
        hour_ddl = f"iso string, partition_date date, {_HOUR_SCHEMA}"
        key_ddl = f"{hour_ddl}, ancillary_type string"
        self._sums = RunningAggregates(
            spark, f"{self.root}/sums", key_ddl, _SUMS_SCHEMA, filing.buckets
        )
        schema = f"{hour_ddl}, curve string, price double, period date"
        self.table = MarketTable(
            spark,
            f"{self.root}/hours",
            schema,
            ["period"],
            (*MARKET_DAY_KEYS, *HOUR_KEYS),
            filing.buckets,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        period = self.filing.period("partition_date")
        readings = to_readings(to_raw_layout(batch, AS))
        sums = readings.groupBy(
            *MARKET_DAY_KEYS, *HOUR_KEYS, "ancillary_type", period
        ).agg(*_batch_sum_exprs())
        partitions = self._sums.fold(sums, batch_id, _SUM_AGGS)
        means = self._sums.read(partitions).withColumn("price", _mean_price_expr())
        complete_hours = unpivot_curves(pivot_services(filter_complete_hours(means)))
        self.table.replace(complete_hours.select("*", period), partitions)


class LatestPrices(StreamJob):
    """Maintains the latest real-time price for each node in ``table``.

    The state is one row per node and does not grow with time, so Spark's state store holds it.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"iso string, node string, {_HOUR_SCHEMA}, delivery_interval int,"
            " received_at timestamp_ntz, price double, n_rows long, feed string"
        )
        self.table = Table(spark, f"{self.root}/board", schema, ["feed"], NODE_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = to_readings(to_raw_layout(stream, RTM)).filter(has_valid_interval())
        latest_prices = readings.groupBy("feed", *NODE_KEYS).agg(
            F.max(recency_order()).alias("newest"), count("*").alias("n_rows")
        )
        return latest_prices.select("feed", *NODE_KEYS, "newest.*", "n_rows")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(batch, layout=WriteDistribution.AS_COMPUTED)
