"""Shared support for streaming jobs: checkpointing and idempotent micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattbook.operators.columns import stack
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.scratch import scratch_scope
from wattbook.sinks.table import MARKET_BUCKETS, MarketTable, Partition
from wattbook.storage import Folder, qualify_path


@dataclass(frozen=True)
class PartitionSpec:
    """How a job's tables are partitioned: by day or by month, and into ``buckets`` of markets.

    A late row rewrites one bucket of one period. Daily partitions suit a live stream; monthly
    ones suit a backfill whose batches span weeks. The spec does not affect results, but cannot
    be changed for an existing job.
    """

    by_month: bool = False
    buckets: int = MARKET_BUCKETS

    def period(self, date_col: str) -> Column:
        """Return the start date of the period containing ``date_col``."""
        return (trunc(date_col, "month") if self.by_month else col(date_col)).alias(
            "period"
        )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and state tables under ``root``.

    After a failure Spark retries the last batch with the same batch ID, so `apply` must be
    idempotent, even if a previous attempt failed partway through.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def fix(self, partition_spec: PartitionSpec) -> PartitionSpec:
        """Persist the partition spec for a new job, or validate that it is unchanged on restart."""
        folder = Folder(self.root)
        requested_spec = repr(partition_spec).encode()
        if (stored_spec := folder.read("filing")) is None:
            folder.write("filing", requested_spec)
        elif stored_spec != requested_spec:
            raise ValueError(f"{self.root} was started with {stored_spec.decode()}")
        return partition_spec

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of `prepare`'s output into storage."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, with trigger interval ``every``, or ``availableNow`` if unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all new input since the last run, then stop."""
        self.start(*streams).awaitTermination()


class RunningAggregates(MarketTable):
    """Running aggregates with one row per ``key``, partitioned by ``period`` and market.

    Arbitrarily late rows are included, so a watermark could never evict state from a state store.
    The state is kept in this table instead. A batch reads and rewrites only the partitions it
    affects, so its cost does not grow with the number of previous batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, values_ddl: str, buckets: int
    ):
        self.key = [*StructType.fromDDL(key).names, "period"]
        schema = f"{key}, {values_ddl}, batch_id long, period date"
        super().__init__(spark, path, schema, ["period"], self.key, buckets)

    def fold(
        self,
        batch_aggs: DataFrame,
        batch_id: int,
        agg_funcs: Mapping[str, Callable[[Column], Column]],
        derived_cols: Mapping[str, Column] | None = None,
        together: Sequence[str] = (),
    ) -> list[Partition]:
        """Merge ``batch_aggs`` into the table using ``agg_funcs``; return the affected partitions.

        Each stored row records the last batch that updated it, so a retry leaves it unchanged.
        Rows with equal values in the key columns ``together`` are co-located to aid compression.
        """
        batch_aggs, partitions = self.pin_changes(batch_aggs)
        is_already_merged = col("batch_id") == batch_id
        agg_exprs = (
            coalesce(
                F.max(when(is_already_merged, col(name))), agg_func(col(name))
            ).alias(name)
            for name, agg_func in agg_funcs.items()
        )
        last_batch_id = F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id")
        combined = stack([self.read(partitions), batch_aggs])
        n_rows = combined.count()
        combined = repartition_by_row_count(
            combined, *(together or self.key), n_rows=n_rows
        )
        merged = combined.groupBy(*self.key).agg(*agg_exprs, last_batch_id)
        self.rewrite(merged.withColumns(derived_cols or {}), partitions, n_rows=n_rows)
        return partitions
