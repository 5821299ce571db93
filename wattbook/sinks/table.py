"""A partitioned Parquet table that is updated by overwriting whole partitions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattbook.operators.columns import quoted
from wattbook.operators.partitioning import tasks_for
from wattbook.scratch import materialize_with_metrics
from wattbook.storage import Folder, qualify_path

Partition = tuple
MARKET_BUCKETS = 16

_WHOLE_TABLE: Partition = ()
_SWAP, _BUCKETS = "_swap.json", "_buckets"


class WriteDistribution(Enum):
    """How a write distributes rows across tasks. All modes sort the rows within each file."""

    BALANCED = "files of even size: large partitions are split, small ones share a task"
    ORDERED = (
        "as balanced, and the files of a partition also follow each other in order"
    )
    AS_COMPUTED = "no shuffle, for rows that are already spread evenly"


class Table:
    """A Parquet directory with an explicit schema. Concurrent writers are not supported.

    A partition is a tuple of values for the leading ``partition_by`` columns. These are curves,
    calendar periods and a fixed number of buckets, so partition lists stay small regardless of
    table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(qualify_path(spark, path))
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def _key(self, partition: Partition) -> str:
        if not all(re.fullmatch(r"[\w-]+", str(value)) for value in partition):
            raise ValueError(f"{partition!r} is not a partition of {self.folder.uri}")
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _no_rows(self) -> DataFrame:
        nulls = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*nulls).limit(0)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add derived partition columns. A no-op unless overridden by a subclass."""
        return df

    def _partitions_seen(self) -> Column:
        return collect_set(struct(*self.partition_by)).alias("partitions")

    def _lies_in(self, partitions: Sequence[Partition]) -> Column:
        values = array(*(col(name).cast("string") for name in self.partition_by))
        prefixes = (
            F.slice(values, 1, length) for length in range(len(self.partition_by) + 1)
        )
        target_keys = ["/".join(map(str, partition)) for partition in partitions]
        return greatest(
            *(array_join(prefix, "/").isin(target_keys) for prefix in prefixes)
        )

    def _unfinished_swap(self) -> tuple[DataFrame, list[Partition]] | None:
        """Return the staged rows and target partitions of an incomplete `rewrite`, if any."""
        if not (swap := json.loads(self.folder.read(_SWAP) or "{}")):
            return None
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.folder.uri}/{swap['rows']}"
        )
        return staged_df, list(map(tuple, swap["partitions"]))

    def _finish_swap(self, layout: WriteDistribution, n_rows: int = 0) -> None:
        if swap := self._unfinished_swap():
            self._write(*swap, layout, n_rows)
            self.folder.write(_SWAP, b"{}")

    def _write(
        self,
        df: DataFrame,
        extra_partitions: Iterable[Partition],
        layout: WriteDistribution,
        n_rows: int,
    ) -> None:
        n_tasks = tasks_for(self.spark, n_rows)
        if layout is not WriteDistribution.AS_COMPUTED and n_tasks > tasks_for(
            self.spark, 0
        ):
            # The hash lets range partitioning split rows that have the same sort key.
            tiebreaker = xxhash64(*map(quoted, df.columns))
            df = df.repartitionByRange(
                n_tasks, *self.partition_by, *self.sort_by, tiebreaker
            )
            layout = WriteDistribution.AS_COMPUTED
        self._overwrite(df, extra_partitions, layout)

    def _overwrite(
        self,
        df: DataFrame,
        extra_partitions: Iterable[Partition],
        layout: WriteDistribution,
    ) -> None:
        sort_columns = [*self.partition_by, *self.sort_by]
        if layout is WriteDistribution.ORDERED:
            df = df.repartitionByRange(*sort_columns)
        elif layout is WriteDistribution.BALANCED:
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        (
            df.observe(observation, self._partitions_seen())
            .sortWithinPartitions(*sort_columns)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.folder.uri, mode="overwrite", partitionBy=list(self.partition_by)
            )
        )
        keys_to_clear = set(map(self._key, extra_partitions)) - set(
            map(self._key, observation.get["partitions"])
        )
        for key in filter(self.folder.exists, keys_to_clear):
            empty_df = self._no_rows().drop(*self.partition_by)
            empty_df.write.parquet(f"{self.folder.uri}/{key}", mode="overwrite")

    def has(self, partition: Partition) -> bool:
        return self.folder.exists(self._key(partition))

    def read(self, partitions: Iterable[Partition] = (_WHOLE_TABLE,)) -> DataFrame:
        """Read the table, or only ``partitions`` without listing the rest. May return no rows."""
        partitions, stored_df = list(partitions), self._no_rows()
        if paths := [
            f"{self.folder.uri}/{self._key(p)}" for p in partitions if self.has(p)
        ]:
            reader = self.spark.read.schema(self.schema).option(
                "basePath", self.folder.uri
            )
            stored_df = reader.parquet(*paths).select(*self.schema.names)
        if swap := self._unfinished_swap():
            staged_df, staged_partitions = swap
            stored_df = stored_df.filter(~self._lies_in(staged_partitions))
            return stored_df.unionByName(staged_df.filter(self._lies_in(partitions)))
        return stored_df

    def pin_changes(self, df: DataFrame) -> tuple[DataFrame, list[Partition]]:
        """Materialize incoming rows and return them with the partitions they affect."""
        materialized_df, metrics = materialize_with_metrics(
            self._placed(df), partitions=self._partitions_seen()
        )
        return materialized_df.select(*df.columns), list(
            map(tuple, metrics["partitions"])
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        layout: WriteDistribution = WriteDistribution.BALANCED,
        n_rows: int = 0,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``.

        Use this for data that can be recomputed. Spark commits new files only after every task
        has succeeded, but an application crash during the commit can leave a partition empty.
        Pass an estimated ``n_rows`` to size the tasks of a large write by rows instead of bytes.
        """
        self._finish_swap(layout)
        self._write(
            self._placed(df).select(*self.schema.names), partitions, layout, n_rows
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[Partition],
        layout: WriteDistribution = WriteDistribution.BALANCED,
        n_rows: int = 0,
    ) -> None:
        """Like `replace`, but safe when ``df`` is derived from the ``partitions`` it overwrites.

        The rows are first staged in the table directory, along with a swap marker. If the
        application then crashes, readers see the staged rows and the next write completes the swap.
        """
        self._finish_swap(layout)
        df = self._placed(df).select(*self.schema.names)
        if not any(map(self.has, partitions)):
            return self._write(df, (), layout, n_rows)
        staging_dir, remove_staged = self.folder.new_subfolder("_staged")
        staging_key = f"{staging_dir}/rows"
        observation = Observation()
        df = df.observe(
            observation, self._partitions_seen(), count("*").alias("n_rows")
        )
        try:
            df.write.parquet(f"{self.folder.uri}/{staging_key}")
        except BaseException:
            remove_staged()
            raise
        swap = {
            "rows": staging_key,
            "partitions": list({*partitions, *observation.get["partitions"]}),
        }
        self.folder.write(_SWAP, json.dumps(swap, default=str).encode())
        self._finish_swap(layout, observation.get["n_rows"])
        remove_staged()


class MarketTable(Table):
    """A table that is subpartitioned by a hash of the market column, ``iso``.

    Updating one market leaves the files in other buckets untouched. ``buckets`` applies only to
    a new table and is persisted with it. The bucket column is hidden from readers and writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        buckets: int = MARKET_BUCKETS,
    ):
        super().__init__(
            spark, path, f"{schema}, bucket int", (*partition_by, "bucket"), sort_by
        )
        self._buckets_if_new = buckets

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.folder.exists(_BUCKETS):
            if self.folder.children():
                raise ValueError(
                    f"{self.folder.uri} holds no table that is split by market"
                )
            self.folder.write(_BUCKETS, str(self._buckets_if_new).encode())
        n_buckets = int(self.folder.read(_BUCKETS))
        return df.withColumn(
            "bucket", pmod(xxhash64("iso"), lit(n_buckets)).cast("int")
        )

    def read(self, partitions: Iterable[Partition] = (_WHOLE_TABLE,)) -> DataFrame:
        return super().read(partitions).drop("bucket")
