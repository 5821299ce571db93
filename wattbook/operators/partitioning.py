"""Partitioning helpers for stages that adaptive query execution (AQE) partitions poorly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from wattbook.scratch import materialize
from wattbook.session import is_local

ROWS_PER_TASK = 500_000

_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return a task count targeting `ROWS_PER_TASK` rows each, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_by_row_count(
    df: DataFrame, *partition_cols: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``partition_cols``, scaling the number of partitions with the row count.

    Spark sizes tasks by compressed bytes, but a price row takes fifty times that in a hash table
    or a sort. Aggregations and windows whose keys include ``partition_cols`` reuse this
    partitioning with no further shuffle, and avoid a map-side hash table of a whole input split.

    ``n_rows`` may be an estimate. If omitted, the rows are counted, which suits stored tables.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.repartition(tasks_for(df.sparkSession, n_rows), *partition_cols)


@contextmanager
def bounded_scans(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the minimum number of partitions per file scan to suit ``n_rows``.

    A map task that shuffles to more than 200 partitions buffers all its input first, and a
    typical input split holds tens of millions of prices. Spark still never creates a split
    smaller than a row group or ``spark.sql.files.openCostInBytes``.
    """
    previous_value = spark.conf.get(_SCAN_TASKS, None)
    spark.conf.set(_SCAN_TASKS, max(tasks_for(spark, n_rows), int(previous_value or 0)))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SCAN_TASKS)
        else:
            spark.conf.set(_SCAN_TASKS, previous_value)


def materialize_in_bounded_files(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in files that are small enough for `bounded_scans`."""
    return materialize(df, ROWS_PER_TASK)


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to one partition per core or, on a cluster, the shuffle partition count if higher.

    Use this for a small number of rows that are each expensive to process, such as files to open.
    AQE sizes partitions by bytes and would coalesce them into a single task.
    """
    spark = df.sparkSession
    n_partitions = spark.sparkContext.defaultParallelism
    if not is_local(spark.sparkContext.master):
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(n_partitions, *partition_cols)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither of two potentially large tables is broadcast.

    Spark chooses broadcast joins by compressed size, which for ids is a small fraction of the
    memory their hash table needs. AQE can still split a hot key.
    """
    return df.hint("merge")


def prepare_skewed_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its potentially skewed source rows.

    Spark would reuse the aggregate's partitioning for the join, preventing AQE from splitting a
    hot key. A generator expression hides that partitioning, at the cost of shuffling the aggregate.
    """
    return agg_df.select(inline(array(struct("*"))))
