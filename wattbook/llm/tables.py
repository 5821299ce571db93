"""DataFrame helpers shared by the operators: size-aware lookups and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wattbook.llm.expressions import unique_column_name
from wattbook.operators.partitioning import with_shuffle_hint
from wattbook.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
_FILTER_WORDS = 1 << 18


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, broadcasting it if it is small enough to avoid a shuffle."""
    materialized, metrics = materialize_with_metrics(
        rows, size=F.sum(octet_length(to_json(struct("*"))))
    )
    return (
        broadcast(materialized)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` appears in ``ids``, which can be arbitrarily large.

    Only a bounded-size Bloom filter is broadcast. It drops most non-matching rows before the
    shuffle, and a semi join removes the false positives.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    shift = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), shift)
    bloom = ids.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    might_contain = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(mask) != 0
    )
    candidates = rows.join(broadcast(bloom), might_contain, "semi")
    return candidates.join(with_shuffle_hint(ids.select(key).distinct()), key, "semi")


def with_offset(
    rows: DataFrame, name: str, group: str, order_cols: Sequence[str], size: str
) -> DataFrame:
    """Add column ``name`` with the exclusive running total of ``size`` within each ``group``.

    Rows are range-partitioned, so a large group is spread across tasks. Only one group can continue
    from the previous partition, so at most one carry-over total per partition is broadcast.
    """
    partition_col, carry_col, carry_partition_col, carry_group_col = (
        unique_column_name(rows, base_name)
        for base_name in ("part", "carry", "carry_part", "carry_group")
    )
    partitioned = materialize(
        rows.repartitionByRange(group, *order_cols).withColumn(
            partition_col, spark_partition_id()
        )
    )
    carry_window = Window.partitionBy(carry_group_col).orderBy(carry_partition_col)
    partition_offsets = (
        partitioned.groupBy(
            col(group).alias(carry_group_col),
            col(partition_col).alias(carry_partition_col),
        )
        .agg(F.sum(size).alias(carry_col))
        .withColumn(carry_col, F.sum(carry_col).over(carry_window) - col(carry_col))
        .filter(col(carry_col) > 0)
    )
    join_condition = (col(partition_col) == col(carry_partition_col)) & col(
        group
    ).eqNullSafe(col(carry_group_col))
    running_window = (
        Window.partitionBy(partition_col, group)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(broadcast(partition_offsets), join_condition, "left")
        .withColumn(
            name, zeroifnull(carry_col) + F.sum(size).over(running_window) - col(size)
        )
        .drop(partition_col, carry_col, carry_partition_col, carry_group_col)
    )
