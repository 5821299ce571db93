"""Union and deduplicate existing and incoming rows. Used by every publish step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from wattbook.functions.prices import round_price
from wattbook.operators.partitioning import repartition_by_row_count


def merge_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    *,
    exact: bool = False,
    partition_by: str | Sequence[str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Union and deduplicate two same-schema DataFrames, adding ``in_old`` and ``in_new`` flags.

    This is not an upsert: a corrected ``price`` becomes a separate row alongside the old one.
    Prices are compared to six decimal places, or without rounding if ``exact`` is set, and nulls
    compare equal. When prices match, the old value is kept, so the merge is idempotent.

    With ``partition_by``, the merge's single shuffle uses only those columns, so a downstream step
    can reuse the partitioning at the cost of map-side deduplication. Partitions are sized from
    ``n_rows``, the combined row count of both inputs, which is computed if omitted.
    """
    group_cols = [name for name in new_df.columns if name != "price"]
    price, is_old = col("price"), col("is_old")
    combined = old_df.withColumn("is_old", lit(True)).unionByName(
        new_df.withColumn("is_old", lit(False))
    )
    if partition_by:
        partition_cols = (
            [partition_by] if isinstance(partition_by, str) else partition_by
        )
        combined = repartition_by_row_count(combined, *partition_cols, n_rows=n_rows)
    return (
        combined.withColumn("compared", price if exact else round_price(price))
        .groupBy(*group_cols, "compared")
        .agg(
            coalesce(F.min(when(is_old, price)), F.min(price)).alias("price"),
            bool_or(is_old).alias("in_old"),
            bool_or(~is_old).alias("in_new"),
        )
        .drop("compared")
    )
