"""Iterative sigma clipping to find each node's typical price range.

Readings are aggregated once into distinct prices with counts. A group's remaining prices always
form a range, so only the bounds carry over between iterations and no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    nullifzero,
    sqrt,
)

from wattbook.feeds import NODE_KEYS
from wattbook.functions.clock import format_year_month
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import prepare_skewed_join
from wattbook.scratch import materialize, materialize_with_metrics

MAX_STDDEVS = 3.5
MAX_PASSES = 10

_GROUP_KEYS = [*NODE_KEYS, "calendar_month"]


def _compute_group_stats(price_counts: DataFrame) -> DataFrame:
    """Compute each group's count, mean, min, max and clipping bounds (``low`` and ``high``).

    Moments are computed on prices shifted by the minimum and scaled by the largest magnitude.
    This avoids overflow on extreme prices and catastrophic cancellation on nearly equal ones.
    """
    price_ranges = price_counts.groupBy(*_GROUP_KEYS).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    scale = coalesce(
        nullifzero(greatest(F.abs("min_price"), F.abs("max_price"))), lit(1.0)
    )
    scaled_min = col("min_price") / scale
    count = col("count")
    offset = col("price") / scale - scaled_min
    moments = (
        price_counts.join(prepare_skewed_join(price_ranges), _GROUP_KEYS)
        .groupBy(*price_ranges.columns)
        .agg(
            F.sum(count).alias("n_remaining"),
            (F.sum(count * offset) / F.sum(count)).alias("first"),
            (F.sum(count * offset * offset) / F.sum(count)).alias("second"),
        )
    )
    mean = scaled_min + col("first")
    max_deviation = MAX_STDDEVS * sqrt(F.abs(col("second") - col("first") ** 2))
    return moments.withColumns(
        {
            "mean_price": mean * scale,
            "low": (mean - max_deviation) * scale,
            "high": (mean + max_deviation) * scale,
        }
    ).drop("first", "second")


def clip_outliers(readings: DataFrame) -> DataFrame:
    """Iteratively drop prices over 3.5 standard deviations from the mean, per node and month.

    Stops on convergence or after ten passes; ``rounds`` counts the passes that dropped rows. The
    returned mean, min and max describe the remaining prices.
    """
    month = format_year_month(col("delivery_day")).alias("calendar_month")
    remaining = price_counts = materialize(
        readings.groupBy(*NODE_KEYS, month, "price").count()
    )
    has_outliers = (col("min_price") < col("low")) | (col("high") < col("max_price"))
    stats_history = []
    for iteration in range(MAX_PASSES + 1):
        stats, metrics = materialize_with_metrics(
            _compute_group_stats(remaining), unfinished=count_if(has_outliers)
        )
        stats_history.append(stats.withColumn("rounds", lit(iteration)))
        if not metrics["unfinished"]:
            break
        bounds = stats.filter(has_outliers).select(*_GROUP_KEYS, "low", "high")
        remaining = price_counts.join(bounds, _GROUP_KEYS).filter(
            "price BETWEEN low AND high"
        )

    final_stat_cols = ("mean_price", "min_price", "max_price")
    return (
        stack(stats_history)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.max("n_remaining").alias("n_rows"),
            (F.max("n_remaining") - F.min("n_remaining")).alias("n_removed"),
            F.max("rounds").alias("rounds"),
            *(max_by(name, "rounds").alias(name) for name in final_stat_cols),
        )
    )
