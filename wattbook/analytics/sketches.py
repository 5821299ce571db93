"""Quantiles and distinct counts from sketches, which merge map-side and stay small under skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from wattbook.feeds import HOUR_KEYS, NODE_KEYS
from wattbook.functions.clock import format_year_month

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# These give a rank error of 0.1% on quantiles and a standard error of 0.8% on distinct counts.
_QUANTILE_ACCURACY = 1_000
_SKETCH_BITS = 14


def estimate_price_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of each node's monthly price duration curve, without interpolation."""
    estimates = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    monthly_quantiles = readings.groupBy(
        *NODE_KEYS, trunc("delivery_day", "month").alias("month")
    ).agg(count("*").alias("n_rows"), estimates.alias("estimates"))
    return monthly_quantiles.select(
        *NODE_KEYS,
        format_year_month(col("month")).alias("calendar_month"),
        "n_rows",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_feed_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate distinct names and name-hours per feed, by partition month and over ``all`` months.

    Overall counts come from merging the monthly HyperLogLog sketches, which avoids a second scan.
    """

    def build_hll_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64("iso", "name", *columns), _SKETCH_BITS)

    monthly_sketches = readings.groupBy(
        "feed", trunc("partition_date", "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        build_hll_sketch().alias("names"),
        build_hll_sketch(*HOUR_KEYS).alias("hours"),
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_year_month(col("month")), lit("all")))
        )
        .groupBy("feed", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("names")).alias("approx_names"),
            hll_sketch_estimate(hll_union_agg("hours")).alias("approx_hours"),
        )
    )
