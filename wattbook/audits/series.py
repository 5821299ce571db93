"""Data quality checks on the stored price table: coverage, freshness, gaps and conflicts."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from wattbook.feeds import (
    ANCILLARY_CURVES,
    FIRST_DAY,
    FLAG_COLUMN,
    SERIES_KEYS,
    SERVICE_HUBS,
    STORED_HOUR_KEYS,
)
from wattbook.functions import clock
from wattbook.functions.prices import is_priced
from wattbook.operators.partitioning import repartition_by_row_count
from wattbook.operators.series import filter_valid_hours, filter_finite_prices
from wattbook.scratch import materialize

MAX_LAG_MINUTES = 60


def _deduplicate_priced_hours(
    prices: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Return one row per series and valid priced hour, so duplicates cannot inflate a series."""
    hours = filter_finite_prices(prices).select(*SERIES_KEYS, *STORED_HOUR_KEYS)
    return filter_valid_hours(
        repartition_by_row_count(hours, *hours.columns, n_rows=n_rows).distinct()
    )


def compute_monthly_coverage(
    prices: DataFrame, end_date: date, start_date: date = FIRST_DAY
) -> DataFrame:
    """Count the valid hours that have a price, per series and calendar month in a date range."""
    month = col("month")
    counts = (
        _deduplicate_priced_hours(prices)
        .groupBy(
            *SERIES_KEYS, trunc(col("hour_start").cast("date"), "month").alias("month")
        )
        .count()
    )
    expected = prices.select(*SERIES_KEYS).distinct()
    expected = expected.withColumn(
        "month", explode(clock.month_sequence(start_date, end_date))
    )
    status = (
        when(col("priced_hours") == 0, "empty")
        .when(col("priced_hours") == col("expected_hours"), "full")
        .otherwise("partial")
    )
    return (
        expected.join(counts, [*SERIES_KEYS, "month"], "left")
        .select(
            *SERIES_KEYS,
            clock.format_year_month(month).alias("calendar_month"),
            clock.elapsed_hours_between(month, add_months(month, 1)).alias(
                "expected_hours"
            ),
            coalesce("count", lit(0)).alias("priced_hours"),
        )
        .withColumn("status", status)
    )


def check_freshness(
    prices: DataFrame, as_of: datetime, max_lag_minutes: int = MAX_LAG_MINUTES
) -> DataFrame:
    """Flag a series as ``stale`` if its prices end over ``max_lag_minutes`` before the latest midnight."""
    midnight = clock.wall_clock_literal(
        datetime.combine(clock.to_market_datetime(as_of), time.min)
    )
    priced_hour = when(is_priced(col("price")), col("hour_start"))
    last_hour_end = col("last_hour") + expr("INTERVAL 1 HOUR")
    return (
        prices.groupBy(*SERIES_KEYS)
        .agg(F.max(priced_hour).alias("last_hour"))
        .withColumn("lag_minutes", clock.minutes_between(last_hour_end, midnight))
        .withColumn("stale", coalesce(col("lag_minutes") > max_lag_minutes, lit(True)))
    )


def find_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of valid hours with no price in each series, with the priced hours on either side."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_no")
    n_rows = prices.count()
    hours = repartition_by_row_count(
        _deduplicate_priced_hours(prices, n_rows), *SERIES_KEYS, n_rows=n_rows
    )
    adjacent_hours = hours.select(
        *SERIES_KEYS,
        col("hour_start").alias("before_hour"),
        col(FLAG_COLUMN).alias("before_flag"),
        lead("hour_start").over(series_window).alias("after_hour"),
        lead(FLAG_COLUMN).over(series_window).alias("after_flag"),
        (lead("hour_no").over(series_window) - col("hour_no") - 1).alias(
            "missing_hours"
        ),
    )
    return adjacent_hours.filter(col("missing_hours") > 0)


def find_price_conflicts(prices: DataFrame) -> DataFrame:
    """Find series-hours for which merges have left more than one distinct price."""
    series_hour_keys = [*SERIES_KEYS, *STORED_HOUR_KEYS]
    finite_prices = repartition_by_row_count(
        filter_finite_prices(prices), *series_hour_keys
    )
    # Conflicts are rare, so only run the expensive distinct counts where min and max differ.
    conflicting_hours = materialize(
        finite_prices.groupBy(*series_hour_keys)
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .filter(col("min_price") < col("max_price"))
    )
    return (
        finite_prices.join(conflicting_hours, series_hour_keys, "left_semi")
        .groupBy(*series_hour_keys)
        .agg(
            count_distinct("price").alias("n_prices"),
            count("*").alias("n_rows"),
            count_distinct("year_month").alias("n_months"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def check_hub_consistency(prices: DataFrame) -> DataFrame:
    """Count ancillary prices missing from each hub but present in another, per curve and month."""
    month_keys = ("iso", "curve", "year_month")
    hub_presence = (
        prices.filter(
            col("curve").isin(*ANCILLARY_CURVES) & col("node").isin(*SERVICE_HUBS)
        )
        .groupBy(*month_keys, *STORED_HOUR_KEYS, "price")
        .agg(*(bool_or(col("node") == hub).alias(hub) for hub in SERVICE_HUBS))
    )
    hub_aggs = [
        struct(
            lit(hub).alias("node"),
            count_if(hub).alias("n_entries"),
            count_if(~col(hub)).alias("missing_entries"),
            F.min(when(~col(hub), col("hour_start"))).alias("first_missing_hour"),
        )
        for hub in SERVICE_HUBS
    ]
    monthly_stats = hub_presence.groupBy(*month_keys).agg(
        array(*hub_aggs).alias("hubs")
    )
    return monthly_stats.select(*month_keys, inline("hubs"))
