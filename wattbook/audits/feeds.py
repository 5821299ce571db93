"""Data quality checks on loaded report rows: coverage, timeliness, completeness and DST handling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from wattbook.feeds import (
    FEEDS,
    FIRST_DAY,
    FLAG_COLUMN,
    HOUR_KEYS,
    MARKET_DAY_KEYS,
    NODE_KEYS,
    RTM,
)
from wattbook.functions import clock
from wattbook.functions.prices import is_priced
from wattbook.operators.manifest import FEED_DAY_KEY
from wattbook.operators.revisions import INTERVALS_PER_HOUR, has_valid_interval
from wattbook.operators.rows import is_reading, parse_rows
from wattbook.scratch import materialize

_DELIVERY_KEYS = ("feed", "iso", "delivery_day")


def compute_daily_coverage(
    raw: DataFrame, end_date: date, start_date: date = FIRST_DAY
) -> DataFrame:
    """Classify each market, feed and day in a date range as ``loaded``, ``unusable`` or ``missing``."""
    parsed_rows = parse_rows(
        raw.filter(col("partition_date").between(start_date, end_date))
    )
    counts = parsed_rows.groupBy(*FEED_DAY_KEY).agg(
        count("*").alias("n_rows"),
        count_distinct("report_id").alias("n_reports"),
        count_if(is_reading()).alias("n_usable"),
    )
    expected = (
        raw.select("iso")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .withColumn("partition_date", explode(clock.day_sequence(start_date, end_date)))
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_usable") == 0, "unusable")
        .otherwise("loaded")
    )
    return (
        expected.join(counts, list(FEED_DAY_KEY), "left")
        .fillna(0)
        .withColumn("status", status)
    )


def find_incomplete_service_hours(valid_as_rows: DataFrame) -> DataFrame:
    """Return one row per dropped ancillary hour and missing required service.

    The ``cause`` is ``unpriced`` if the hour has a row for the service, else ``absent``.
    """
    market_hour_keys = [*MARKET_DAY_KEYS, *HOUR_KEYS]
    service_hours = materialize(
        valid_as_rows.groupBy(
            *market_hour_keys, col("ancillary_type").alias("missing_service")
        ).agg((count_if(is_priced(col("price"))) > 0).alias("is_priced"))
    )
    required_services = (
        service_hours.filter("is_priced")
        .select(*MARKET_DAY_KEYS, "missing_service")
        .distinct()
    )
    incomplete_hours = (
        service_hours.groupBy(*market_hour_keys)
        .agg(count_if("is_priced").alias("n_priced"))
        .join(
            required_services.groupBy(*MARKET_DAY_KEYS).count(), list(MARKET_DAY_KEYS)
        )
        .filter(col("n_priced") < col("count"))
    )
    cause = when(col("is_priced").isNull(), "absent").when(
        ~col("is_priced"), "unpriced"
    )
    return (
        incomplete_hours.join(required_services, list(MARKET_DAY_KEYS))
        .join(
            service_hours.hint("merge"), [*market_hour_keys, "missing_service"], "left"
        )
        .select(*market_hour_keys, "missing_service", cause.alias("cause"))
        .dropna(subset="cause")
    )


def compute_interval_completeness(rtm_readings: DataFrame) -> DataFrame:
    """Count complete hours and missing, duplicate or invalid 15-minute intervals per node and day."""
    interval_bit = when(
        has_valid_interval(), expr("shiftleft(1, delivery_interval)")
    ).otherwise(0)
    hourly_counts = rtm_readings.groupBy(*NODE_KEYS, *HOUR_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(has_valid_interval()).alias("n_numbered"),
        bit_count(bit_or(interval_bit)).alias("n_quarters"),
    )
    return hourly_counts.groupBy(
        *NODE_KEYS, col("date").cast("date").alias("delivery_day")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_hours"),
        count_if(col("n_quarters") == INTERVALS_PER_HOUR).alias("complete_hours"),
        F.sum(INTERVALS_PER_HOUR - col("n_quarters")).alias("missing_intervals"),
        F.sum(col("n_numbered") - col("n_quarters")).alias("repeated_rows"),
        F.sum(col("n_rows") - col("n_numbered")).alias("odd_rows"),
    )


def audit_clock_hours(valid_rows: DataFrame) -> DataFrame:
    """Validate each delivery day's hours and DST flags against its expected 23, 24 or 25 hours."""
    is_valid_hour = clock.market_hour_to_unix_seconds(
        col("date"), col(FLAG_COLUMN)
    ).isNotNull()
    hours = (
        valid_rows.select(*_DELIVERY_KEYS, *HOUR_KEYS)
        .distinct()
        .withColumn("is_real", is_valid_hour)
    )
    daily_counts = hours.groupBy(*_DELIVERY_KEYS).agg(
        count_if("is_real").alias("real_hours"),
        count_if(~col("is_real") & (col(FLAG_COLUMN) == 1)).alias("false_repeats"),
        count_if(~col("is_real") & (col(FLAG_COLUMN) == 0)).alias("skipped_hours"),
    )
    expected_hours = clock.elapsed_hours_between(
        col("delivery_day"), date_add("delivery_day", 1)
    )
    n_errors = col("missing_hours") + col("false_repeats") + col("skipped_hours")
    return daily_counts.select(
        *_DELIVERY_KEYS,
        expected_hours.alias("expected_hours"),
        (expected_hours - col("real_hours")).alias("missing_hours"),
        "false_repeats",
        "skipped_hours",
    ).withColumn("ok", n_errors == 0)


def find_late_arrivals(readings: DataFrame) -> DataFrame:
    """Count readings per delivery day that missed their midnight run or are in the wrong partition.

    A reading's expected partition date is its delivery day, or the next day for the real-time
    feed. Its deadline is midnight at the end of that date.
    """
    due_date = date_add("delivery_day", (col("feed") == RTM.name).cast("int"))
    deadline = clock.start_of_day(date_add(due_date, 1))
    daily_stats = readings.groupBy(*_DELIVERY_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(col("received_at") > deadline).alias("late_rows"),
        count_if(col("partition_date") != due_date).alias("misfiled_rows"),
        F.max("received_at").alias("last_received_at"),
    )
    delay_minutes = clock.minutes_between(deadline, col("last_received_at"))
    return daily_stats.withColumn("max_late_minutes", greatest(delay_minutes, lit(0)))


def find_node_changes(valid_dam_rows: DataFrame) -> DataFrame:
    """Find nodes ``added`` to or ``removed`` from a market since its previous day with data."""
    daily_nodes = materialize(
        valid_dam_rows.select(*MARKET_DAY_KEYS, "node").distinct()
    )
    market_window = Window.partitionBy("iso").orderBy("partition_date")
    date_pairs = (
        daily_nodes.select(*MARKET_DAY_KEYS)
        .distinct()
        .withColumn("previous_date", lag("partition_date").over(market_window))
        .dropna(subset="previous_date")
    )
    signed_dates = array(
        struct(col("partition_date").alias("day"), lit(1).alias("sign")),
        struct(col("previous_date").alias("day"), lit(-1).alias("sign")),
    )
    return (
        daily_nodes.withColumnRenamed("partition_date", "day")
        .join(date_pairs.select("*", inline(signed_dates)), ["iso", "day"])
        .groupBy(*MARKET_DAY_KEYS, "node", "previous_date")
        .agg(
            when(F.sum("sign") > 0, "added")
            .when(F.sum("sign") < 0, "removed")
            .alias("change")
        )
        .dropna(subset="change")
    )
