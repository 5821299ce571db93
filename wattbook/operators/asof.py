"""An as-of join that returns the maximum value up to a point in time rather than the latest one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lead, lit

from wattbook.operators.columns import stack
from wattbook.scratch import materialize


def asof_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
) -> DataFrame:
    """Return the maximum event ``value`` as of each distinct key and timestamp in ``probes``.

    The result has the keys, the timestamp and ``known``, which is null if there is no event at or
    before the probe.

    Probes and events are unioned into one timeline to avoid a range join. The running maximum is
    computed within each day and carried forward separately, which partitions a hot key by day.
    """
    timeline = (
        stack(
            [
                events.select(
                    *keys, time_col, value.alias("value"), lit(False).alias("is_probe")
                ),
                probes.select(*keys, time_col, lit(True).alias("is_probe")),
            ]
        )
        .groupBy(time_col, *keys)
        .agg(F.max("value").alias("value"), bool_or("is_probe").alias("is_probe"))
        .withColumn("day", col(time_col).cast("date"))
    )
    day_window = Window.partitionBy(*keys, "day").orderBy(time_col)
    running_max = timeline.withColumns(
        {
            "value": F.max("value").over(day_window),
            "ends_day": lead(time_col).over(day_window).isNull(),
        }
    )
    snapshots = materialize(running_max.filter(col("is_probe") | col("ends_day")))

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = snapshots.filter("ends_day").select(
        *keys, "day", F.max("value").over(prior_days_window).alias("before")
    )
    return (
        snapshots.filter("is_probe")
        .join(prior_days_max, [*keys, "day"])
        .select(*keys, time_col, greatest("value", "before").alias("known"))
    )
