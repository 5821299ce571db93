"""Replay historical data through a streaming job in arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattbook.functions.clock import wall_clock_literal
from wattbook.operators.columns import stack
from wattbook.scratch import create_scratch_folder, scratch_scope
from wattbook.streaming.job import StreamJob


def build_time_span_filters(
    *dfs: DataFrame, arrival: str, runs: int = 3
) -> list[Column]:
    """Return filters that split ``dfs`` into ``runs`` equal time spans by the ``arrival`` column."""
    arrival_times = stack(df.select(arrival) for df in dfs)
    min_time, max_time = arrival_times.agg(F.min(arrival), F.max(arrival)).first()
    if min_time is None:
        return []
    span_starts = (min_time + (max_time - min_time) * run / runs for run in range(runs))
    start_filters = [col(arrival) >= wall_clock_literal(start) for start in span_starts]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise([*start_filters, lit(False)])
    ]


def replay(
    job: StreamJob, *dfs: DataFrame, arrival: str = "received_at", runs: int = 3
) -> None:
    """Replay ``dfs``, one per input stream, through a new ``job`` in ``runs`` equal time spans.

    The job stops after each span and resumes from its checkpoint for the next.
    """
    with scratch_scope():
        staging_dirs = [create_scratch_folder(job.spark) for _ in dfs]
        for span_filter in build_time_span_filters(*dfs, arrival=arrival, runs=runs):
            streams = []
            for df, staging_dir in zip(dfs, staging_dirs):
                df.filter(span_filter).write.parquet(staging_dir, mode="append")
                streams.append(
                    job.spark.readStream.schema(df.schema).parquet(staging_dir)
                )
            job.catch_up(*streams)
