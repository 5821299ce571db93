"""Build a Spark session with settings tuned for the wattbook jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only. Results do not depend on these, ANSI mode or the session time zone.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prices compress to a few bytes per row, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # For the same reason, file size greatly understates the memory needed for a broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Most aggregations group by node and hour, which overflows the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, listing files on the driver is faster than launching a parallel listing job.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver JVM."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wattbook").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local(master):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
