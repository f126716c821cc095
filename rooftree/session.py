"""Spark session setup and the SQL settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Writing hundreds of date partitions from one task is slow, however small the data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    # Accept duplicate JSON keys and keep the last value, as browsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches of long strings must fit in off-heap memory, in executors and Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
    # Avoid listing the files of every existing partition when registering new ones.
    "spark.sql.hive.gatherFastStats": "false",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("rooftree")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a running session without overriding explicit settings."""
    # Spark's default of one task per directory makes listing years of date partitions slow.
    discovery_parallelism = max(
        spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS
    )
    for key, value in {
        **_RUNTIME_SETTINGS,
        _LISTING_TASKS: str(discovery_parallelism),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
