"""Spark session setup and default configuration for these jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Above this many shuffle partitions, Spark records only the average size of a task's blocks, which hides key skew
# from adaptive query execution (AQE), unless it is configured to record accurate sizes for skewed blocks.
MAX_EXACT_PARTITIONS = 2000
KEEP_LARGE_BLOCK_SIZES = "spark.shuffle.accurateBlockSkewedFactor"

# Spark sizes tasks by compressed bytes, but ids and amounts need ten times their compressed size in a hash table.
ROWS_PER_TASK = 500_000

# These must be set before Spark starts.
STARTUP_SETTINGS = {
    KEEP_LARGE_BLOCK_SIZES: "5",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs and streaming micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
TUNING = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows with a hot key compress well, so a skewed partition is slow well below the default size thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE regenerates the full plan description after every stage, and the default format is slow to render.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    Results do not depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("apportion").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, TUNING)
    return spark


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session is configured to detect and split skewed join partitions."""
    get_conf = spark.conf.get
    if "false" in (
        get_conf("spark.sql.adaptive.enabled"),
        get_conf("spark.sql.adaptive.skewJoin.enabled"),
    ):
        return False
    return (
        get_shuffle_partitions(spark) <= MAX_EXACT_PARTITIONS
        or float(get_conf(KEEP_LARGE_BLOCK_SIZES, "-1")) > 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows at :data:`ROWS_PER_TASK` each, with at least one per core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
