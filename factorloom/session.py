"""SparkSession setup and configuration helpers tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and window functions are expensive, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The large joins match trades to values derived from them, so a Bloom filter prunes no rows.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # A single panel build generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every expression is slow for plans this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A 64 MiB Parquet split holds about three million trades, or roughly 350 MB of task memory.
SPLIT_BYTES = 64 << 20


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("factorloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings_applied(spark, cleanup_conf):
        yield


@contextmanager
def splits_bounded(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SPLIT_BYTES``, keeping any lower existing limit.

    A task buffers all its rows in memory for a partitioned write or a shuffle into more than 200
    partitions. Rows that don't fit are spilled, so they are written to disk twice.
    """
    key = "spark.sql.files.maxPartitionBytes"
    jvm_util = spark._jvm.org.apache.spark.network.util
    configured_bytes = jvm_util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    with settings_applied(spark, {key: str(min(configured_bytes, SPLIT_BYTES))}):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
