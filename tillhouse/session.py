"""SparkSession setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings don't affect results.
SETTINGS = {
    # Guests and best sellers skew joins. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings for local mode, where a single JVM plans and runs many short jobs.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. Master and resources are left to ``spark-submit``."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tillhouse").config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
