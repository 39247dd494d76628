"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prefer a shuffled hash join to sort-merge when AQE finds all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows with a hot key compress well, so modest skew in bytes means heavy skew in row count.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A parallel listing job is only worth its overhead when there are many directories.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # With isolation, each streaming query start gets its own class loader and recompiles its code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_job_session(job_name: str) -> SparkSession:
    """Create a SparkSession with a persistent catalog for a scheduled job.

    The master, memory and metastore settings come from the cluster configuration.
    """
    builder = SparkSession.builder.appName(f"tallyloft {job_name}").config(
        map=JOB_SETTINGS
    )
    return builder.enableHiveSupport().getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a fixed-size shuffle: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
