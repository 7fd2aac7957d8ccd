"""Spark session helpers for setup, configuration, concurrent jobs and size estimation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def create_local_session(
    cores: int | str = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the one that ``spark-submit`` configures."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        # Small writes to many partition directories still benefit from parallel tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing a local directory is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Avoids several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Reuse generated code across the many small steps of an import and across micro-batches.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("waybill")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings to the session, restoring the previous values on exit."""
    previous_settings = spark.conf.getAll if settings else {}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name in settings:
            if name in previous_settings:
                spark.conf.set(name, previous_settings[name])
            else:
                spark.conf.unset(name)


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [job.result() for job in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from its source file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
