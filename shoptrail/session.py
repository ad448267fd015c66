"""SparkSession setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and sweeps reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_MODE_DEFAULTS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.files.openCostInBytes": "1m",
}


def start_spark(
    local_cores: int | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession on the submitted cluster, or in local mode if ``local_cores`` is set.

    These settings do not affect results, so any existing SparkSession can be used instead.
    """
    builder = SparkSession.builder.appName("shoptrail").config(map=_DEFAULTS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map=_LOCAL_MODE_DEFAULTS
        )
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(config_overrides or {})).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
