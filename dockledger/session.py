"""Spark session setup for the CLI and concurrent execution of independent jobs."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CONCURRENT_JOBS = 8

# Sorting orders needs more than 10x their on-disk Parquet size in memory.
_SORTABLE_SPLIT_BYTES = 24 * 1024**2

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Jobs run many short queries, so cache generated code and reuse it across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(app_name: str = "dockledger") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in values}
    # Skip values that already match: if another thread set them, that thread restores them.
    previous = {key: value for key, value in current.items() if value != values[key]}
    for key in previous:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so tasks can sort without spilling."""
    key = "spark.sql.files.maxPartitionBytes"
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    exceeds_limit = int(size) * 1024 ** "bkmgtp".index(unit) > _SORTABLE_SPLIT_BYTES
    with settings(spark, {key: _SORTABLE_SPLIT_BYTES} if exceeds_limit else {}):
        yield


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to improve core utilisation.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
