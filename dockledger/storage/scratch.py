"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They outlive any executor, so losing one never sends a job back to its raw input.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from dockledger.storage.files import Location

Store = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str = "output") -> str:
    """Create an empty directory under the scratch root for the lifetime of the application."""
    return Location(spark, get_scratch_root(spark)).new_temporary_child(label)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table for the lifetime of the application.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics.
    """
    return _materialise(frame, create_scratch_dir(frame.sparkSession, "intermediate"))


@contextmanager
def scratch_tables(spark: SparkSession, **options: str | int) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    ``options`` are passed to the Parquet writer.
    """
    table_ids = count()
    with Location(spark, get_scratch_root(spark)).temporary_child(
        "scratch"
    ) as scratch_dir:
        yield lambda frame: _materialise(
            frame, f"{scratch_dir}/{next(table_ids)}", **options
        )


def _materialise(frame: DataFrame, path: str, **options: str | int) -> DataFrame:
    frame.write.mode("append").options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Caching is eager so the optimizer knows its size."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()
