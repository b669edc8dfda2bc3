"""Corpus table readers and the train/holdout split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.schemas import InputError, require_columns
from dockledger.storage.files import Location

# Required columns per table. The first is the ID column.
TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url"),
}

_MIN_BYTES_PER_TASK = 1024**2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``<name>.parquet`` file or directory.

    A single file is repartitioned if it has too few row groups to use the available cores.
    """
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"no table {name} in {folder}")
    df = spark.read.parquet(path)
    require_columns(df, TABLES[name], name)
    if location.is_file():
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            location.size() // _MIN_BYTES_PER_TASK,
        )
        if num_partitions > 2 * location.row_groups():
            return df.repartition(num_partitions, TABLES[name][0])
    return df


def held_out() -> Column:
    """Flag the holdout set: a third of documents, by ID hash, whose labels are never trained on."""
    return F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)").alias(
        "held_out"
    )
