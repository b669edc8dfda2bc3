"""Skew-aware joins to lookup tables of any size with one row per join key."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from dockledger.session import shuffle_partitions

BROADCAST_BYTES = 64 * 1024**2

# Keep salt buckets small, so that several hashing to the same task cause little skew.
_SALT_BUCKETS_PER_TASK = 16


def _broadcast_limit(spark: SparkSession) -> int:
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return -1 if broadcast_disabled else BROADCAST_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to estimate its in-memory size. Nested columns are not supported."""
    size_exprs = [str(16 * len(df.columns) + 16)]
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0L)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the broadcast limit."""
    is_small = size_in_bytes(df) <= _broadcast_limit(df.sparkSession)
    return F.broadcast(df) if is_small else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "row_id",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``key``; ``how`` is ``left`` or ``inner``.

    The lookup table is scanned to estimate its size, so it should be cheap to read twice. It is
    broadcast if it is small; otherwise hot keys are salted with a hash of ``spread_by``.
    """
    if size_in_bytes(lookup_df) <= _broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: str
) -> DataFrame:
    """Shuffle join with hot keys salted, replicating their lookup rows once per salt bucket."""
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    cases = " ".join(
        f"WHEN {key_hash}L THEN {buckets}L" for key_hash, buckets in hot_keys.items()
    )
    buckets = f"CASE xxhash64({key}) {cases} ELSE 1L END"
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), {buckets})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {buckets} - 1))")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    A key is hot if it has more rows than the average shuffle partition. There are fewer such keys
    than shuffle partitions, so the limit misses none.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    key_counts = df.selectExpr(f"xxhash64({key}) AS hashed").rollup("hashed").count()
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "hashed").limit(num_tasks + 1).collect()
    )
    rows_per_task = top_counts.pop(None, 0) / num_tasks
    bucket_size = rows_per_task / _SALT_BUCKETS_PER_TASK
    return {
        key_hash: math.ceil(n / bucket_size)
        for key_hash, n in top_counts.items()
        if n > rows_per_task
    }
