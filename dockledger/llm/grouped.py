"""Group rows by key into parts of bounded size, even when keys are skewed."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import changes, chunk_slices, run_bounds
from dockledger.operators.lookup import lookup_join
from dockledger.storage.scratch import Store


def salt_skewed_keys(
    df: DataFrame, key: str, salt_by: str, rows_per_part: int, store: Store
) -> DataFrame:
    """Split each key into ``parts`` of about ``rows_per_part`` rows, adding the salt as ``part``.

    Counts are aggregated map-side, so only partial counts are shuffled. ``salt_by`` lists the
    columns that distinguish rows with the same key. ``df`` is read more than once.
    """
    skewed_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_part).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup_join(df, store(skewed_keys), key, spread_by=salt_by)
        .fillna({"parts": 1})
        .withColumn(
            "part", F.expr(f"CAST(pmod(xxhash64({key}, {salt_by}), parts) AS INT)")
        )
    )


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` to about ``batch_size`` rows without splitting groups."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        start, end = run_bounds(changes(*columns(table, *keys)))
        *complete_chunks, last_chunk = chunk_slices(end - start, batch_size)
        for chunk in complete_chunks:
            yield table[start[chunk.start] : end[chunk.stop - 1]].combine_chunks()
        pending = table[start[last_chunk.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
