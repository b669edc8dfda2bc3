"""Pairwise comparison of the rows in each hash bucket, without shuffling the pairs.

A bucket that is salted into parts is compared in *tiles*: each part with itself and with every
other part. A tile holds at most two parts, so the work stays balanced even when a skewed bucket
holds a third of all rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import changes, chunk_slices, concat_ranges, run_bounds
from dockledger.llm.grouped import columns, rebatch_by_group

PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]

_TILE_KEY_COLUMNS = ("bucket", "_low", "_high")
_ROWS_PER_BATCH = 4096
_PAIRS_PER_BATCH = 2**17


def compare_within_buckets(
    salted: DataFrame, compare: PairComparator, schema: str
) -> DataFrame:
    """Apply ``compare`` once to each pair of rows in the same ``bucket`` and return the results.

    ``salted`` comes from ``salt_skewed_keys``: each row belongs to one ``part`` and is compared
    with the first ``parts`` parts of its bucket. ``compare`` receives a block of rows and a bounded
    number of pairs within it, as two arrays of row indices.
    """
    tiles = (
        salted.withColumn("_other", F.expr("explode(sequence(0, parts - 1))"))
        .withColumns(
            {
                "_low": F.least("part", "_other"),
                "_high": F.greatest("part", "_other"),
                "_second": F.expr("part > _other"),
            }
        )
        .drop("part", "parts", "_other")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, _TILE_KEY_COLUMNS, _ROWS_PER_BATCH):
            for left_idx, right_idx in _iter_candidate_pairs(block):
                yield compare(block, left_idx, right_idx)

    partitioned = tiles.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "_second"
    )
    return partitioned.mapInArrow(compare_tiles, schema)


def _iter_candidate_pairs(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs: a single-part tile's upper triangle, or the cross product of two parts."""
    bucket, low, high, is_second = columns(block, *_TILE_KEY_COLUMNS, "_second")
    start, end = run_bounds(changes(bucket, low, high))
    second_start = end - np.add.reduceat(is_second.astype(np.int64), start)
    row_idx = np.arange(len(block))
    right_start = np.where(
        low == high, row_idx + 1, np.repeat(second_start, end - start)
    )
    num_pairs = np.where(is_second, 0, np.repeat(end, end - start) - right_start)
    for chunk in chunk_slices(num_pairs, _PAIRS_PER_BATCH):
        if num_pairs[chunk].any():
            yield np.repeat(row_idx[chunk], num_pairs[chunk]), concat_ranges(
                right_start[chunk], num_pairs[chunk]
            )
