"""Filter a corpus's marks to those that share an anchor.

A *mark* records the position and anchor of a text fragment. Marks are small and numerous, so they
are packed into one binary row per anchor bucket to reduce the number of shuffled rows. When a task
finds several marks with the same anchor, only the first is routed to that anchor's bucket. The rest
are already known to be shared and are distributed round-robin, so frequent anchors cause no skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockledger.llm.arrays import changes, run_bounds
from dockledger.llm.grouped import rebatch_by_group
from dockledger.llm.texts import as_bytes

_COLUMN_BYTE_WIDTHS = {
    "anchor": 8,
    "doc": 8,
    "variant": 4,
    "origin": 4,
    "start": 4,
    "length": 4,
}
_SCHEMA = "anchor bigint, doc bigint, variant int, origin int, start int, length int"

MARK_DTYPE = np.dtype(
    [
        *((name, f"<i{width}") for name, width in _COLUMN_BYTE_WIDTHS.items()),
        ("shared", "?"),
    ]
)

MarkGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

_MARKS_PER_BATCH = 2**20
_PACKED_ROWS_PER_BATCH = 32

# At most one fragment starts at each byte, so this bounds the expected number of marks per bucket.
_TEXT_BYTES_PER_BUCKET = 2 * 1024**2


def find_shared_marks(chunks: DataFrame, generate_marks: MarkGenerator) -> DataFrame:
    """Generate marks from each chunk's ``content`` and return those that share an anchor.

    Chunks are processed in a deterministic order, so a retried task produces the same packed rows.
    """
    total_bytes = chunks.selectExpr("coalesce(sum(length(content)), 0)").first()[0]
    num_buckets = total_bytes // _TEXT_BYTES_PER_BUCKET + 1
    packed = chunks.sortWithinPartitions(
        "doc", "variant", "origin", "content"
    ).mapInArrow(
        lambda batches: (
            pack_marks(marks, num_buckets)
            for marks in _buffer_marks(generate_marks(batches))
        ),
        "bucket bigint, marks binary",
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sift, _SCHEMA)
    )


def pack_marks(marks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack marks into one binary row per ``bucket``, flagging those with duplicate anchors."""
    marks = _flag_shared_anchors(marks)
    run_start, run_end = run_bounds(changes(marks["anchor"]))
    rank_in_anchor = np.arange(len(marks)) - np.repeat(run_start, run_end - run_start)
    bucket = (marks["anchor"] % buckets + rank_in_anchor) % buckets
    order = np.argsort(bucket)
    bucket_starts, _ = run_bounds(changes(bucket[order]))
    offsets = (
        np.append(bucket_starts, len(marks)).astype(np.int32) * MARK_DTYPE.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(marks.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch({"bucket": bucket[order[bucket_starts]], "marks": packed})


def sift(parcels: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack batches sorted by bucket, emitting one row per mark with a shared anchor."""
    for block in rebatch_by_group(parcels, ["bucket"], _PACKED_ROWS_PER_BATCH):
        marks = _flag_shared_anchors(
            as_bytes(block["marks"].combine_chunks()).units.view(MARK_DTYPE)
        )
        shared_indices = np.flatnonzero(marks["shared"])
        yield pa.record_batch(
            {name: marks[name][shared_indices] for name in _COLUMN_BYTE_WIDTHS}
        )


def _flag_shared_anchors(marks: np.ndarray) -> np.ndarray:
    """Sort marks by anchor and set ``shared`` on duplicate anchors, preserving existing flags."""
    marks = marks.take(np.argsort(marks["anchor"], kind="stable"))
    matches_previous = ~changes(marks["anchor"])
    marks["shared"] |= matches_previous | np.roll(matches_previous, -1)
    return marks


def _buffer_marks(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for marks in batches:
        buffer += marks.tobytes()
        if len(buffer) >= _MARKS_PER_BATCH * MARK_DTYPE.itemsize:
            yield np.frombuffer(buffer, MARK_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, MARK_DTYPE)
