"""Tests that marks sharing an anchor still match after bucketing, for any split across tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dockledger.llm.marks import MARK_DTYPE, pack_marks, sift
from tests.llm.corpus import deterministic

ANCHORS = st.integers(-40, 40) | st.sampled_from([-(2**63), 2**63 - 1])


def marks_of(doc, anchors):
    marks = np.zeros(len(anchors), MARK_DTYPE)
    marks["anchor"], marks["doc"], marks["start"] = anchors, doc, range(len(anchors))
    return marks


@deterministic
@given(st.lists(st.lists(ANCHORS, min_size=1), min_size=1), st.integers(1, 50))
def test_keeps_only_marks_with_duplicate_anchors(tasks, num_buckets):
    packed = [
        pack_marks(marks_of(doc, anchors), num_buckets)
        for doc, anchors in enumerate(tasks)
    ]
    batches = pa.Table.from_batches(packed).sort_by("bucket").to_batches(3)
    actual = [
        (row["doc"], row["start"])
        for batch in sift(batches)
        for row in batch.to_pylist()
    ]
    counts = Counter(anchor for anchors in tasks for anchor in anchors)
    assert sorted(actual) == [
        (doc, start)
        for doc, anchors in enumerate(tasks)
        for start, anchor in enumerate(anchors)
        if counts[anchor] > 1
    ]


def test_hot_anchor_is_distributed_evenly_across_buckets():
    packed = pack_marks(marks_of(1, [7] * 1000), buckets=10)
    assert [len(payload) for payload in packed["marks"].to_pylist()] == [
        100 * MARK_DTYPE.itemsize
    ] * 10
