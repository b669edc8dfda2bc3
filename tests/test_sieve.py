"""Tests that the duplicate-key prefilter reduces work without changing the result."""

import pytest

from dockledger.operators import sieve
from dockledger.operators.dedupe import Deduplicator
from dockledger.storage.scratch import scratch_tables
from tests.support import assert_same_rows, frame, collect_rows

ROWS = [
    ("a", 2),
    ("a", 1),
    ("b", -3),
    ("b", 4),
    ("c", -5),
    ("d", 6),
    (None, 8),
    (None, 7),
    ("", 9),
]


@pytest.fixture
def rows(spark):
    return frame(spark, "key string, place int", ROWS)


def test_filter_separates_duplicate_keys_from_unique_keys(rows):
    candidate_df, unique_df = sieve.split_by_filter(
        rows, ["key"], sieve.build_duplicate_key_filter(rows, ["key"])
    )
    assert_same_rows(collect_rows(unique_df), [("c", -5), ("d", 6), ("", 9)])
    assert_same_rows(collect_rows(candidate_df.union(unique_df)), ROWS)


@pytest.mark.parametrize("is_full", [False, True])
def test_deduplication_is_independent_of_filter_saturation(
    spark, rows, monkeypatch, is_full
):
    if is_full:
        monkeypatch.setattr(sieve, "_WORD", "_mark % 1")
        monkeypatch.setattr(sieve, "_BITS", "1L")
    with scratch_tables(spark) as store:
        deduplicated_df = Deduplicator(("key",), ("place",)).pick_stored(
            rows, store, "place > 0"
        )
        assert_same_rows(
            collect_rows(deduplicated_df),
            [("a", 1), ("b", 4), ("d", 6), (None, 7), ("", 9)],
        )
