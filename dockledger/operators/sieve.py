"""Bloom filters for excluding rows with irrelevant keys from a shuffle.

A filter is a table of at most 2**20 words, so it can be broadcast regardless of the number of keys.
It has no false negatives, but its false positive rate grows as it fills, so candidate matches
still need an exact comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key's hash has 38 bits: a 20-bit word index and three 6-bit positions within that word.
_WORD = "shiftright(_mark, 18)"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_mark, {shift}) & 63))" for shift in (0, 6, 12)
)


def build_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of all keys in ``rows``, including null keys."""
    return _build_bitmap(rows.select(_mark(key)))


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys that occur more than once in ``rows``."""
    return _build_bitmap(rows.groupBy(_mark(key)).count().filter("count > 1"))


def split_by_filter(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches. Each is a scan with no shuffle."""
    hashed_df = rows.select("*", _mark(key))
    joined_df = hashed_df.join(
        F.broadcast(bloom_filter), F.expr(f"{_WORD} = _word"), "left"
    )
    may_match = F.expr(f"_bits IS NOT NULL AND (_bits | {_BITS}) = _bits")
    candidate_df, unmatched_df = (
        joined_df.filter(cond).select(rows.columns) for cond in (may_match, ~may_match)
    )
    return candidate_df, unmatched_df


def _mark(key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - 38).alias("_mark")


def _build_bitmap(marks: DataFrame) -> DataFrame:
    return marks.groupBy(F.expr(f"{_WORD} AS _word")).agg(
        F.expr(f"bit_or({_BITS}) AS _bits")
    )
