"""Detect near-duplicate documents using SimHash fingerprints.

Each fingerprint is embedded as a point: the popcounts of its 32 two-bit segments. The Manhattan
distance between two points never exceeds the Hamming distance between their fingerprints, so a
range join on the points finds every matching pair. Points within distance ``d`` differ on at most
``d`` axes. The join therefore builds a grid for each combination of all but ``d`` bands of axes,
and such points share a bucket in at least one grid. Candidate pairs within a bucket are filtered
by Manhattan distance and then verified by exact Hamming distance.
"""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.llm.buckets import compare_within_buckets
from dockledger.llm.components import EDGE_SCHEMA, contract_edges, with_component_ids
from dockledger.llm.grouped import columns, salt_skewed_keys
from dockledger.llm.selection import drop_exact_duplicates, text_hash, exclude_documents
from dockledger.llm.texts import to_byte_strings
from dockledger.storage.scratch import Store, materialize, scratch_tables

_AXES = 32
_LOW_BITS_MASK = 0x5555555555555555

# The probability that two random segments have the same popcount.
_AXIS_COLLISION_PROBABILITY = 3 / 8

# Shuffling one row takes about as long as comparing this many pairs.
_PAIRS_PER_ROW = 100

_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed integer.

    A bit is set if it is set in the XXH64 (seed 42) of more than half the text's shingles, counting
    duplicates. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is one shingle; a null text or one with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words) for text in to_byte_strings(texts)
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_capacity: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the lowest id in the connected component. No matching pair is missed.
    ``bucket_capacity`` bounds the number of rows compared at once and does not affect the result.

    Null and empty texts all have fingerprint zero, so they share a group. Duplicate rows are all
    returned. A row with a null id gets its group's id, if there is one. Other columns are ignored,
    and an empty input returns an empty result.
    """
    with scratch_tables(documents.sparkSession) as store:
        fingerprints = store(
            documents.select(
                "doc_id", text_hash(), fingerprint("text", shingle_words).alias("node")
            )
        )
        nodes = store(fingerprints.select("node").distinct())
        edges = build_fingerprint_edges(nodes, max_distance, bucket_capacity, store)
        components = with_component_ids(fingerprints, edges, "doc_id", store)
        return materialize(
            components.selectExpr(
                "doc_id", "text_hash", "node AS fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each group, with all its columns.

    Rows with the same id and text are deduplicated. If every id in a group is null, one row is
    kept for each distinct text.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.expr("doc_id <=> component_id")
    canonical_docs = exclude_documents(documents, groups.filter(~is_canonical))
    duplicate_keys = (
        groups.filter(is_canonical)
        .groupBy("doc_id", "text_hash")
        .count()
        .filter("count > 1")
    )
    return (
        canonical_docs
        if duplicate_keys.isEmpty()
        else drop_exact_duplicates(canonical_docs)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_capacity: int, store: Store
) -> DataFrame:
    """Build edges connecting all distinct fingerprints (``node``) within ``max_distance`` bits."""
    if not 0 <= max_distance < _AXES:
        raise ValueError(f"max_distance must be from 0 to {_AXES - 1}")
    masks = _grid_masks(fingerprints.count(), max_distance)
    grid = F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in masks)))
    bucketed = (
        fingerprints.select("node", _segment_counts(F.col("node")).alias("point"))
        .withColumn("grid", grid)
        .selectExpr("node", "point", "xxhash64(grid, point & grid) AS bucket")
    )
    salted = salt_skewed_keys(bucketed, "bucket", "node", bucket_capacity, store)
    return compare_within_buckets(
        salted, partial(_verify_candidate_pairs, max_distance), EDGE_SCHEMA
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()


def _segment_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary, so Hamming distance gives the Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs justify more and finer grids."""

    def estimate_cost(band_count: int) -> float:
        bucket_size = n_points * _AXIS_COLLISION_PROBABILITY ** (
            _AXES * (band_count - max_distance) / band_count
        )
        return math.comb(band_count, max_distance) * (_PAIRS_PER_ROW + bucket_size / 2)

    n_bands = min(range(max_distance + 1, _AXES + 1), key=estimate_cost)
    band_masks = [
        sum(3 << 2 * axis for axis in range(band, _AXES, n_bands))
        for band in range(n_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, n_bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_candidate_pairs(
    max_distance: int, block: pa.Table, one: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """Return edges for pairs that pass the Manhattan lower bound and the exact Hamming check."""
    node, point = columns(block, "node", "point")
    for bits in (point.view(np.uint64), node.view(np.uint64)):
        within_distance = np.bitwise_count(bits[one] ^ bits[other]) <= max_distance
        one = one[within_distance]
        other = other[within_distance]
    return pa.record_batch(
        list(contract_edges(node[one], node[other])), names=["node", "parent"]
    )
