"""Detect near-duplicate embeddings with p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table quantises
several Gaussian projections, and pairs in the same bucket are verified by exact cosine similarity.
Identical vectors are hashed once, and vectors are never shuffled to singleton buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.arrays import splitmix64
from dockledger.llm.buckets import compare_within_buckets
from dockledger.llm.cliques import find_cliques, reassign_parts_by_clique
from dockledger.llm.components import contract_edges, with_component_ids
from dockledger.llm.grouped import columns
from dockledger.operators.lookup import lookup_join
from dockledger.storage.scratch import Store, materialize, scratch_tables

# Bucket width as a multiple of the radius. This value best separates near pairs from far pairs.
_WIDTH_IN_RADII = 4.0

# Verifying a false-positive collision costs about as much as shuffling this many bucket ids.
_ROWS_PER_COLLISION = 10

# Operands are rounded to multiples of this so that dot products are exact. Bucket assignment is
# then deterministic across tasks, regardless of floating-point summation order.
_GRAIN = 2.0**-20

_VECTORS_AT_ONCE = 1024

_COMPARABLE = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x != 0)"
)
_DIGEST = "concat(xxhash64(embedding), ':', xxhash64(size(embedding), embedding))"


@dataclass(frozen=True)
class StableHashing:
    """LSH with ``tables`` hash tables, each quantising ``projections`` in steps of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "StableHashing":
        """Choose the cheapest configuration that achieves ``recall`` for pairs at the threshold."""
        width = _WIDTH_IN_RADII * max(math.sqrt(2 - 2 * min_cosine), 0.01)
        p_near = _collision_probability(_WIDTH_IN_RADII)
        p_far = _collision_probability(width / math.sqrt(2))
        configs = [
            cls(
                math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections))),
                projections,
                width,
                seed,
            )
            for projections in range(1, 64)
        ]

        def estimate_cost(config: StableHashing) -> float:
            collisions = num_vectors * p_far**config.projections
            return config.tables * (1 + _ROWS_PER_COLLISION * collisions)

        return min(configs, key=estimate_cost)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Return bucket ids with one row per unit vector and one column per hash table."""
        dim = units.shape[1]
        total_projections = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dim])
        directions = _quantize(
            rng.standard_normal((dim, total_projections)) / self.width
        )
        bins = np.floor(
            _quantize(units) @ directions + rng.random(total_projections)
        ).astype(np.int64)
        weights = rng.integers(2**63, size=(self.tables, self.projections + 1))
        bins_by_table = bins.reshape(len(units), self.tables, self.projections)
        sums = np.einsum("vtp,tp->vt", bins_by_table, weights[:, 1:]) + weights[:, 0]
        return splitmix64(sums.view(np.uint64)).view(np.int64)


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    bucket_capacity: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked only if the double-precision cosine similarity of their ``embedding`` values
    is at least ``min_cosine``. Pairs at the threshold are found with probability ``recall``, closer
    pairs with higher probability, and identical pairs always. ``component_id`` is the minimum id in
    the connected component, and the row with that id is flagged as ``kept``. ``bucket_capacity``
    limits the number of rows compared at once.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows count as additional copies. A row
    with a null id gets its component's id, if there is one. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    with_digests = embeddings.selectExpr(
        "vec_id", "embedding", f"CASE WHEN {_COMPARABLE} THEN {_DIGEST} END AS digest"
    )
    with scratch_tables(embeddings.sparkSession) as store:
        distinct = store(
            with_digests.filter("digest IS NOT NULL")
            .groupBy("digest", "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        hashing = StableHashing.plan(distinct.count(), min_cosine, recall, seed)
        neighbours = store(
            _find_neighbours(distinct, hashing, min_cosine, bucket_capacity, store)
        )
        degrees = neighbours.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        components = (
            with_component_ids(
                distinct, neighbours.filter("parent < node"), "first_id", store
            )
            .join(degrees, "node", "left")
            .selectExpr(
                "digest",
                "component_id",
                "copies - 1 + coalesce(neighbours, 0) AS n_links",
            )
        )
        labelled = lookup_join(
            with_digests.drop("embedding"),
            store(components),
            "digest",
            spread_by="vec_id",
        )
        return materialize(
            labelled.selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            ).withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def _find_neighbours(
    vectors: DataFrame,
    hashing: StableHashing,
    min_cosine: float,
    capacity: int,
    store: Store,
) -> DataFrame:
    """Return partial ``neighbours`` counts per ``node``, each with a reachable ``parent``."""
    hash_batches = partial(_hash_batches, hashing)
    hashed = store(
        vectors.select("node", "embedding").mapInArrow(
            hash_batches, "node bigint, bucket bigint"
        )
    )
    shared_buckets = hashed.groupBy("bucket").count().filter("count > 1")
    shared_buckets = store(
        shared_buckets.selectExpr("bucket", f"int(ceil(count / {capacity})) AS parts")
    )
    candidates = store(
        lookup_join(hashed, shared_buckets, "bucket", "inner", spread_by="node")
    )
    assignments = candidates.filter("parts = 1").withColumn("part", F.lit(0))
    skewed = candidates.filter("parts > 1")
    cliques = vectors.limit(0).selectExpr("node", "node AS clique", "0L AS neighbours")
    if not skewed.isEmpty():
        cliques = find_cliques(skewed, vectors, min_cosine, store)
        assignments = assignments.unionByName(
            reassign_parts_by_clique(skewed, cliques, capacity, store)
        )
    assignment_list = F.collect_list(F.struct("bucket", "part", "parts")).alias("seats")
    members = (
        vectors.join(assignments.groupBy("node").agg(assignment_list), "node")
        .join(cliques, "node", "left")
        .selectExpr(
            "node",
            "coalesce(clique, node) AS clique",
            "copies",
            "embedding",
            "inline(seats)",
        )
    )
    verify_pairs = partial(_verify_candidate_pairs, hashing, min_cosine)
    verified = compare_within_buckets(
        members, verify_pairs, "node bigint, parent bigint, neighbours bigint"
    )
    return verified.union(cliques)


def _hash_batches(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_AT_ONCE):
            chunk = batch.slice(start, _VECTORS_AT_ONCE)
            for row_indices, units in _unit_vectors(chunk["embedding"]):
                nodes = np.repeat(chunk["node"].to_numpy()[row_indices], hashing.tables)
                yield pa.record_batch(
                    {"node": nodes, "bucket": hashing.buckets(units).ravel()}
                )


def _verify_candidate_pairs(
    hashing: StableHashing,
    min_cosine: float,
    block: pa.Table,
    one: np.ndarray,
    other: np.ndarray,
) -> pa.RecordBatch:
    """Verify cross-clique pairs by cosine similarity and return parents and neighbour counts.

    To avoid double counting, a pair is counted only in the first hash table where it collides.
    """
    node, clique, copies, bucket = columns(block, "node", "clique", "copies", "bucket")
    is_cross_clique = clique[one] != clique[other]
    one = one[is_cross_clique]
    other = other[is_cross_clique]
    is_match = np.zeros(len(one), bool)
    for row_indices, units in _unit_vectors(block["embedding"].combine_chunks()):
        unit_idx = np.full(len(block), -1)
        unit_idx[row_indices] = np.arange(len(row_indices))
        pairs = np.flatnonzero((unit_idx[one] >= 0) & (unit_idx[other] >= 0))
        pairs = pairs[
            _cosine_similarities(units, unit_idx[one[pairs]], unit_idx[other[pairs]])
            >= min_cosine
        ]
        first_bucket = _first_shared_bucket(
            hashing, units, unit_idx[one[pairs]], unit_idx[other[pairs]]
        )
        is_match[pairs] = first_bucket == bucket[one[pairs]]
    one, other = one[is_match], other[is_match]
    neighbours = np.zeros(len(block), np.int64)
    np.add.at(neighbours, one, copies[other])
    np.add.at(neighbours, other, copies[one])
    root = np.arange(len(block))
    children, parents = contract_edges(one, other)
    root[children] = parents
    parent = node.copy()
    np.minimum.at(parent, root, node)
    result = pa.record_batch(
        {"node": node, "parent": parent[root], "neighbours": neighbours}
    )
    return result.filter(neighbours > 0)


def _cosine_similarities(
    units: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(one))
    for start in range(0, len(one), _VECTORS_AT_ONCE):
        chunk = slice(start, start + _VECTORS_AT_ONCE)
        cosines[chunk] = np.einsum(
            "ij,ij->i", units.take(one[chunk], 0), units.take(other[chunk], 0)
        )
    return cosines


def _first_shared_bucket(
    hashing: StableHashing, units: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    is_paired = np.zeros(len(units), bool)
    is_paired[one] = is_paired[other] = True
    buckets = np.zeros((hashing.tables, len(units)), np.int64)
    buckets[:, is_paired] = hashing.buckets(units[is_paired]).T
    first_bucket = np.zeros(len(one), np.int64)
    pending = np.arange(len(one))
    for table in buckets:
        collides = table[one[pending]] == table[other[pending]]
        first_bucket[pending[collides]] = table[one[pending[collides]]]
        pending = pending[~collides]
    return first_bucket


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalised vectors, grouped by dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability for a ratio of bucket width to distance."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRAIN) * _GRAIN
