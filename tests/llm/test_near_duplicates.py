"""Tests for SimHash and embedding deduplication and connected components, against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import embedding_dedup, simhash
from dockledger.llm.buckets import compare_within_buckets
from dockledger.llm.components import EDGE_SCHEMA, connected_components
from dockledger.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from dockledger.llm.grouped import salt_skewed_keys, rebatch_by_group
from dockledger.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, frame, collect_rows


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table).coalesce(2)


def brute_force_clusters(vectors):
    edges = brute_force.cosine_similar_pairs(vectors, 0.95)
    degrees = Counter(node for edge in edges for node in edge)
    groups = brute_force.components(range(len(vectors)), edges)
    return [(node, degrees[node], root, node == root) for node, root in groups.items()]


def test_fingerprints_and_groups_match_brute_force(spark):
    base = generate_text("base", 900).split()
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "ÉA b",
        "éa\u00a0b",
        "a b c d",
        "a\tB\vc  d",
        "x " * 70_000,
    ]
    texts += [
        " ".join([*base[:n], "changed", *base[n + 1 :]]) for n in range(0, 900, 30)
    ]
    texts = dict(enumerate(texts + [generate_text(n % 20) for n in range(30)], -5))
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.hamming_groups(fingerprints, 3)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    actual = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == groups


@pytest.mark.parametrize(
    ("distance", "capacity"), [(3, 512), (3, 6), (0, 512), (6, 16)]
)
def test_grid_join_components_match_brute_force(spark, distance, capacity):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = {bits - (bits >> 63 << 64): bits for bits in fingerprints}
    nodes = frame(spark, "node bigint", zip(signed))
    edges = collect_rows(
        simhash.build_fingerprint_edges(nodes, distance, capacity, materialize)
    )
    assert brute_force.components(signed, edges) == brute_force.hamming_groups(
        signed, distance
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1), "c"),
        (2, generate_text(1), "b"),
        (2, generate_text(1), "b"),
        (None, generate_text(1), "n"),
    ]
    rows += [(9, None, "null"), (10, "", "empty"), (None, generate_text(2), "alone")]
    deduped_df = simhash.drop_near_duplicates(
        frame(spark, "doc_id bigint, text string, key string", rows)
    )
    assert_same_rows(collect_rows(deduped_df), [rows[1], rows[4], rows[6]])


def test_connected_components_on_chain_and_star_graphs(spark, as_if_large):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400)),
        (7, 7),
    ]
    actual = dict(
        collect_rows(
            connected_components(frame(spark, EDGE_SCHEMA, edges * 2), materialize)
        )
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_salting_bounds_group_size_for_hot_key(spark):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    sizes = (
        salt_skewed_keys(df, "key", "id", 100, materialize)
        .groupBy("key", "part")
        .count()
    )
    max_size, total = sizes.selectExpr("max(count)", "sum(count)").first()
    assert max_size < 150 and total == 9000


def test_rebatching_never_splits_a_group():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = rebatch_by_group(
        pa.table({"key": keys}).to_batches(max_chunksize=2), ["key"], 3
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1, 2],
        [3] * 7,
        [4, 5, 5],
    ]


@pytest.mark.parametrize("capacity", [8, 256])
def test_vector_clusters_match_brute_force(spark, capacity):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))[[*range(60), *range(30), *[0] * 30]]
    vectors = (centres + 0.2 * rng.standard_normal(centres.shape)).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:5], vectors[:5], 8 * vectors[3:9]])
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    actual_df = near_duplicate_vectors(df, recall=0.999999, bucket_capacity=capacity)
    assert_same_rows(collect_rows(actual_df), brute_force_clusters(vectors))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    avg_part_counts = []
    noise = np.repeat([0.03, 0.33], [900, 20])[:, None] * rng.standard_normal((920, 24))
    vectors = (rng.standard_normal(24) + noise).astype(np.float32)[[*range(920), 0, 0]]

    def compare_spy(members, *args):
        avg_part_counts.append(members.selectExpr("avg(parts)").first()[0])
        return compare_within_buckets(members, *args)

    monkeypatch.setattr(embedding_dedup, "compare_within_buckets", compare_spy)
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    actual_df = near_duplicate_vectors(df, recall=0.999999, bucket_capacity=32)
    assert_same_rows(collect_rows(actual_df), brute_force_clusters(vectors))
    assert avg_part_counts[0] < 3


@pytest.mark.parametrize("corpus_size", [1000, 10**8])
def test_lsh_collision_rate_at_threshold_matches_target_recall(corpus_size):
    lsh = StableHashing.plan(corpus_size, 0.95, 0.99, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(4).standard_normal((1000, 64, 2))
    )[0].T
    similar = 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal
    assert (lsh.buckets(base.T) == lsh.buckets(similar.T)).any(axis=1).mean() > 0.975
    assert (lsh.buckets(base.T) == lsh.buckets(orthogonal.T)).any(axis=1).mean() < 0.01


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e-30, 1e-30]),
        (21, [3e38, 3e38]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(30, [1.0, -1.0]), (30, [1.0, -1.0]), (None, [1.0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (None, 2, 30, False),
    ]
    assert_same_rows(
        collect_rows(near_duplicate_vectors(make_vectors_df(spark, rows))), expected
    )
