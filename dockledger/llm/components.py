"""Distributed connected components for arbitrarily large graphs.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond". Each iteration contracts
the edges within each task into stars, then repoints nodes to their grandparents (pointer jumping).
Edges are partitioned by their higher endpoint, so a large star does not skew a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.grouped import columns, rebatch_by_group
from dockledger.operators.lookup import lookup_join
from dockledger.storage.scratch import Store

EDGE_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_BATCH = 2**20


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars, linking each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with the minimum node of its component as ``parent``."""
    while True:
        partitioned = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = store(partitioned.mapInArrow(_contract_batches, EDGE_SCHEMA))
        unconverged = store(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        edges = lookup_join(stars, unconverged, "parent", spread_by="node").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, id_col: str, store: Store
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` value in each row's connected component.

    Multiple rows may share a ``node``. ``nodes`` is read more than once.
    """
    with_roots = (
        lookup_join(nodes, connected_components(edges, store), "node", spread_by=id_col)
        .withColumn("_root", F.coalesce("parent", "node"))
        .drop("parent")
    )
    multi_row_components = (
        with_roots.groupBy("_root")
        .agg(F.min(id_col).alias("_lowest"), F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
    return (
        lookup_join(with_roots, store(multi_row_components), "_root", spread_by=id_col)
        .withColumn("component_id", F.coalesce("_lowest", id_col))
        .drop("_root", "_lowest")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, ["node"], _EDGES_PER_BATCH):
        node, parent = contract_edges(*columns(block, "node", "parent"))
        yield pa.record_batch({"node": node, "parent": parent})


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and a child."""
    endpoints = stars.selectExpr("stack(2, node, parent, parent, NULL) AS (end, above)")
    return (
        endpoints.groupBy(F.col("end").alias("parent"))
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("links"))
        .filter("grandparent IS NOT NULL AND links > 1")
        .drop("links")
    )
