"""Distributed connected components that never require a whole component to fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rowtide.llm.arrays import mix64
from rowtide.storage import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges as the long columns ``node`` and ``parent``.

    Roots have no output row. Edges always point from the higher node to the lower, in a hashed order
    that keeps paths short. They are partitioned by their higher endpoint, and each task replaces its
    edges with one per node, pointing to the lowest reachable node. A node thus gets at most one edge
    from each task, regardless of component size. Once every node has a single edge, the graph is a
    forest, and pointer jumping halves its height until it is one.
    """
    forest_df = _run_local_union_find(edges_df.select("node", "parent"))
    while True:
        forest_df = materialize(
            _run_local_union_find(
                forest_df.select("node", "parent").repartition("node")
            )
        )
        if forest_df.where("unsettled").isEmpty():
            break
    while True:
        grandparents_df = forest_df.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        compressed_df = forest_df.join(grandparents_df, "parent", "left").withColumn(
            "parent", coalesce("grandparent", "parent")
        )
        forest_df = materialize(compressed_df)
        if forest_df.where(col("grandparent").isNotNull()).isEmpty():
            return forest_df.select("node", col("parent").alias("root"))
        forest_df = forest_df.drop("grandparent")


def _run_local_union_find(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(
        _union_find_partition, "node long, parent long, unsettled boolean"
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges of one partition.

    An edge is ``unsettled`` if its node had no outgoing input edge, since another task may then hold a second one.
    """
    star_edges = np.empty((2, 0), np.int64)
    pending_edges = []
    n_pending = 0
    source_nodes = []
    for batch in batches:
        pending_edges.append(np.stack([column.to_numpy() for column in batch.columns]))
        source_nodes.append(np.unique(pending_edges[-1][0]))
        n_pending += len(batch)
        if n_pending > 2 * star_edges.shape[1]:
            star_edges = _union_find(np.hstack([star_edges, *pending_edges]))
            pending_edges = []
            n_pending = 0
            source_nodes = [np.unique(np.concatenate(source_nodes))]
    if source_nodes:
        nodes, parents = _union_find(np.hstack([star_edges, *pending_edges]))
        yield pa.record_batch(
            {
                "node": nodes,
                "parent": parents,
                "unsettled": ~np.isin(nodes, np.concatenate(source_nodes)),
            }
        )


def _union_find(edges: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, returning an edge from each non-root node to its root (lowest in hashed order)."""
    _, first_indices, endpoints = np.unique(
        mix64(edges.ravel()), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]
