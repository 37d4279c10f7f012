"""Distributed connected components for graphs that do not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import numbers, rebatch_by_key
from skytally.operators.skew import salted_join
from skytally.workspace import Materializer, is_file_scan

_EDGE_SCHEMA = "node long, parent long"


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it. Root nodes are omitted.

    ``pairs`` is an edge list with two non-null integer columns. Each edge is directed from a node to a smaller
    parent. An iteration first unions the parents of each node, then reassigns each node's children to its smallest
    parent. The graph converges to a star forest in a logarithmic number of iterations. Each task also contracts
    its local edges, which leaves one edge per node per batch and resolves small components immediately.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        # A retried task must contract the same batches, and only a file scan guarantees a deterministic row order.
        edges = edges if is_file_scan(edges) else materialize(edges)
        by_node = (
            edges.mapInArrow(_contract_edges, _EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            by_node.mapInArrow(
                lambda batches: _contract_edges(rebatch_by_key(batches, "node")),
                _EDGE_SCHEMA,
            )
        )
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.withColumnRenamed("parent", "component")
        with_grandparents = salted_join(
            edges, unconverged, ["parent"], "children", F.col("node"), "left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = local_connected_components(*numbers(batch, "node", "parent"))
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent plus either a second parent or a child. A star forest has none."""
    parent_edges = edges.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    endpoints = parent_edges.unionByName(
        edges.select("parent"), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("parent").agg(
        F.min("grandparent").alias("grandparent"),
        F.count_if(F.isnull("grandparent")).alias("children"),
        F.count("*").alias("degree"),
    )
    return node_stats.filter(
        F.col("grandparent").isNotNull() & (F.col("degree") > 1)
    ).drop("degree")
