"""Build an inner-product nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random candidates, each iteration groups every
node with its forward and reverse neighbours, compares them pairwise (the local join), and keeps each node's best.
Vectors are quantized to one byte per component for shuffles; the search rescores its final candidates on the originals.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    changes,
    flatten,
    to_list_array,
    numbers,
    positions_within_runs,
    find_key_runs,
    rebatch_by_key,
)
from skytally.llm.vectors import (
    as_matrix,
    distinct_points,
    is_valid_embedding,
    deduplicate_embeddings,
    infer_dimension,
    join_distinct_points,
)
from skytally.operators.columns import union_by_name
from skytally.operators.ranking import top_k_per_group
from skytally.operators.skew import skew_join
from skytally.workspace import materialize_to_parquet, working_tables

_PAGE_SCHEMA = "pivot long, nodes array<long>, codes binary, scales array<float>"
_GRAPH_SCHEMA = "node long, code binary, scale float, nodes array<long>, scores array<float>, floor float, changed long"
_CANDIDATES_PER_LOCAL_JOIN = 4
_NUM_SHORTCUTS = 4


@dataclass(frozen=True)
class NeighbourIndex:
    """The materialized tables of a graph index. Identical vectors share one ``node``, identified by their smallest id.

    A page holds everything a search needs to expand its ``pivot``: the adjacent ``nodes`` with their quantized
    ``codes`` and ``scales``. ``entrances`` holds the entry points: pages of random nodes, with pivots numbered from 0.
    """

    vectors: DataFrame
    pages: DataFrame
    entrances: DataFrame
    entrance_count: int
    dimension: int


def build_index(
    embeddings: DataFrame, degree: int = 32, tolerance: float = 0.1, max_steps: int = 30
) -> NeighbourIndex:
    """Build the index, stopping once an iteration replaces at most the fraction ``tolerance`` of all neighbours.

    Every node has ``degree`` neighbours and is joined with at most that many reverse neighbours, so a hub costs no
    more than any other node. Vectors that are null, zero, contain non-finite values or differ from the table's usual
    dimension are dropped, as are rows without an id. For duplicate ids, the valid row that sorts last is
    kept. Other columns are ignored, and an empty table produces an index that returns no results.
    """
    with working_tables(embeddings.sparkSession, "descent") as materialize:
        vectors = materialize(deduplicate_embeddings(embeddings))
        dimension = infer_dimension(vectors)
        vectors = vectors.filter(is_valid_embedding(dimension))
        points = materialize(distinct_points(vectors, ["embedding"]))
        num_nodes, peak = points.agg(
            F.count("*"), F.max(F.array_max(F.transform("embedding", F.abs)))
        ).first()
        graph = materialize(
            points.mapInArrow(partial(_init_graph_nodes, peak=peak), _GRAPH_SCHEMA)
        )

        num_buckets = max(math.ceil(num_nodes / (2 * degree)), 1)
        random_buckets = [
            graph.select(
                hash_bucket(F.col("node"), num_buckets, seed).alias("pivot"), "node"
            )
            for seed in (0, 1)
        ]
        entry_pages = materialize_to_parquet(
            _attach_member_codes(random_buckets[0], graph).mapInArrow(
                _pack_pages, _PAGE_SCHEMA
            ),
            "entrances",
        )
        graph = materialize(
            _nn_descent_step(graph, union_by_name(random_buckets), degree)
        )
        # Keep the best random neighbours as shortcuts out of clusters whose true neighbours are all internal.
        shortcuts = graph.select(
            F.col("node").alias("pivot"),
            F.explode(F.slice("nodes", 1, _NUM_SHORTCUTS)).alias("node"),
        )
        for _ in range(max_steps):
            graph = materialize(
                _nn_descent_step(graph, _build_neighbourhoods(graph, degree), degree)
            )
            if (
                graph.agg(F.sum("changed")).first()[0] or 0
            ) <= tolerance * degree * num_nodes:
                break

        pages = _attach_member_codes(
            _build_neighbourhoods(graph, degree).union(shortcuts), graph
        ).mapInArrow(_pack_pages, _PAGE_SCHEMA)
        indexed_vectors = materialize_to_parquet(
            join_distinct_points(vectors, points, ["embedding"]), "indexed-vectors"
        )
        return NeighbourIndex(
            indexed_vectors,
            materialize_to_parquet(pages, "pages"),
            entry_pages,
            num_buckets,
            dimension,
        )


def hash_bucket(key: Column, num_buckets: int, seed: int) -> Column:
    """Hash the key and seed to a deterministic bucket in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(num_buckets))


def quantize(matrix: np.ndarray) -> np.ndarray:
    """Quantize each row to int8, preserving its direction but not its magnitude."""
    return np.round(matrix / np.abs(matrix).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )


def pack_codes(codes: np.ndarray, rows_per_value: np.ndarray) -> pa.Array:
    """Pack the codes into a binary column whose value ``i`` holds ``rows_per_value[i]`` consecutive rows."""
    offsets = (np.r_[0, np.cumsum(rows_per_value)] * codes.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(codes))]
    return pa.Array.from_buffers(pa.binary(), len(rows_per_value), buffers)


def unpack_codes(column: pa.Array, num_rows: int) -> np.ndarray:
    """Invert :func:`pack_codes`, given the total number of rows."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32, column.offset + len(column) + 1)[
        [column.offset, -1]
    ]
    return np.frombuffer(data, np.int8)[start:end].reshape(num_rows, -1)


def merge_neighbour_lists(
    batch: pa.RecordBatch, key: str, is_existing_row: np.ndarray, k: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Merge the ``nodes`` and ``scores`` lists in each key's existing row with those in its candidate rows.

    Returns the columns ``nodes`` and ``scores`` with the top ``k`` entries per key, plus the ``floor`` score that
    a new candidate must exceed. Also returns, for each retained entry, the output row of its key and its index
    among the entries of the existing rows, or -1 if it is new.
    """
    (nodes, lengths), (scores, _) = flatten(batch["nodes"]), flatten(batch["scores"])
    group_ids = np.repeat(np.cumsum(changes(batch[key].to_numpy())) - 1, lengths)
    is_existing_entry = np.repeat(is_existing_row, lengths)
    order = np.lexsort((~is_existing_entry, nodes, group_ids))
    order = order[changes(group_ids[order], nodes[order])]
    order = order[np.lexsort((-scores[order], group_ids[order]))]
    ranks = positions_within_runs(find_key_runs(group_ids[order])[1])
    top_k = order[ranks < k]
    kth = order[ranks == k - 1]
    score_floors = np.full(is_existing_row.sum(), -np.inf, np.float32)
    score_floors[group_ids[kth]] = scores[kth]
    counts = np.bincount(group_ids[top_k], minlength=len(score_floors))
    merged_columns = {
        "nodes": to_list_array(nodes[top_k], counts),
        "scores": to_list_array(scores[top_k], counts),
        "floor": score_floors,
    }
    return (
        merged_columns,
        group_ids[top_k],
        np.where(is_existing_entry, np.cumsum(is_existing_entry) - 1, -1)[top_k],
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Pair each node, as ``pivot``, with itself, its neighbours, and the reverse neighbours that rank it highest."""
    edges = graph.select(
        F.col("node").alias("source"), F.posexplode("nodes").alias("rank", "target")
    )
    top_incoming_edges = top_k_per_group(
        edges, ["target"], [F.col("rank"), F.xxhash64("source", "target")], degree
    )
    pair_dfs = [
        graph.select("node", "node"),
        edges.select("source", "target"),
        top_incoming_edges.select("target", "source"),
    ]
    return union_by_name(df.toDF("pivot", "node") for df in pair_dfs)


def _attach_member_codes(members: DataFrame, graph: DataFrame) -> DataFrame:
    """Join members to their codes and partition by pivot. Hubs appear under many pivots, so this uses a skew join."""
    codes = graph.select("node", "code", "scale", "floor")
    edge_targets = graph.select(F.explode("nodes").alias("node"))
    members_with_codes = skew_join(
        members, codes, ["node"], spread_by=F.col("pivot"), census=edge_targets
    )
    return members_with_codes.repartition("pivot").sortWithinPartitions("pivot")


def _nn_descent_step(graph: DataFrame, members: DataFrame, degree: int) -> DataFrame:
    """Run a local join over the members of each pivot and return the updated graph.

    A hub can be in any number of local joins. Tasks emit only its best candidate lists, as many as a regular node has.
    """
    candidates = _attach_member_codes(members, graph).mapInArrow(
        _local_join, "node long, nodes array<long>, scores array<float>"
    )
    existing_then_best = [F.isnull("code"), F.get("scores", 0).desc(), F.col("nodes")]
    neighbour_lists = union_by_name([graph.drop("floor", "changed"), candidates])
    top_lists = top_k_per_group(
        neighbour_lists, ["node"], existing_then_best, 2 * degree + 2
    ).sortWithinPartitions("node")
    return top_lists.mapInArrow(
        partial(_keep_top_neighbours, degree=degree), _GRAPH_SCHEMA
    )


def _init_graph_nodes(
    batches: Iterable[pa.RecordBatch], peak: float
) -> Iterator[pa.RecordBatch]:
    """Create nodes with no neighbours. ``code * scale`` has the vector's norm over ``peak``, the table's largest component."""
    for batch in batches:
        matrix = as_matrix(batch["embedding"])
        zeros = np.zeros(batch.num_rows, np.int64)
        codes = quantize(matrix)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "code": pack_codes(codes, zeros + 1),
                "scale": (
                    np.linalg.norm(matrix / peak, axis=1)
                    / np.linalg.norm(codes, axis=1)
                ).astype(np.float32),
                "nodes": to_list_array(np.empty(0, np.int64), zeros),
                "scores": to_list_array(np.empty(0, np.float32), zeros),
                "floor": np.full(batch.num_rows, -np.inf, np.float32),
                "changed": zeros,
            }
        )


def _group_by_pivot(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches sorted and deduplicated by pivot and node, along with the member count of each pivot."""
    for batch in rebatch_by_key(batches, "pivot"):
        pivots, nodes = numbers(batch, "pivot", "node")
        order = np.lexsort((nodes, pivots))
        order = order[changes(pivots[order], nodes[order])]
        yield batch.take(order), find_key_runs(pivots[order])[1]


def _local_join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each node's nearest members of the same pivot as candidates, if they outscore its worst neighbour."""
    for batch, group_sizes in _group_by_pivot(batches):
        nodes, scales, score_floors = numbers(batch, "node", "scale", "floor")
        rows = np.arange(len(nodes))
        positions = positions_within_runs(group_sizes)
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        codes = unpack_codes(batch["code"], len(nodes))
        padded_codes = np.zeros(
            (len(group_sizes), group_sizes.max(), codes.shape[1]), np.float32
        )
        padded_scales = np.zeros(padded_codes.shape[:2], np.float32)
        padded_codes[group_ids, positions], padded_scales[group_ids, positions] = (
            codes,
            scales,
        )
        scores = (padded_codes @ padded_codes.transpose(0, 2, 1))[
            group_ids, positions
        ] * padded_scales[group_ids]
        scores[np.arange(group_sizes.max()) >= group_sizes[group_ids, None]] = scores[
            rows, positions
        ] = -np.inf

        candidates = np.empty((len(nodes), _CANDIDATES_PER_LOCAL_JOIN), np.int64)
        candidate_scores = np.empty(candidates.shape, np.float32)
        for rank in range(_CANDIDATES_PER_LOCAL_JOIN):
            nearest = scores.argmax(axis=1)
            candidates[:, rank], candidate_scores[:, rank] = (
                nodes[rows - positions + nearest],
                scores[rows, nearest],
            )
            scores[rows, nearest] = -np.inf
        is_above_floor = candidate_scores > score_floors[:, None]
        counts = is_above_floor.sum(axis=1)
        list_columns = [
            to_list_array(values[is_above_floor], counts[counts > 0])
            for values in (candidates, candidate_scores)
        ]
        yield pa.record_batch(
            [nodes[counts > 0], *list_columns], ["node", "nodes", "scores"]
        )


def _keep_top_neighbours(
    batches: Iterable[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        is_existing_row = batch["code"].is_valid().to_numpy(zero_copy_only=False)
        merged_columns, rows, previous_indices = merge_neighbour_lists(
            batch, "node", is_existing_row, degree
        )
        node_columns = {
            name: batch[name].filter(is_existing_row)
            for name in ("node", "code", "scale")
        }
        yield pa.record_batch(
            {
                **node_columns,
                **merged_columns,
                "changed": np.bincount(
                    rows[previous_indices < 0], minlength=is_existing_row.sum()
                ),
            }
        )


def _pack_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, group_sizes in _group_by_pivot(batches):
        pivots, nodes, scales = numbers(batch, "pivot", "node", "scale")
        codes = pack_codes(unpack_codes(batch["code"], len(nodes)), group_sizes)
        columns = [
            pivots[changes(pivots)],
            to_list_array(nodes, group_sizes),
            codes,
            to_list_array(scales, group_sizes),
        ]
        yield pa.record_batch(columns, ["pivot", "nodes", "codes", "scales"])
