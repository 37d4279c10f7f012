"""Greedy beam search over a neighbour graph. All queries advance together, with one join to the index pages per step."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    flatten,
    to_list_array,
    numbers,
    positions_within_runs,
    find_key_runs,
    slices,
    rebatch_by_key,
)
from skytally.llm.neighbour_graph import (
    NeighbourIndex,
    merge_neighbour_lists,
    pack_codes,
    quantize,
    hash_bucket,
    unpack_codes,
)
from skytally.llm.vectors import as_matrix, is_valid_embedding, deduplicate_embeddings
from skytally.operators.columns import union_by_name
from skytally.operators.ranking import top_k_per_group
from skytally.operators.skew import skew_join
from skytally.workspace import materialize_to_parquet, working_tables

_CANDIDATE_SCHEMA = "query_id long, nodes array<long>, scores array<float>"
_SEARCH_STATE_SCHEMA = f"{_CANDIDATE_SCHEMA}, floor float, code binary, visited array<boolean>, pivots array<long>"
_SLICE_BYTES, _SLICE_ROWS = 2 * 2**20, 10_000


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    stride: int = 64,
    exclude_self: bool = True,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Each search starts at a random entry point, and at the query's own node if its id is in the index. It keeps the
    best ``beam`` nodes seen so far, expands the best ``stride`` unvisited ones per step, and stops once all have
    been visited. A wider beam improves recall. Scores are exact, in double precision, and ties are broken by the
    smaller id. With ``exclude_self``, a query's own id is excluded from its results.

    ``queries`` has the same schema as the indexed table and is validated the same way; invalid queries return no rows.
    """
    with working_tables(queries.sparkSession, "graph-search") as materialize:
        valid_queries = deduplicate_embeddings(queries).filter(
            is_valid_embedding(index.dimension)
        )
        valid_queries = valid_queries.join(
            index.vectors.select("vec_id", "node"), "vec_id", "left"
        )
        valid_queries = materialize(
            valid_queries.select(
                F.col("vec_id").alias("query_id"),
                F.col("embedding").alias("query"),
                "node",
            )
        )
        update_beams = partial(_update_beams, beam=max(beam, k + 1), stride=stride)

        active, pages, finished = (
            _init_search_state(valid_queries, index.entrance_count),
            index.entrances,
            [],
        )
        while True:
            frontier = active.select(
                "query_id", "code", "floor", F.explode("pivots").alias("pivot")
            )
            # The join key is skewed because nearly every search passes through the graph's hub nodes.
            frontier_pages = skew_join(
                frontier, pages, ["pivot"], spread_by=F.col("query_id")
            )
            candidates = frontier_pages.mapInArrow(
                _expand_candidates, _CANDIDATE_SCHEMA
            )
            by_query = union_by_name(
                [active.drop("floor", "pivots"), candidates]
            ).repartition("query_id")
            next_state = materialize(
                by_query.sortWithinPartitions("query_id").mapInArrow(
                    update_beams, _SEARCH_STATE_SCHEMA
                )
            )
            finished.append(
                next_state.filter(F.size("pivots") == 0).select(
                    "query_id", F.explode("nodes").alias("node")
                )
            )
            active, pages = next_state.filter(F.size("pivots") > 0), index.pages
            if active.isEmpty():
                break

        # Identical vectors have the same score, so only a node's smallest ids can reach the top k.
        members = top_k_per_group(
            index.vectors, ["node"], [F.col("vec_id")], k + 1
        ).drop("position")
        matches = (
            union_by_name(finished)
            .join(materialize(members), "node")
            .join(valid_queries.drop("node"), "query_id")
        )
        if exclude_self:
            matches = matches.filter(F.col("vec_id") != F.col("query_id"))
        score = F.arrow_udf(_inner_products, "double")("query", "embedding")
        scored = matches.select("query_id", "vec_id", score.alias("score"))
        top_k = top_k_per_group(
            scored, ["query_id"], [F.desc("score"), F.col("vec_id")], k
        )
        return materialize_to_parquet(
            top_k.select(
                "query_id", F.col("position").alias("rank"), "vec_id", "score"
            ),
            "neighbours",
        )


def _init_search_state(queries: DataFrame, num_entry_points: int) -> DataFrame:
    own_node = F.array_compact(F.array("node"))
    return queries.select(
        "query_id",
        own_node.alias("nodes"),
        F.array_repeat(F.lit(np.inf).cast("float"), F.size(own_node)).alias("scores"),
        F.lit(-np.inf).cast("float").alias("floor"),
        F.arrow_udf(_quantize_queries, "binary")("query").alias("code"),
        F.array_repeat(F.lit(False), F.size(own_node)).alias("visited"),
        F.array(hash_bucket(F.col("query_id"), num_entry_points, seed=2)).alias(
            "pivots"
        ),
    )


def _expand_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each page's nodes against the query and yield those that score high enough to enter its beam."""
    for batch in slices(batches, "codes", _SLICE_BYTES, _SLICE_ROWS):
        query_ids, min_scores = numbers(batch, "query_id", "floor")
        (nodes, page_sizes), (scales, _) = flatten(batch["nodes"]), flatten(
            batch["scales"]
        )
        row_indices = np.repeat(np.arange(batch.num_rows), page_sizes)
        query_codes = unpack_codes(batch["code"], batch.num_rows).astype(np.float32)
        node_codes = unpack_codes(batch["codes"], len(nodes)).astype(np.float32)
        scores = np.einsum("ij,ij->i", node_codes, query_codes[row_indices]) * scales
        is_candidate = scores > min_scores[row_indices]
        starts, counts = find_key_runs(row_indices[is_candidate])
        candidate_lists = [
            to_list_array(values[is_candidate], counts) for values in (nodes, scores)
        ]
        yield pa.record_batch(
            [query_ids[row_indices[is_candidate][starts]], *candidate_lists],
            ["query_id", "nodes", "scores"],
        )


def _update_beams(
    batches: Iterable[pa.RecordBatch], beam: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Merge the candidates into each query's beam and select the ``pivots`` to expand next."""
    for batch in rebatch_by_key(batches, "query_id"):
        is_state_row = batch["code"].is_valid().to_numpy(zero_copy_only=False)
        beam_columns, row_indices, source_indices = merge_neighbour_lists(
            batch, "query_id", is_state_row, beam
        )
        nodes, beam_sizes = flatten(beam_columns["nodes"])
        visited = np.append(flatten(batch["visited"])[0], False)[source_indices]
        unvisited = np.flatnonzero(~visited)
        selected = unvisited[
            positions_within_runs(find_key_runs(row_indices[unvisited])[1]) < stride
        ]
        visited[selected] = True
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].filter(is_state_row),
                **beam_columns,
                "code": batch["code"].filter(is_state_row),
                "visited": to_list_array(visited, beam_sizes),
                "pivots": to_list_array(
                    nodes[selected],
                    np.bincount(row_indices[selected], minlength=len(beam_sizes)),
                ),
            }
        )


def _quantize_queries(queries: pa.Array) -> pa.Array:
    return pack_codes(quantize(as_matrix(queries)), np.ones(len(queries), np.int64))


def _inner_products(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((as_matrix(left) * as_matrix(right)).sum(axis=1))
