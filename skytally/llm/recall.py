"""Measure the recall of approximate search against brute force, and widen the beam until it meets a target."""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import broadcast_model
from skytally.llm.graph_search import search
from skytally.llm.neighbour_graph import NeighbourIndex, hash_bucket
from skytally.llm.vectors import as_matrix, is_valid_embedding, deduplicate_embeddings
from skytally.operators.columns import union_by_name
from skytally.operators.ranking import top_k_per_group
from skytally.sources.tables import create_empty_df
from skytally.workspace import Materializer, materialize_to_parquet, working_tables

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_CONFIDENCE_Z_SCORE = 3
_SCORE_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


def search_with_target_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    target: float = 0.9,
    beam: int = 256,
    max_queries: int = 1000,
) -> DataFrame:
    """Run :func:`search`, doubling the beam width until recall reaches ``target``.

    Recall at a fixed beam width drops as the table grows, so each result is compared with brute force on a sample
    of ``max_queries`` queries, whose mean recall must exceed the target by three standard errors. Once a wider beam
    would read about as many vectors as the index holds, all queries fall back to brute force.
    """
    with working_tables(queries.sparkSession, "recall") as materialize:
        ground_truth, beam = materialize(
            exact_neighbours(index, queries, k, max_queries)
        ), max(beam, k + 1)
        while True:
            results = search(index, queries, k, beam, stride=math.ceil(beam / 4))
            recall, std_error = _estimate_recall(results, ground_truth)
            _log.info(
                "A beam of %d has a recall of %.4f, with a standard error of %.4f.",
                beam,
                recall,
                std_error,
            )
            if recall - _CONFIDENCE_Z_SCORE * std_error >= target:
                return results
            beam *= 2
            # A search reads one page per node in its beam, and the entry pages together contain every node.
            if beam >= index.entrance_count:
                _log.info("Comparing every query with every vector.")
                return _brute_force_search(index, queries, k, max_queries, materialize)


def exact_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int, max_queries: int = 1000
) -> DataFrame:
    """Find the exact top ``k`` neighbours, excluding self, of up to ``max_queries`` random queries in one full scan."""
    valid_queries = deduplicate_embeddings(queries).filter(
        is_valid_embedding(index.dimension)
    )
    return _scan(
        index, valid_queries.orderBy(F.xxhash64("vec_id")).limit(max_queries), k
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of the exact neighbours present in the search results, or None if there are no exact neighbours."""
    joined = ground_truth.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.avg(F.isnotnull("rank").cast("int"))).first()[0]


def _estimate_recall(
    results: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the sampled queries' mean recall and its standard error. A tie with a true neighbour counts as a hit."""
    score_threshold = F.min("score") - _SCORE_TOLERANCE * F.abs(F.min("score"))
    expected = ground_truth.groupBy("query_id").agg(
        score_threshold.alias("bar"), F.count("*").alias("wanted")
    )
    recall = F.count_if(F.col("score") >= F.col("bar")) / F.max("wanted")
    recall_per_query = (
        expected.join(results, "query_id", "left")
        .groupBy("query_id")
        .agg(recall.alias("share"))
    )
    mean, stddev, num_queries = recall_per_query.agg(
        F.avg("share"), F.stddev("share"), F.count("*")
    ).first()
    return (
        (mean, (stddev or 0.0) / math.sqrt(num_queries)) if num_queries else (1.0, 0.0)
    )


def _brute_force_search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    queries_per_scan: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ranked exact neighbours of all queries, processing about ``queries_per_scan`` in each scan."""
    valid_queries = materialize(
        deduplicate_embeddings(queries).filter(is_valid_embedding(index.dimension))
    )
    num_scans = max(math.ceil(valid_queries.count() / queries_per_scan), 1)
    bucket = hash_bucket(F.col("vec_id"), num_scans, seed=3)
    scored = union_by_name(
        [
            materialize(_scan(index, valid_queries.filter(bucket == scan_id), k))
            for scan_id in range(num_scans)
        ]
    )
    top_k = top_k_per_group(scored, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return materialize_to_parquet(
        top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score"),
        "neighbours",
    )


def _scan(index: NeighbourIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's exact top ``k`` neighbours, excluding self. Queries must be valid and few enough to broadcast."""
    query_table = queries.toArrow()
    if not query_table.num_rows:
        return create_empty_df(queries.sparkSession, _SCORED_SCHEMA)
    id_vector_pairs = zip(
        query_table["vec_id"].to_pylist(),
        as_matrix(query_table["embedding"].combine_chunks()),
    )
    broadcast_queries = broadcast_model(queries.sparkSession, dict(id_vector_pairs))

    def find_top_k_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = as_matrix(batch["embedding"])
            limit, results = min(k + 1, len(ids)), []
            for query_id, query in broadcast_queries.value.items():
                # Unlike matmul, einsum rounds identical vectors the same way regardless of their position in the batch.
                scores = np.einsum("ij,j->i", vectors, query)
                candidates = np.flatnonzero(
                    scores >= np.partition(scores, -limit)[-limit]
                )
                top_indices = candidates[
                    np.lexsort((ids[candidates], -scores[candidates]))[:limit]
                ]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    )
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

    scored = index.vectors.select("vec_id", "embedding").mapInArrow(
        find_top_k_per_batch, _SCORED_SCHEMA
    )
    non_self_matches = scored.filter(F.col("vec_id") != F.col("query_id"))
    return top_k_per_group(
        non_self_matches, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    ).drop("position")
