from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.graph_search import search
from skytally.llm.neighbour_graph import build_index
from skytally.llm.queries import nearest_neighbours, read_table
from skytally.llm.recall import (
    exact_neighbours,
    measure_recall,
    search_with_target_recall,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, settings

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors, first_id=0):
    return spark.createDataFrame(list(enumerate(vectors.tolist(), first_id)), SCHEMA)


def recall(result_df, queries, vectors, k):
    """Return recall@k, asserting that each query's results are ranked in order and have exact scores."""
    rows, hits = sorted(result_df.collect()), 0
    for query_id, query in queries.items():
        scores = vectors @ query
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert [row.score for row in query_rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in query_rows]])[::-1], rel=1e-12
        )
        true_neighbours = [
            vec_id for vec_id in np.argsort(-scores) if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in query_rows} & set(true_neighbours))
    return hits / (k * len(queries))


def test_nn_descent_graph_and_unseen_queries_have_high_recall(spark):
    rng = np.random.default_rng(0)
    points = 2 * rng.normal(size=(12, 16))[rng.integers(12, size=3100)] + rng.normal(
        size=(3100, 16)
    )
    vectors, queries = np.split(points * rng.uniform(0.7, 1.3, size=(3100, 1)), [3000])
    index = build_index(table(spark, vectors), degree=16)

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    pages = index.pages.select("pivot", "nodes").collect()
    assert len(pages) == len(vectors) and max(len(page.nodes) for page in pages) <= 40
    assert np.mean([scores[page.pivot].argmax() in page.nodes for page in pages]) > 0.95

    queries_df = table(spark, queries, 10_000)
    result_df = search(index, queries_df, k=10, beam=64, stride=32)
    assert (
        recall_at_k := recall(result_df, dict(enumerate(queries, 10_000)), vectors, 10)
    ) > 0.95
    assert measure_recall(
        result_df, exact_neighbours(index, queries_df, k=10)
    ) == pytest.approx(recall_at_k)


def test_hot_page_drops_no_queries(spark):
    vectors, queries = np.split(np.random.default_rng(1).normal(size=(340, 4)), [40])
    index = build_index(table(spark, vectors))
    with settings(spark, LARGE_SCALE_CONF):
        result_df = search(index, table(spark, queries, 10_000), k=3)
    assert recall(result_df, dict(enumerate(queries, 10_000)), vectors, 3) == 1


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
        [9.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0, 5.0]),
        (None, [9.0, 0.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, 10),
        *[(vec_id, [2.0, 0.0]) for vec_id in range(100, 400)],
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "query_id"
    )
    index = build_index(vectors_df)
    result_df = search(
        index, vectors_df.filter(F.col("vec_id").isin(0, 10, 11, 15, 101)), k=3
    )
    expected = [(0, 1, 2, 2.0), (0, 2, 100, 2.0), (0, 3, 101, 2.0)]
    assert_rows_equal(
        result_df, [*expected, (101, 1, 2, 4.0), (101, 2, 100, 4.0), (101, 3, 102, 4.0)]
    )
    assert search(index, vectors_df.filter("vec_id = 1"), k=500).count() == 302


def test_empty_index_returns_no_results(spark):
    index = build_index(spark.createDataFrame([], SCHEMA))
    assert search(index, table(spark, np.ones((2, 1))), k=5).collect() == []
    assert (
        search_with_target_recall(index, table(spark, np.ones((2, 1))), k=5).collect()
        == []
    )


def test_beam_is_widened_only_when_recall_is_below_target(spark, caplog):
    vectors, queries = np.split(
        np.random.default_rng(2).normal(size=(4100, 32)), [4000]
    )
    index = build_index(table(spark, vectors), degree=12)
    with caplog.at_level("INFO", "skytally.llm.recall"):
        search_with_target_recall(index, table(spark, queries, 10_000), k=10, beam=48)
        assert len(caplog.records) == 1
        caplog.clear()
        result_df = search_with_target_recall(
            index, table(spark, queries, 10_000), k=10, beam=24
        )
    (_, initial_recall, _), *_, (_, final_recall, _) = (
        record.args for record in caplog.records
    )
    assert (
        initial_recall
        < 0.9
        <= final_recall
        == pytest.approx(
            recall(result_df, dict(enumerate(queries, 10_000)), vectors, 10)
        )
    )


def test_empty_graph_falls_back_to_brute_force_for_all_queries(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    index = build_index(table(spark, vectors), max_steps=0)
    index = replace(index, pages=index.pages.limit(0))
    result_df = search_with_target_recall(
        index, table(spark, vectors), k=5, max_queries=100
    )
    assert recall(result_df, dict(enumerate(vectors)), vectors, 5) == 1

    monkeypatch.setattr("skytally.llm.queries.build_index", lambda embeddings: index)
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 20)}
    assert recall(nearest_neighbours(spark, str(tmp_path)), queries, vectors, 20) == 1


def test_corpus_recall(spark, small_archive):
    rows = read_table(spark, small_archive, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 20)}
    assert recall(nearest_neighbours(spark, small_archive), queries, vectors, 20) > 0.98
