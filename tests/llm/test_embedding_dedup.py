import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.embedding_dedup import (
    HashTables,
    collision_probability,
    find_near_duplicate_vectors,
)
from skytally.llm.queries import duplicate_embeddings, read_table
from skytally.llm.vectors import normalized
from tests.llm.corpora import reference_connected_components, with_clashing_columns
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, settings

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, threshold=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in degrees
    ]


def test_lsh_meets_target_miss_rate_at_threshold():
    rng = np.random.default_rng(0)
    base, unrelated = normalized(
        rng.normal(size=(2, 4000, 64)).reshape(-1, 64)
    ).reshape(2, -1, 64)
    similar = 0.93 * base + np.sqrt(1 - 0.93**2) * normalized(
        unrelated - (unrelated * base).sum(1, keepdims=True) * base
    )
    hash_tables = HashTables.sized_for(10**6, 0.93, miss_rate=0.05, seed=0)
    buckets = [
        np.array(hash_tables.buckets(pa.array(list(vectors))).to_pylist())
        for vectors in (base, similar, unrelated)
    ]
    assert (buckets[0] == buckets[1]).any(axis=1).mean() == pytest.approx(
        0.95, abs=0.02
    )
    assert (buckets[0] == buckets[2]).mean() < 1e-3
    assert collision_probability(4) == pytest.approx(0.8005, abs=1e-4)


def test_skewed_buckets_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))
    vectors = centroids[
        np.r_[np.zeros(200, int), rng.integers(60, size=300)]
    ] + 0.2 * rng.normal(size=(500, 24))
    vectors = rng.permutation(
        np.r_[vectors * rng.uniform(0.1, 9, size=(500, 1)), [vectors[0]] * 300]
    )
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        result_df = find_near_duplicate_vectors(
            spark.createDataFrame(rows, SCHEMA), 0.95, miss_rate=1e-6, block_rows=16
        )
    assert_rows_equal(result_df, brute_force_dedup(rows, 0.95))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [],
        [1.0, 0.0, 0.0],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [0.929, -0.371], 1),
    ]
    duplicates = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (1, None, 1),
        (2, [1e300, 0.0], 1),
        (3, [0.931, 0.365], 1),
    ]
    vectors_df = spark.createDataFrame(
        [*singletons, *duplicates, (None, [1.0, 0.0], 1)], SCHEMA
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *[(row[0], 0, row[0], True) for row in singletons],
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_clashing_columns(vectors_df, "kept", "chosen")
        ),
        expected,
    )
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_corpus_matches_brute_force(spark, small_archive):
    rows = read_table(spark, small_archive, "embeddings").collect()
    assert_rows_equal(
        duplicate_embeddings(spark, small_archive), brute_force_dedup(rows)
    )
