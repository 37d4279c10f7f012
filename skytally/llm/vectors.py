"""Helpers for validating and deduplicating embeddings and converting them to matrices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import flatten
from skytally.operators.skew import salted_join


def is_valid_embedding(dimension: int | None = None) -> Column:
    """Return whether ``embedding`` is a finite, non-zero vector, with the given dimension if one is specified."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda component: component != 0)
    return F.coalesce(
        (
            is_valid
            if dimension is None
            else is_valid & (F.size("embedding") == dimension)
        ),
        F.lit(False),
    )


def deduplicate_embeddings(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, preferring valid embeddings and then the one that sorts last."""
    preferred_row = F.max(
        F.struct(is_valid_embedding().alias("usable"), "embedding", *extra_columns)
    ).alias("chosen")
    by_id = embeddings.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(preferred_row).select("vec_id", "chosen.*").drop("usable")


def infer_dimension(vectors: DataFrame) -> int:
    """Return the most common length of the valid vectors (the shortest on a tie), or 1 if there are none."""
    length_counts = (
        vectors.filter(is_valid_embedding())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 1


def distinct_points(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count as ``copies`` and its smallest ``vec_id`` as ``node``."""
    return vectors.groupBy(*keys).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )


def join_distinct_points(
    vectors: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``node`` and ``copies`` from the materialized ``points``. Unmatched vectors get their own id and 1."""
    duplicate_points = points.filter(F.col("copies") > 1).select(
        *keys, "node", "copies"
    )
    joined = salted_join(
        vectors, duplicate_points, keys, "copies", F.col("vec_id"), "left"
    )
    return joined.withColumns(
        {"node": F.coalesce("node", "vec_id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one vector per row."""
    return flatten(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)


def normalized(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding intermediate overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
