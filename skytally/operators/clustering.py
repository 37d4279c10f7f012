"""K-means with caller-supplied initial cluster assignments, which MLlib's DataFrame API does not support."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = dict[int, Sequence[float]]

# Squared distances below this threshold are treated as floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClusteringResult:
    """The points with their ``cluster`` and ``distance`` to its centroid, and each cluster's centroid ``point``."""

    members: DataFrame
    centres: DataFrame


def refine_clusters(
    points: DataFrame,
    dimensions: int,
    k: int,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> ClusteringResult:
    """Refine the ``cluster`` labels (0 to k - 1) of rows with a ``point`` array using Lloyd's algorithm.

    No iteration increases the sum of squared distances, so the result is no worse than the initial assignment.
    Converges once at most a ``tolerance`` fraction of the points has a nearer centroid. An empty cluster is
    reseeded with the point farthest from its centroid. Each iteration makes one pass over ``points``, which
    should be checkpointed, and collects at most k * k aggregate rows to the driver.
    """
    label = F.col("cluster")
    centroids = _compute_centroids(
        _tally(
            points,
            dimensions,
            label,
            F.struct(F.lit(0.0).alias("squared"), label.alias("label")),
        )
    )
    for _ in range(max_iterations):
        nearest = _nearest_centroid(centroids)
        transitions = _tally(points, dimensions, label, nearest)
        num_reassigned = sum(row.n for row in transitions if row.source != row.target)
        farthest = max((row.farthest for row in transitions), default=None)
        can_split = (
            len(centroids) < k
            and farthest is not None
            and farthest.squared > _DISTANCE_TOLERANCE
        )
        all_non_empty = {row.source for row in transitions} == centroids.keys()
        if (
            all_non_empty
            and not can_split
            and num_reassigned <= tolerance * sum(row.n for row in transitions)
        ):
            break
        label = nearest["label"]
        centroids = _compute_centroids(transitions)
        if len(centroids) < k and farthest.squared > _DISTANCE_TOLERANCE:
            centroids[min(set(range(k)) - centroids.keys())] = farthest.point
    else:
        raise RuntimeError(
            f"The clusters did not settle within {max_iterations} steps."
        )
    labelled = points.withColumn("cluster", label)
    assigned_centroid = F.filter(
        _centroids_literal(centroids),
        lambda centroid: centroid["label"] == F.col("cluster"),
    )[0]["point"]
    return ClusteringResult(
        members=labelled.withColumn(
            "distance", F.sqrt(_squared_distance(assigned_centroid))
        ),
        centres=points.sparkSession.tvf.inline(_centroids_literal(centroids)).toDF(
            "cluster", "point"
        ),
    )


def _centroids_literal(centroids: Centroids) -> Column:
    records = [
        {"label": label, "point": list(point)} for label, point in centroids.items()
    ]
    return F.from_json(
        F.lit(json.dumps(records)), "array<struct<label: int, point: array<double>>>"
    )


def _squared_distance(centroid: Column) -> Column:
    differences = F.zip_with("point", centroid, lambda left, right: left - right)
    return F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x)


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_with_label(centroid: Column) -> Column:
        return F.struct(
            _squared_distance(centroid["point"]).alias("squared"),
            centroid["label"].alias("label"),
        )

    return F.array_min(F.transform(_centroids_literal(centroids), distance_with_label))


def _tally(
    points: DataFrame, dimensions: int, label: Column, nearest: Column
) -> list[Row]:
    """Collect the count, coordinate sums and farthest point for each ``source`` to ``target`` label transition."""
    assigned = points.select("point", label.alias("source"), nearest.alias("nearest"))
    sums_sql = ", ".join(f"sum(point[{axis}])" for axis in range(dimensions))
    transitions = assigned.groupBy(
        "source", F.col("nearest.label").alias("target")
    ).agg(
        F.count("*").alias("n"),
        F.expr(f"array({sums_sql})").alias("sums"),
        F.max(F.struct("nearest.squared", "point")).alias("farthest"),
    )
    return transitions.collect()


def _compute_centroids(transitions: Sequence[Row]) -> Centroids:
    centroids = {}
    for target in sorted({row.target for row in transitions}):
        incoming = [row for row in transitions if row.target == target]
        size = sum(row.n for row in incoming)
        centroids[target] = [
            sum(partial_sums) / size
            for partial_sums in zip(*(row.sums for row in incoming))
        ]
    return centroids
