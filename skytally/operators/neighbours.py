"""Approximate nearest neighbour search with a fixed cost per point, regardless of dataset size.

Points that are close on a Z-order curve are also close in space. The points are sorted along several such
curves, each randomly rotated and shifted, and split into equal-sized cells. Neighbours separated on one
curve usually share a cell on another.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ranking import rank_within_group, top_k_per_group
from skytally.workspace import checkpoint, materialize_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits of resolution per axis in a Z-order key.
_CURVE_LEVELS = 24


def curve_keys(unit_points: np.ndarray, curve: int) -> list[bytes]:
    """Return each point's Z-order key on the given curve as sortable bytes. Points must lie in the unit ball."""
    rng = np.random.default_rng(curve)
    dimensions = unit_points.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    grid = (
        (unit_points @ rotation + 1 + 2 * rng.random(dimensions))
        * 2 ** (_CURVE_LEVELS - 2)
    ).astype(np.uint32)
    bits = (
        grid[:, None, :] >> np.arange(_CURVE_LEVELS, dtype=np.uint32)[::-1, None] & 1
    ).astype(np.uint8)
    return [key.tobytes() for key in np.packbits(bits.reshape(len(grid), -1), axis=1)]


def assign_cells(points: DataFrame, curves: int, cell_size: int) -> DataFrame:
    """Return each ``name`` and ``point`` once per ``curve``, with its ``cell`` on that curve.

    A cell has at most ``cell_size`` points, and at least half that many unless it is the only cell.
    """
    points = checkpoint(points)
    low, high = points.agg(
        F.min(F.array_min("point")), F.max(F.array_max("point"))
    ).first()

    @F.pandas_udf("array<binary>")
    def compute_keys(column: pd.Series) -> pd.Series:
        vectors = np.stack(column)
        unit_points = (2 * vectors - low - high) / (
            (high - low or 1) * np.sqrt(vectors.shape[1])
        )
        return pd.Series(
            map(list, zip(*(curve_keys(unit_points, curve) for curve in range(curves))))
        )

    keyed = materialize_to_parquet(
        points.select(
            "name", "point", F.posexplode(compute_keys("point")).alias("curve", "key")
        ),
        "curves",
    )
    ranked = rank_within_group(keyed, ["curve"], [F.col("key"), F.col("name")])
    cell = F.floor(
        (F.col("position") - 0.5)
        / F.col("group_size")
        * F.ceil(F.col("group_size") / cell_size)
    )
    return ranked.select("name", "point", "curve", cell.alias("cell"))


def nearest_neighbours(
    points: DataFrame, key: str, k: int, cell_size: int = 1024, curves: int = 10
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each row, returned as ``position``, ``neighbour`` and ``distance``.

    Rows must have a unique string ``key`` and a ``point`` array. Distances are exact and Euclidean, with ties
    broken by key. The search is exact for up to ``cell_size`` points; beyond that, more ``curves`` improve recall.
    """

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("name")
        names = cell["name"].to_numpy()
        vectors = np.stack(cell["point"])
        squared_distances = sum(
            np.subtract.outer(coords, coords) ** 2 for coords in vectors.T
        )
        np.fill_diagonal(squared_distances, np.inf)
        row_indices, results = np.arange(len(cell)), []
        for _ in range(min(k, len(cell) - 1)):
            nearest_indices = squared_distances.argmin(axis=1)
            distances = np.sqrt(squared_distances[row_indices, nearest_indices])
            results.append(
                pd.DataFrame(
                    {
                        "name": names,
                        "neighbour": names[nearest_indices],
                        "distance": distances,
                    }
                )
            )
            squared_distances[row_indices, nearest_indices] = np.inf
        return pd.concat(results) if results else pd.DataFrame()

    cells = assign_cells(
        points.select(F.col(key).alias("name"), "point"),
        curves,
        max(cell_size, 2 * k + 2),
    )
    candidates = cells.groupBy("curve", "cell").applyInPandas(
        search_cell, "name string, neighbour string, distance double"
    )
    unique_candidates = candidates.repartition("name").distinct()
    nearest = top_k_per_group(
        unique_candidates, ["name"], [F.col("distance"), F.col("neighbour")], k
    )
    return nearest.select(F.col("name").alias(key), "position", "neighbour", "distance")
