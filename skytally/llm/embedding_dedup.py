"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table quantizes several
Gaussian projections into intervals, so nearby vectors are likely to share a bucket and distant ones are not. Exact
similarity is computed only for vectors in the same bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    flatten,
    to_list_array,
    numbers,
    find_key_runs,
    rebatch_by_key,
)
from skytally.llm.components import connected_components, local_connected_components
from skytally.llm.vectors import (
    as_matrix,
    distinct_points,
    is_valid_embedding,
    normalized,
    deduplicate_embeddings,
    infer_dimension,
    join_distinct_points,
)
from skytally.operators.skew import lookup_join
from skytally.workspace import Materializer, materialize_to_parquet, working_tables

_POINT_KEY = ["label", "embedding"]
_BUCKET_WIDTH_IN_RADII = 4
_MIN_RADIUS = 0.01
_MIN_PROJECTIONS = 6
_FALSE_POSITIVES_PER_BUCKET = 32
_PROJECTION_CHUNK_SIZE = 2**21


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: number of tables, projections per table, bucket width and random seed."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to limit false positives and enough tables to meet the target miss rate."""
        radius = max(math.sqrt(2 - 2 * threshold), _MIN_RADIUS)
        width = _BUCKET_WIDTH_IN_RADII * radius
        target_buckets = max(num_vectors / _FALSE_POSITIVES_PER_BUCKET, 1)
        projections = max(
            math.ceil(
                -math.log(target_buckets, collision_probability(width / math.sqrt(2)))
            ),
            _MIN_PROJECTIONS,
        )
        tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(
                -(collision_probability(_BUCKET_WIDTH_IN_RADII) ** projections)
            )
        )
        return cls(tables, projections, width, seed)

    def buckets(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        unit_vectors = normalized(as_matrix(embeddings))
        rng = np.random.default_rng(self.seed)
        directions = (
            rng.normal(size=(unit_vectors.shape[1], self.tables * self.projections))
            / self.width
        )
        offsets = rng.random(self.tables * self.projections)
        hash_coefficients = rng.integers(2**62, size=self.projections)
        buckets = [
            np.floor(chunk @ directions + offsets)
            .astype(np.int64)
            .reshape(-1, self.projections)
            @ hash_coefficients
            for chunk in np.array_split(
                unit_vectors,
                math.ceil(len(unit_vectors) * len(offsets) / _PROJECTION_CHUNK_SIZE),
            )
        ]
        return to_list_array(
            np.concatenate(buckets).astype(np.int32),
            np.full(len(unit_vectors), self.tables),
        )


def collision_probability(ratio: float) -> float:
    """Return the probability that two vectors collide in one projection, where ``ratio`` is bucket width / distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        - math.sqrt(2 / math.pi) * -math.expm1(-(ratio**2) / 2) / ratio
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors with the same ``label`` whose cosine similarity (double precision) is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of matching vectors), ``component_id`` (smallest id in
    its connected component) and ``kept`` (whether that id is its own). Pairs below the threshold never match. A pair
    exactly at the threshold is missed with probability ``miss_rate``, closer pairs far less often, and identical
    vectors never. Buckets of any size are compared exhaustively, in blocks of about ``block_rows`` rows; tasks emit
    counts and spanning trees rather than all matching pairs.

    A vector has no matches if its label is null, or if it is null, zero, has non-finite values or differs from the
    table's inferred dimension. Rows with a null id are dropped. For duplicate ids, the valid row that sorts last
    is used. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate lie between 0 and 1.")
    with working_tables(embeddings.sparkSession, "embedding-dedup") as materialize:
        vectors = materialize(deduplicate_embeddings(embeddings, "label"))
        valid_vectors = vectors.filter(
            is_valid_embedding(infer_dimension(vectors)) & F.col("label").isNotNull()
        )
        max_label_count = (
            valid_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        lsh = HashTables.sized_for(max_label_count, threshold, miss_rate, seed)
        buckets = F.arrow_udf(lambda column: lsh.buckets(column), "array<int>")(
            "embedding"
        )
        points = materialize(
            distinct_points(valid_vectors, _POINT_KEY).withColumn("buckets", buckets)
        )

        cells = (
            _assign_cells(points, block_rows, materialize)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        matches = materialize(
            cells.mapInArrow(
                partial(_compare_within_cells, threshold=threshold),
                "node long, root long, links long",
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("node", "root"), materialize)

        clustered = join_distinct_points(vectors, points, _POINT_KEY).join(
            materialize(link_counts.join(components, "node", "left")), "node", "left"
        )
        component = F.coalesce("component", "node")
        result = clustered.select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
        return materialize_to_parquet(result, "vector-classes")


def _assign_cells(
    points: DataFrame, block_rows: int, materialize: Materializer
) -> DataFrame:
    """Assign each point to a ``cell`` in each of its buckets. Oversized buckets get one cell per pair of blocks.

    ``side`` distinguishes the two blocks in a cell, and is 0 when a block is compared with itself.
    """
    entries = points.select("*", F.posexplode("buckets").alias("table", "code")).select(
        "node",
        "copies",
        "embedding",
        F.xxhash64("label", "table", "code").alias("bucket"),
        F.slice("buckets", 1, F.col("table")).alias("earlier"),
    )
    large_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("other")
    block_pairs = lookup_join(entries, materialize(large_buckets), ["bucket"], "left")
    block_pairs = block_pairs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    cell = F.xxhash64(
        "bucket", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    side = F.signum(own_block - other_block).cast("byte")
    return block_pairs.select(
        cell.alias("cell"), side.alias("side"), "node", "copies", "embedding", "earlier"
    )


def _compare_within_cells(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the match count and smallest reachable node for each point that has a match within a cell.

    A pair is counted only in the first hash table in which it collides.
    """
    for batch in rebatch_by_key(batches, "cell"):
        cells, sides, nodes, copies = numbers(batch, "cell", "side", "node", "copies")
        unit_vectors = normalized(as_matrix(batch["embedding"]))
        earlier_buckets, earlier_counts = flatten(batch["earlier"])
        offsets = np.cumsum(earlier_counts) - earlier_counts
        starts, lengths = find_key_runs(cells)
        for start, length in zip(
            starts[lengths > 1].tolist(), lengths[lengths > 1].tolist()
        ):
            cell_vectors = unit_vectors[start : start + length]
            left, right = np.add(
                np.nonzero(cell_vectors @ cell_vectors.T >= threshold), start
            )
            is_cell_pair = (left < right) & (sides[left] == -sides[right])
            left = left[is_cell_pair]
            right = right[is_cell_pair]
            for table in range(earlier_counts[start] if len(left) else 0):
                is_new_pair = (
                    earlier_buckets[offsets[left] + table]
                    != earlier_buckets[offsets[right] + table]
                )
                left = left[is_new_pair]
                right = right[is_new_pair]
            if len(left):
                rows, roots = local_connected_components(left, right)
                link_counts = np.bincount(
                    np.r_[left, right], weights=copies[np.r_[right, left]]
                )[rows].astype(np.int64)
                yield pa.record_batch(
                    {"node": nodes[rows], "root": nodes[roots], "links": link_counts}
                )
