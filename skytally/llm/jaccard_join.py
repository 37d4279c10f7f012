"""Exact Jaccard self-join on word shingles using prefix filtering (based on Xiao, Wang, Lin and Yu, 2008).

When every set is sorted by ascending shingle frequency, two similar sets must share a shingle in their short
prefixes. Sets are joined on these prefix shingles, candidates are pruned with length, positional and suffix
filters, and each remaining pair is verified once. Identical sets are deduplicated before the join.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import numbers
from skytally.llm.components import connected_components
from skytally.llm.rows import DOCUMENT_KEY, document_key, unwrap_row, wrap_row
from skytally.llm.shingles import build_shingle_sets
from skytally.operators.skew import salted_join, skew_join
from skytally.workspace import Materializer, materialize_to_parquet, working_tables

_SUFFIX_WORDS = [f"suffix{word}" for word in range(4)]
_ENTRY_COLUMNS = ["position", "size", "doc_id", "set_hash", *_SUFFIX_WORDS]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_ENTRIES = 512
_SETS_PER_BATCH = 256


class Similarities(NamedTuple):
    """Result of a similarity self-join.

    ``pairs`` holds the similar pairs of representatives (``left_id``, ``right_id``, ``jaccard``).
    ``members`` maps each duplicate's ``doc_id`` to its ``representative``, the smallest id with an identical set.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> Similarities:
    """Return all pairs of distinct shingle sets with Jaccard similarity >= ``threshold``, smaller id first.

    A cluster of near-duplicates produces a quadratic number of pairs; :func:`similarity_classes` avoids
    enumerating them. See that function for how nulls and other edge cases are handled.
    """
    with working_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(docs, threshold, words, materialize)
        pairs = join.verify(
            materialize(
                join.candidates_across(
                    join.postings.withColumn("group", F.col("entry.doc_id"))
                )
            )
        )
        return Similarities(
            materialize_to_parquet(pairs, "similar-pairs"),
            materialize_to_parquet(join.members(), "equal-sets"),
        )


def similarity_classes(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their sets of ``words``-word shingles have Jaccard similarity >= ``threshold``,
    compared using integer arithmetic. A text with fewer words forms a single shingle. Texts are never truncated.

    Null and blank texts have no shingles and no edges. Rows with a null id also have no edges and get a null
    component. Rows with the same id are all returned and share their edges. Other columns are ignored, and
    empty input gives empty output.
    """
    return _compute_similarity_classes(docs, threshold, words).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep the rows that have the smallest id in their :func:`similarity_classes` component, or a null id.

    Rows with the same id and text are deduplicated. The remaining rows are returned unchanged.
    """
    representatives = _compute_similarity_classes(docs, threshold, words).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    keys = representatives.withColumn("doc", document_key()["doc"]).hint("merge")
    return unwrap_row(
        wrap_row(docs, **document_key())
        .join(keys, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
    )


def _compute_similarity_classes(
    docs: DataFrame, threshold: float, words: int
) -> DataFrame:
    """Compute exact connected components without comparing all pairs within a cluster.

    Each set is first compared with a single anchor per prefix shingle, which connects a cluster of any size
    in linear time. The full join then only covers pairs that are not yet connected.
    """
    with working_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(docs, threshold, words, materialize)
        anchor_candidates = materialize(
            join.candidates(join.postings.withColumnRenamed("anchor", "other"))
        )
        clusters = connected_components(
            join.verify(anchor_candidates).drop("jaccard"), materialize
        )
        grouped = join.postings.drop("anchor").join(
            clusters, F.col("entry.doc_id") == F.col("node"), "left"
        )
        grouped = materialize(
            grouped.select(
                "token", "entry", F.coalesce("component", "entry.doc_id").alias("group")
            )
        )
        cross_edges = join.verify(
            materialize(
                join.candidates_across(grouped).join(
                    anchor_candidates, ["left", "right"], "left_anti"
                )
            )
        )
        components = connected_components(
            clusters.union(cross_edges.drop("jaccard")).union(join.members()),
            materialize,
        )
        with_components = join.documents.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        output_cols = F.col("size").alias("n_shingles"), F.coalesce(
            "component", "doc_id"
        ).alias("component_id")
        return materialize_to_parquet(
            with_components.select("doc_id", "digest", *output_cols),
            "similarity-classes",
        )


class _PrefixJoin:
    """Materialized intermediate tables and processing stages of a prefix-filter join.

    A posting pairs a prefix ``token`` with an ``entry`` describing a set and the token's position in it. The token's
    ``anchor`` is the entry with the fewest rarer shingles, which in a cluster of edited copies is the least edited one.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, words: int, materialize: Materializer
    ):
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "The threshold lies above 0 and at most at 1, and a shingle has at least one word."
            )
        self._keep = materialize
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

        # The prefix excludes the last ceil(threshold * size) - 1 shingles. Unshared shingles sort first.
        min_overlap = F.expr(
            f"(size * {self._part} + {self._whole - 1}) div {self._whole}"
        )
        prefix_length = F.size("tokens") - min_overlap + 1
        joinable_tokens = F.when(
            (prefix_length > 0) & F.col("doc_id").isNotNull(), F.col("tokens")
        )
        documents = build_shingle_sets(docs, words, materialize).withColumn(
            "tokens", joinable_tokens
        )
        self.documents = materialize(documents.withColumn("rarest", F.get("tokens", 0)))

        identical_sets = self.documents.filter(F.col("rarest").isNotNull()).groupBy(
            "set_hash", "rarest", "size"
        )
        representative_aggs = F.min("doc_id").alias("doc_id"), F.first("tokens").alias(
            "tokens"
        )
        self._sets = materialize(
            identical_sets.agg(*representative_aggs, F.count("*").alias("count"))
        )
        postings = self._sets.select(
            "doc_id", "set_hash", "size", "tokens", prefix_length.alias("prefix")
        ).mapInArrow(
            _build_prefix_postings,
            ", ".join(f"{name} long" for name in ["token", *_ENTRY_COLUMNS]),
        )
        self.postings = materialize(
            self._with_anchors(
                materialize(
                    postings.select("token", F.struct(*_ENTRY_COLUMNS).alias("entry"))
                )
            )
        )

    def members(self) -> DataFrame:
        """Return the ``doc_id`` and ``representative`` of each document whose set was deduplicated."""
        duplicate_sets = self._sets.filter(F.col("count") > 1).withColumnRenamed(
            "doc_id", "representative"
        )
        duplicate_docs = salted_join(
            self.documents,
            duplicate_sets,
            ["set_hash", "rarest", "size"],
            "count",
            F.col("doc_id"),
        )
        return duplicate_docs.select("doc_id", "representative").filter(
            F.col("doc_id") != F.col("representative")
        )

    def candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the distinct ``left`` and ``right`` set keys of the ``entry``/``other`` pairs that pass all filters.

        The filters assume the token is the first one the two sets share. They may reject a similar pair
        at a later token, but never at the first.
        """
        a, b = F.col("entry"), F.col("other")
        suffix_sizes = [entry["size"] - entry["position"] for entry in (a, b)]
        mismatches = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in _SUFFIX_WORDS
        )
        length_filter = (
            F.least(a["size"], b["size"]) * self._whole
            >= F.greatest(a["size"], b["size"]) * self._part
        )
        positional_filter = self._suffices(
            F.least(*suffix_sizes), a["size"] + b["size"]
        )
        suffix_filter = self._suffices(
            F.shiftright(suffix_sizes[0] + suffix_sizes[1] - mismatches, 1),
            a["size"] + b["size"],
        )
        keys = [
            F.struct(
                entry["doc_id"].alias("doc_id"), entry["set_hash"].alias("set_hash")
            )
            for entry in (a, b)
        ]
        filtered = entry_pairs.filter(
            (a["doc_id"] != b["doc_id"])
            & length_filter
            & positional_filter
            & suffix_filter
        )
        return filtered.select(
            F.least(*keys).alias("left"), F.greatest(*keys).alias("right")
        ).distinct()

    def candidates_across(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs from postings with the same token but a different ``group``.

        A token's largest group is never joined with itself. Frequent tokens are joined in a grid of bounded-size blocks.
        """
        group_counts = postings.groupBy("token", "group").count()
        token_stats = group_counts.groupBy("token").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.sum("count").alias("everyone"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        multi_group_tokens = self._keep(token_stats.filter(F.col("outsiders") > 0))
        entries = postings.select("token", "entry", "group")
        entries = self._keep(
            salted_join(
                entries,
                multi_group_tokens,
                ["token"],
                "everyone",
                F.col("entry.doc_id"),
            )
        )
        minority_entries = _replicate_to_grid(
            entries.filter(F.col("group") != F.col("largest")), "outsiders", "everyone"
        )
        all_entries = _replicate_to_grid(entries, "everyone", "outsiders")
        other_entries = all_entries.withColumnsRenamed(
            {"entry": "other", "group": "other_group"}
        )
        entry_pairs = minority_entries.join(
            other_entries, ["token", "largest", "outsiders", "everyone"]
        )
        return self.candidates(
            entry_pairs.filter("other_group = largest OR other_group > group")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for the materialized candidates that meet the threshold.

        An anchor appears in one pair per cluster member, so its pairs are salted by the other set to avoid skew.
        """
        key = F.struct("doc_id", "set_hash")
        payload = F.struct("size", "tokens")
        joined = candidates
        for side, other_side in (("left", "right"), ("right", "left")):
            sets = self._sets.select(key.alias(side), payload.alias(f"{side}_set"))
            joined = skew_join(
                joined, sets, [side], spread_by=F.col(other_side), census=candidates
            )
        overlaps = joined.select(
            F.col("left.doc_id").alias("left_id"),
            F.col("right.doc_id").alias("right_id"),
            (F.col("left_set.size") + F.col("right_set.size")).alias("sizes"),
            F.size(F.array_intersect("left_set.tokens", "right_set.tokens"))
            .cast("long")
            .alias("overlap"),
        )
        similar = overlaps.filter(self._suffices(F.col("overlap"), F.col("sizes")))
        return similar.select(
            "left_id",
            "right_id",
            F.expr("overlap / (sizes - overlap)").alias("jaccard"),
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return overlap * (self._part + self._whole) >= total_size * self._part

    def _with_anchors(self, postings: DataFrame) -> DataFrame:
        """Add each token's anchor, dropping postings with a unique token or a suffix too short to match its smallest set."""
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("count"),
            F.min("entry").alias("anchor"),
            F.min("entry.size").alias("smallest"),
        )
        joined = salted_join(
            postings,
            self._keep(token_stats.filter("count > 1")),
            ["token"],
            "count",
            F.col("entry.doc_id"),
        )
        can_match = self._suffices(
            F.col("entry.size") - F.col("entry.position"),
            F.col("entry.size") + F.col("smallest"),
        )
        return joined.filter(can_match).select("token", "entry", "anchor")


def _replicate_to_grid(
    entries: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Replace two count columns with block ids: hash each entry to one block on one axis and replicate it on the other."""
    hash_blocks, replica_blocks = (
        F.ceil(F.col(axis) / _BLOCK_ENTRIES) for axis in (hash_axis, replica_axis)
    )
    bucketed = entries.withColumn(
        hash_axis, F.pmod(F.xxhash64("entry.doc_id"), hash_blocks)
    )
    return bucketed.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), replica_blocks - 1))
    )


def _build_prefix_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SETS_PER_BATCH):
            sets = batch.slice(start, _SETS_PER_BATCH)
            postings = []
            numeric_cols = numbers(sets, "prefix", "size", "doc_id", "set_hash")
            for shared_tokens, prefix_length, size, *key in zip(
                sets["tokens"], *numeric_cols
            ):
                tokens = shared_tokens.values.to_numpy()
                positions = size - len(tokens) + np.arange(prefix_length)
                parities = _suffix_parity_bitmaps(tokens)[:, :prefix_length]
                postings.append(
                    np.stack(
                        np.broadcast_arrays(
                            tokens[:prefix_length], positions, size, *key, *parities
                        )
                    )
                )
            yield pa.record_batch(
                list(np.concatenate(postings, axis=1)), ["token", *_ENTRY_COLUMNS]
            )


def _suffix_parity_bitmaps(tokens: np.ndarray) -> np.ndarray:
    """For the suffix starting at each token, return a bitmap of the token count parity in each of 256 hash buckets.

    Two suffixes differ by at least one token in every bucket whose parity differs. This bounds their overlap
    using only 32 bytes, so the suffix filter can run inside the join, before any full set is fetched.
    """
    buckets = tokens.view(np.uint64) * _HASH_MULTIPLIER >> 56
    bits = np.zeros((len(_SUFFIX_WORDS), len(tokens)), np.uint64)
    bits[buckets >> 6, np.arange(len(tokens))] = 1 << (buckets & 63)
    return np.bitwise_xor.accumulate(bits[:, ::-1], axis=1)[:, ::-1].view(np.int64)
