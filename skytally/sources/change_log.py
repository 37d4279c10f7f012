"""A log-structured Parquet table for streaming, where batch cost scales with the rows accessed, not table size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY, epoch_hour, epoch_second
from skytally.operators.skew import estimated_broadcast_bytes
from skytally.session import get_broadcast_threshold
from skytally.sources.filesystem import list_subfolders
from skytally.sources.tables import BatchTable, create_empty_df

_POSITIONS_PER_SECTION = 2**16
_SECTIONS_PER_GROUP = 64
_HASHED_SECTIONS = 256
_MAX_RANGES = 48
_BATCHES_PER_MERGE = 8

# Keys are rebroadcast for every batch, which is only worthwhile when they are well below the broadcast threshold.
_SMALL_BATCH_FRACTION = 0.1

# Scans skip Parquet pages using their statistics, so small pages minimize the unrelated rows read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class ClusteringSpec(NamedTuple):
    """Row sort order: a low-cardinality ``section``, then a position in it (``place``) derived from ``key``."""

    section: Column
    place: Column
    key: str


def cluster_by_hash(
    primary_col: str, secondary_col: str | None = None
) -> ClusteringSpec:
    """Cluster rows by the hash of ``primary_col``, then by the hash of ``secondary_col`` if given."""
    key = secondary_col or primary_col
    section = F.pmod(F.hash(primary_col), F.lit(_HASHED_SECTIONS))
    return ClusteringSpec(
        section, F.pmod(F.xxhash64(key), F.lit(_POSITIONS_PER_SECTION)), key
    )


def cluster_by_time(time_col: str, key: str) -> ClusteringSpec:
    """Cluster rows by day and hour, then by the hash of ``key`` within each hour."""
    positions_per_hour = _POSITIONS_PER_SECTION // 24
    position = F.pmod(
        epoch_hour(F.col(time_col)), F.lit(24)
    ) * positions_per_hour + F.pmod(F.xxhash64(key), F.lit(positions_per_hour))
    return ClusteringSpec(
        F.floor(epoch_second(F.col(time_col)) / SECONDS_PER_DAY), position, key
    )


class ChangeLog:
    """A table to which consecutive batches are appended atomically and idempotently.

    With ``replace_by``, a batch's rows replace all earlier rows with the same keys. Rows are partitioned and sorted
    by their clustering, encoded as an integer that Parquet statistics can prune on. Every 8th batch compacts the
    last 8 batches, every 64th the last 64, and so on. Both write amplification and the number of folders a reader
    opens therefore grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        clustering: ClusteringSpec,
        replace_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._columns = create_empty_df(spark, schema).columns
        self._schema = f"{schema}, _slot bigint, _batch bigint"
        self._table = BatchTable(spark, path, self._schema)
        self._clustering = clustering
        self._replace_by = replace_by

    def write(self, batch: int, df: DataFrame, in_ranges: bool = False) -> None:
        """Write one batch. Set ``in_ranges`` to avoid a shuffle when ``df`` is already range-partitioned by section."""
        slot = (
            self._clustering.section.cast("long") * _POSITIONS_PER_SECTION
            + self._clustering.place
        )
        df = df.select(
            *self._columns,
            slot.alias("_slot"),
            F.lit(batch).cast("long").alias("_batch"),
        )
        if batches_to_compact := [
            batch_id
            for batch_id in self.live_batches(batch)
            if batch_id >= _earliest_included_batch(batch)
        ]:
            df = self._current(df.unionByName(self._scan(batches_to_compact)))
        with_partition_df = df.withColumn(
            "_shelf",
            F.floor(F.col("_slot") / (_POSITIONS_PER_SECTION * _SECTIONS_PER_GROUP)),
        )
        partitioned_df = (
            with_partition_df
            if in_ranges and not batches_to_compact
            else with_partition_df.repartitionByRange("_slot")
        )
        sorted_df = partitioned_df.sortWithinPartitions("_shelf", "_slot")
        self._table.write(
            batch, sorted_df, ["_shelf"], compression="zstd", **_SMALL_PAGE_OPTIONS
        )

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._scan(self.live_batches())).select(self._columns)

    def matching(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        before: int | None = None,
        or_nearby: bool = False,
    ) -> DataFrame:
        """Return the rows that match ``lookup_df`` on ``keys``, using only batches earlier than ``before`` if given.

        The keys must determine the section. Only the partitions and pages around the lookup keys are read.
        With ``or_nearby``, other rows from those pages may be included, which avoids a shuffle join for large batches.
        """
        batches = self.live_batches(before)
        lookup_df = lookup_df.select(*keys)
        section, position, position_key = self._clustering
        position_bounds = (
            (F.min(position), F.max(position))
            if position_key in keys
            else (F.lit(0), F.lit(_POSITIONS_PER_SECTION - 1))
        )
        section_stats = (
            lookup_df.groupBy(section)
            .agg(*position_bounds, estimated_broadcast_bytes(lookup_df))
            .collect()
            if batches
            else []
        )
        slot_ranges = [
            (
                row[0] * _POSITIONS_PER_SECTION + row[1],
                row[0] * _POSITIONS_PER_SECTION + row[2],
            )
            for row in section_stats
        ]
        partitions = {
            f"_shelf={row[0] // _SECTIONS_PER_GROUP}" for row in section_stats
        }
        candidates_df = self._scan(batches, partitions).filter(
            _build_range_predicate(sorted(slot_ranges))
        )
        should_broadcast = sum(
            row[3] for row in section_stats
        ) <= _SMALL_BATCH_FRACTION * get_broadcast_threshold(self._spark)
        if or_nearby and not should_broadcast:
            return self._current(candidates_df).select(self._columns)
        join_keys_df = (
            F.broadcast(lookup_df)
            if should_broadcast
            else lookup_df.distinct().hint("merge")
        )
        return self._current(
            candidates_df.join(join_keys_df, list(keys), "left_semi")
        ).select(self._columns)

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the batches not yet compacted into a later one. The folders of all others may be expired."""
        live_ids = []
        for batch_id in reversed(self._table.batches(before)):
            if not live_ids or batch_id < _earliest_included_batch(live_ids[-1]):
                live_ids.append(batch_id)
        return live_ids

    def _scan(
        self, batches: Sequence[int], partitions: set[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{folder}/{partition}"
            for folder in map(self._table.folder, batches)
            for partition in list_subfolders(self._spark, folder)
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        if not self._replace_by:
            return df
        recency_rank = F.rank().over(
            Window.partitionBy(*self._replace_by).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _earliest_included_batch(batch: int) -> int:
    """Return the earliest batch whose rows ``batch`` contains after compaction."""
    batch_count = 1
    while (batch + 1) % (batch_count * _BATCHES_PER_MERGE) == 0:
        batch_count *= _BATCHES_PER_MERGE
    return batch + 1 - batch_count


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a short SQL predicate on ``_slot`` that covers the sorted ranges and excludes the widest gaps."""
    if not ranges:
        return "false"
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], *[bound for gap in widest_gaps for bound in gap], ranges[-1][1]]
    )
    return " OR ".join(
        f"(_slot >= {low}L AND _slot <= {high}L)"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
