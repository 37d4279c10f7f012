"""Time-series operators that avoid sending a key's entire history to one task.

They partition time into blocks, process each block, and then merge results across block boundaries. The
time column is ``second`` (see :func:`skytally.functions.clock.epoch_second`). Once rows are reduced to one
per key and second, a block's row count is bounded by its duration, even for a hot key.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.operators.columns import union_by_name
from skytally.operators.partitioning import spread
from skytally.operators.skew import split_skewed_groups
from skytally.session import get_shuffle_partitions
from skytally.workspace import materialize_to_parquet

BLOCK_SECONDS = 14 * SECONDS_PER_DAY

_PERIODS_PER_BLOCK = 14


def _block(block_seconds: int) -> Column:
    return F.floor(F.col("second") / block_seconds)


def _block_window(keys: Sequence[str]) -> WindowSpec:
    # Put the block first because sorting is fastest on a numeric leading column.
    return Window.partitionBy("_block", *keys)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def consecutive_intervals(
    df: DataFrame, keys: Sequence[str], block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Return each pair of consecutive distinct timestamps per key, as ``start`` and ``end``."""
    distinct_df = df.select(*keys, "second").distinct()
    # Within-block and cross-block intervals both reuse this shuffle.
    timestamps_df = distinct_df.withColumn("_block", _block(block_seconds)).repartition(
        "_block", *keys
    )
    block_window = _block_window(keys).orderBy("second")
    within_block_df = timestamps_df.select(
        *keys,
        F.lag("second").over(block_window).alias("start"),
        F.col("second").alias("end"),
    )
    bounds_df = timestamps_df.groupBy(*keys, "_block").agg(
        F.min("second").alias("end"), F.max("second").alias("_last")
    )
    cross_block_df = bounds_df.select(
        *keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")), "end"
    )
    return within_block_df.union(cross_block_df).filter("start IS NOT NULL")


def equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    min_length: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Find the maximal runs of at least ``min_length`` consecutive rows with the same ``value``.

    ``df`` must have one row per key and second. Returns the keys, ``start``, ``end``, ``length`` and ``value``.
    """
    block_window = _block_window(keys).orderBy("second")
    neighbours_df = df.withColumn("_block", _block(block_seconds)).withColumns(
        {
            "_before": F.lag("value").over(block_window),
            "_after": F.lead("value").over(block_window),
        }
    )
    is_boundary = F.isnull("_before") | F.isnull("_after")
    segments_df = (
        neighbours_df.withColumn(
            "_piece",
            F.count_if(F.col("_before") != F.col("value")).over(
                _cumulative_frame(block_window)
            ),
        )
        .filter(
            is_boundary | F.expr("value IN (_before, _after)") | F.lit(min_length < 2)
        )
        .groupBy(*keys, "_block", "_piece", "value")
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.count("*").alias("length"),
            F.bool_or(is_boundary).alias("_at_edge"),
        )
        .filter(F.col("_at_edge") | (F.col("length") >= min_length))
    )
    # Only a block's first and last segments can merge across blocks. Each other segment gets its own group.
    segments_df = segments_df.withColumn(
        "_alone", F.when(~F.col("_at_edge"), F.col("start"))
    )
    segment_window = Window.partitionBy(*keys, "_alone").orderBy("start")
    is_run_start = (F.lag("value").over(segment_window) != F.col("value")) | (
        F.lag("_block").over(segment_window) == F.col("_block")
    )
    return (
        segments_df.withColumn(
            "_run", F.count_if(is_run_start).over(_cumulative_frame(segment_window))
        )
        .groupBy(*keys, "_alone", "_run", "value")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("length").alias("length"),
        )
        .filter(F.col("length") >= min_length)
        .select(*keys, "start", "end", "length", "value")
    )


def consecutive_day_runs(
    daily_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Find the maximal runs of consecutive dates, with ``first_day``, ``last_day``, ``days`` and the aggregates.

    ``daily_df`` must have one row per key and ``day``, which bounds the rows per key, so no blocks are needed.
    """
    # Gaps and islands: the date minus the row number is constant within a run.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("day")
    )
    run_aggs = [
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("days"),
    ]
    return (
        daily_df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*run_aggs, *aggregates)
        .drop("_run")
    )


def trailing_stats(
    df: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Compute ``samples``, ``mean``, ``min`` and ``max`` over a trailing window at each distinct second.

    The window includes its end but not its start. A sliding frame would re-aggregate the whole window
    for every row. With blocks as long as the window, each window is instead a suffix of the previous
    block plus a prefix of the current one: two running aggregates, in opposite directions.

    Rows are shuffled once, in chunks of several blocks. Only a chunk's last block is replicated to the next chunk.
    """
    first_chunk, last_chunk = (
        F.floor((_block(window_seconds) + offset) / _PERIODS_PER_BLOCK)
        for offset in (0, 1)
    )
    chunk_keys = [*keys, "_stretch"]
    chunked_df = df.select(
        *keys,
        "second",
        "value",
        F.explode(F.sequence(first_chunk, last_chunk)).alias("_stretch"),
    )
    per_second_df = (
        spread(chunked_df, *chunk_keys, copies=2)
        .groupBy(*chunk_keys, "second")
        .agg(
            F.count("value").alias("samples"),
            F.sum("value").alias("total"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    replicated_df = per_second_df.withColumn(
        "_carried", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "_block": _block(window_seconds) + F.col("_carried"),
            "_phase": F.pmod("second", F.lit(window_seconds)),
        }
    )
    replicated_df = replicated_df.filter(
        F.floor(F.col("_block") / _PERIODS_PER_BLOCK) == F.col("_stretch")
    )
    prefix_window = _cumulative_frame(_block_window(chunk_keys).orderBy("_phase"))
    suffix_window = _cumulative_frame(
        _block_window(chunk_keys).orderBy(F.desc("_phase"), "_carried")
    )

    def aggregate_prefix_and_suffix(
        agg_fn: Callable[[Column], Column], name: str
    ) -> list[Column]:
        current, previous = (
            F.when(F.col("_carried") == flag, F.col(name)) for flag in (0, 1)
        )
        return [
            agg_fn(current).over(prefix_window),
            agg_fn(previous).over(suffix_window),
        ]

    sample_count, total = (
        add(*map(F.zeroifnull, aggregate_prefix_and_suffix(F.sum, name)))
        for name in ("samples", "total")
    )
    combined_df = replicated_df.select(
        *keys,
        (F.col("_block") * window_seconds + F.col("_phase")).alias("second"),
        sample_count.alias("samples"),
        total.alias("total"),
        F.least(*aggregate_prefix_and_suffix(F.min, "min")).alias("min"),
        F.greatest(*aggregate_prefix_and_suffix(F.max, "max")).alias("max"),
        "_carried",
    )
    mean = F.try_divide("total", "samples").alias("mean")
    return combined_df.filter("_carried = 0").select(
        *keys, "second", "samples", mean, "min", "max"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row with the same key, at most ``tolerance`` seconds earlier.

    ``right`` must have one row per key and second. ``match`` is a struct of its non-key columns, or null.
    Left rows may have any number of duplicates: in a skewed block, only the distinct seconds are matched,
    and the matches are then joined back to the rows with a salted equi-join.
    """
    block_length = max(block_seconds, tolerance)
    candidate_blocks = F.sequence(
        _block(block_length), F.floor((F.col("second") + tolerance) / block_length)
    )
    candidates_df = right.select(
        *keys,
        "second",
        F.struct(*[name for name in right.columns if name not in keys]).alias("_offer"),
        F.explode(candidate_blocks).alias("_block"),
    )
    right_first_window = _cumulative_frame(
        _block_window(keys).orderBy("second", F.isnull("_offer"))
    )

    def add_match(df: DataFrame) -> DataFrame:
        filled_df = union_by_name([df, candidates_df]).withColumn(
            "match", F.last("_offer", ignorenulls=True).over(right_first_window)
        )
        valid_match = F.when(
            F.col("second") - F.col("match.second") <= tolerance, F.col("match")
        )
        return filled_df.filter("_offer IS NULL").select(
            *df.columns, valid_match.alias("match")
        )

    unskewed_df, skewed_df, skewed_row_count = split_skewed_groups(
        left.withColumn("_block", _block(block_length)), [*keys, "_block"]
    )
    result = add_match(unskewed_df)
    if skewed_row_count:
        salt = F.pmod(
            F.monotonically_increasing_id(),
            F.lit(get_shuffle_partitions(left.sparkSession)),
        )
        # Materialize the salted rows so that both sides of the join see the same salts.
        join_keys = ["second", "_block", *keys]
        salted_df = materialize_to_parquet(
            skewed_df.withColumn("_salt", salt), "crowded"
        )
        matches_df = add_match(
            salted_df.groupBy(*join_keys).agg(F.collect_set("_salt").alias("_salt"))
        )
        joined_df = salted_df.join(
            matches_df.withColumn("_salt", F.explode("_salt")), [*join_keys, "_salt"]
        )
        result = result.unionByName(joined_df.drop("_salt"))
    return result.select(*left.columns, "match")
