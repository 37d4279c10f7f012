"""Deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.ranking import top_k_per_group


def hashed_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random uniform value in (0, 1] that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(2**53)


def sample_without_replacement(
    counts_df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` items per group from distinct rows whose frequency is given by ``copies``.

    Every copy is equally likely, and the sample depends only on the data and the seed, not on row order.

    Each copy gets an exponentially distributed arrival time, and the earliest arrivals are selected. With
    c copies of a row remaining, the next inter-arrival time is an exponential variate divided by c. So only
    a row's earliest arrivals need to be generated, and only for the rows whose first copy arrives earliest.
    """
    item_cols = [name for name in counts_df.columns if name != "copies"]

    def interarrival_time(nth: Column) -> Column:
        return -F.log(hashed_uniform(F.lit(seed), *item_cols, nth.cast("long"))) / (
            F.col("copies") - nth + 1
        )

    candidates_df = top_k_per_group(
        counts_df,
        keys,
        [interarrival_time(F.lit(1)), *map(F.col, item_cols)],
        sample_size,
    )
    max_draws = F.least("copies", sample_size + 1 - F.col("position"))
    arrival_time = F.sum(interarrival_time(F.col("_nth"))).over(
        Window.partitionBy(*item_cols).orderBy("_nth")
    )
    arrivals_df = candidates_df.withColumn(
        "_nth", F.explode(F.sequence(F.lit(1), max_draws))
    ).select(*item_cols, arrival_time.alias("_arrival"))
    return top_k_per_group(
        arrivals_df, keys, [F.col("_arrival"), *map(F.col, item_cols)], sample_size
    ).select(*item_cols)
