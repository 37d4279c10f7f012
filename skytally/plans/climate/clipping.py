"""Monthly country statistics with outliers removed by sigma clipping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.operators.quantiles import value_counts
from skytally.operators.skew import lookup_join, measure_bytes
from skytally.operators.statistics import STATISTICS, merge_stats
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.metrics import COUNTRY_MONTH_KEYS
from skytally.workspace import checkpoint, materialize_to_parquet

# The bounds are inclusive. This tolerance stops rounding error in the mean from clipping a sample on a bound.
_ROUNDING_TOLERANCE = 1e-13


def clipped_monthly_stats(
    samples_df: DataFrame, sigmas: float = 3, max_iterations: int = 5
) -> DataFrame:
    """Compute monthly statistics, iteratively removing samples over ``sigmas`` standard deviations from the mean.

    The samples are scanned once and reduced to value counts. A group always retains a contiguous range of
    values, so each iteration needs only that range and recomputes only the groups that have not converged.
    ``rounds`` counts the iterations that removed samples.
    """
    dated_df = samples_df.select(*year_and_month("local_day"), "country", "value")
    counts_df = materialize_to_parquet(
        value_counts(dated_df, COUNTRY_MONTH_KEYS), "value-counts"
    ).selectExpr(
        *COUNTRY_MONTH_KEYS,
        "copies AS samples",
        "value AS mean",
        "0D AS stdev",
        "value AS min",
        "value AS max"
    )
    stats_df = checkpoint(
        merge_stats(counts_df, COUNTRY_MONTH_KEYS).selectExpr(
            "*", "samples AS initial", "0 AS rounds"
        )
    )
    for iteration in range(1, max_iterations + 1):
        lower_bound, upper_bound = _clipping_bounds(sigmas)
        has_outliers = (F.col("min") < lower_bound) | (F.col("max") > upper_bound)
        bounds_df = stats_df.filter(has_outliers).select(
            *COUNTRY_MONTH_KEYS,
            "initial",
            F.greatest("min", lower_bound).alias("low"),
            F.least("max", upper_bound).alias("high")
        )
        size_bytes = measure_bytes(bounds_df)
        if size_bytes == 0:
            break
        inliers_df = lookup_join(
            counts_df, bounds_df, COUNTRY_MONTH_KEYS, table_bytes=size_bytes
        ).filter("mean BETWEEN low AND high")
        clipped_df = merge_stats(
            inliers_df, [*COUNTRY_MONTH_KEYS, "initial"]
        ).withColumn("rounds", F.lit(iteration))
        stats_df = checkpoint(stats_df.filter(~has_outliers).unionByName(clipped_df))
    return stats_df.selectExpr(
        *COUNTRY_MONTH_KEYS,
        "samples AS kept",
        "initial - samples AS removed",
        "rounds",
        *STATISTICS
    )


def _clipping_bounds(sigmas: float) -> tuple[Column, Column]:
    max_deviation = sigmas * F.col("stdev") + _ROUNDING_TOLERANCE * (
        F.abs("mean") + F.col("stdev")
    )
    return F.col("mean") - max_deviation, F.col("mean") + max_deviation


def sigma_clipped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics per country, with spikes and error codes removed by sigma clipping."""
    return clipped_monthly_stats(
        WeatherData.from_tables(spark, data_dir).samples("temperature")
    )
