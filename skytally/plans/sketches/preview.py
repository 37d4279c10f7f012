"""Approximate monthly means from a fixed-size random sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.operators.quantiles import value_counts
from skytally.operators.sampling import sample_without_replacement
from skytally.plans.inputs import WeatherData
from skytally.workspace import materialize_to_parquet

_COUNTRY_MONTH_KEYS = ["country", "year", "month"]


def estimate_monthly_means(
    samples: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate the ``mean`` per country and local month from a random sample of up to ``size`` rows each.

    ``samples`` is the group's total row count and ``drawn`` is the number of rows sampled.
    """
    monthly_values = samples.select("country", *year_and_month("local_day"), "value")
    counts = materialize_to_parquet(
        value_counts(monthly_values, _COUNTRY_MONTH_KEYS), "value-counts"
    )
    totals = counts.groupBy(*_COUNTRY_MONTH_KEYS).agg(F.sum("copies").alias("samples"))
    sampled_groups = sample_without_replacement(
        counts, _COUNTRY_MONTH_KEYS, size, seed
    ).groupBy(*_COUNTRY_MONTH_KEYS)
    return totals.join(
        sampled_groups.agg(F.count("*").alias("drawn"), F.avg("value").alias("mean")),
        _COUNTRY_MONTH_KEYS,
    )


def sampled_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's monthly mean of plausible temperatures from at most 500 random samples."""
    return estimate_monthly_means(
        WeatherData.from_tables(spark, data_dir).plausible_samples("temperature")
    )
