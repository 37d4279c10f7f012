"""Country temperatures adjusted for the bias from warm or cold cities joining and leaving the network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_month, split_epoch_month
from skytally.operators.skew import lookup_join, measure_bytes
from skytally.operators.statistics import group_mean
from skytally.plans.inputs import WeatherData
from skytally.workspace import checkpoint

_LEVEL_KEY = ["country", "period"]


def adjust_for_network(samples: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit each city's monthly mean as a country-month level plus a per-city offset.

    Uses alternating least squares with offsets initialized to 0. Each iteration fits the levels given the
    offsets, then the offsets given the levels. ``raw_mean`` is the initial level and ``adjusted_mean`` the final one.

    Each city's monthly means are collected into one row, so its offset is computed locally: an iteration
    looks up the levels and shuffles only partial aggregates per country and month, never the city rows.
    """
    monthly_means = group_mean(
        samples, ["country", "city", epoch_month(F.col("local_time")).alias("period")]
    )
    city_series = checkpoint(
        monthly_means.groupBy("country", "city")
        .agg(F.collect_list(F.struct("period", "mean")).alias("cells"))
        .drop("city")
    )
    raw_means = checkpoint(
        city_series.select("country", F.inline("cells"))
        .groupBy(*_LEVEL_KEY)
        .agg(F.count("*").alias("cities"), F.avg("mean").alias("raw_mean"))
    )
    levels_bytes = measure_bytes(raw_means)
    levels = raw_means.selectExpr(*_LEVEL_KEY, "raw_mean AS adjusted_mean")
    for _ in range(iterations - 1):
        levels = _refit_levels(city_series, levels, levels_bytes)
    fitted = raw_means.join(levels, _LEVEL_KEY)
    return fitted.select(
        "country",
        *split_epoch_month(F.col("period")),
        "cities",
        "raw_mean",
        "adjusted_mean"
    )


def _refit_levels(
    city_series: DataFrame, levels: DataFrame, levels_bytes: int
) -> DataFrame:
    level_by_period = F.map_from_entries(
        F.collect_list(F.struct("period", "adjusted_mean"))
    )
    country_levels = levels.groupBy("country").agg(level_by_period.alias("levels"))
    offsets = lookup_join(
        city_series, country_levels, ["country"], table_bytes=levels_bytes
    ).selectExpr(
        "country",
        "cells",
        "aggregate(cells, 0D, (sum, cell) -> sum + (cell.mean - levels[cell.period])) / size(cells) AS offset",
    )
    residuals = offsets.select("country", "offset", F.inline("cells"))
    return checkpoint(
        residuals.groupBy(*_LEVEL_KEY).agg(
            F.expr("avg(mean - offset) AS adjusted_mean")
        )
    )


def network_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly mean of plausible temperatures, adjusted for changes in reporting cities."""
    return adjust_for_network(
        WeatherData.from_tables(spark, data_dir).plausible_samples("temperature")
    )
