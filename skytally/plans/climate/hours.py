"""Hourly city weather analyses in UTC. These do not require a matching entry in the city table."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_second,
    from_epoch_second,
    hour_start,
)
from skytally.functions.weather import dew_point
from skytally.operators.partitioning import spread
from skytally.operators.sequences import asof_join, trailing_stats
from skytally.plans.hourly import (
    CITY_HOUR_WEEK_KEY,
    repartition_by_city_week,
    hourly_means,
    with_hour,
)
from skytally.plans.inputs import WeatherData

# Means of equal values can differ by floating-point error. A relative standard deviation below this counts as zero.
_ROUNDING_TOLERANCE = 1e-12


def _with_epoch_second(readings: DataFrame) -> DataFrame:
    return readings.select(
        "city", epoch_second(F.col("utc_time")).alias("second"), "value"
    )


def trailing_period_stats(
    readings: DataFrame, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute rolling statistics per city over the trailing window ending at each reading timestamp."""
    stats = trailing_stats(_with_epoch_second(readings), ["city"], seconds)
    return stats.withColumn(
        "second", from_epoch_second(F.col("second"))
    ).withColumnRenamed("second", "utc_time")


def dew_points(
    temperatures: DataFrame, humidities: DataFrame, max_age: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute dew points by as-of joining temperatures to the city's latest humidity within ``max_age`` seconds."""
    mean_humidities = (
        _with_epoch_second(humidities)
        .groupBy("city", "second")
        .agg(F.avg("value").alias("humidity"))
    )
    return asof_join(
        _with_epoch_second(temperatures), mean_humidities, ["city"], max_age
    ).select(
        "city",
        from_epoch_second(F.col("second")).alias("utc_time"),
        F.col("value").alias("temperature"),
        from_epoch_second(F.col("match.second")).alias("humidity_time"),
        "match.humidity",
        dew_point(F.col("value"), F.col("match.humidity")).alias("dew_point"),
    )


def find_pressure_drops(
    pressures: DataFrame, hours: int = 3, min_drop: float = 4
) -> DataFrame:
    """Return hours whose minimum pressure is at least ``min_drop`` below the minimum exactly ``hours`` earlier."""
    hourly = (
        repartition_by_city_week(with_hour(pressures))
        .groupBy(*CITY_HOUR_WEEK_KEY)
        .agg(F.min("value").alias("pressure"))
    )
    min_pressures = spread(hourly.drop("week"), "city")
    lag_window = Window.partitionBy("city").orderBy("hour").rangeBetween(-hours, -hours)
    pressure_changes = min_pressures.withColumn(
        "earlier_pressure", F.min("pressure").over(lag_window)
    ).select(
        "city",
        hour_start(F.col("hour")).alias("hour_start"),
        "pressure",
        "earlier_pressure",
        F.expr("earlier_pressure - pressure AS fall"),
    )
    return pressure_changes.filter(F.col("fall") >= min_drop)


def correlate_measures(
    measures: Mapping[str, DataFrame], min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means per city and measure pair; null if either is constant."""
    correlations = [
        _correlation(measure_a, measure_b)
        for measure_a, measure_b in combinations(sorted(measures), 2)
    ]
    city_correlations = (
        hourly_means(measures)
        .groupBy("city")
        .agg(F.array(*correlations).alias("pairs"))
    )
    return city_correlations.select("city", F.inline("pairs")).filter(
        F.col("hours") >= min_hours
    )


def _correlation(measure_a: str, measure_b: str) -> Column:
    x = F.when(F.isnotnull(measure_b), F.col(measure_a))
    y = F.when(F.isnotnull(measure_a), F.col(measure_b))
    x_varies, y_varies = (
        F.stddev_pop(column) > _ROUNDING_TOLERANCE * F.max(F.abs(column))
        for column in (x, y)
    )
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.struct(
        F.lit(measure_a).alias("measure_a"),
        F.lit(measure_b).alias("measure_b"),
        F.count(x).alias("hours"),
        F.when(x_varies & y_varies, coefficient).alias("correlation"),
    )


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature statistics per city at each reading timestamp."""
    return trailing_period_stats(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )


def dew_point_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point for each plausible temperature, using the city's most recent plausible humidity."""
    data = WeatherData.from_tables(spark, data_dir)
    return dew_points(
        data.plausible_readings("temperature"),
        data.plausible_readings("humidity").filter("value > 0"),
    )


def pressure_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storm warnings: hours in which pressure was at least 4 hPa lower than three hours earlier."""
    return find_pressure_drops(
        WeatherData.from_tables(spark, data_dir).plausible_readings("pressure")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of temperature, humidity and pressure for each city."""
    return correlate_measures(
        WeatherData.from_tables(spark, data_dir).measure_readings()
    )
