"""Detect sensor faults: outliers and stuck values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_second, from_epoch_second, epoch_month
from skytally.operators.quantiles import with_median_and_mad
from skytally.operators.sequences import equal_value_runs
from skytally.plans.inputs import WeatherData

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def find_outliers(
    readings: DataFrame, max_score: float = 3.5, min_readings: int = 20
) -> DataFrame:
    """Return the outliers within each city and UTC month, with their modified z-score as ``score``.

    Median and MAD are used because the outliers themselves would distort the mean and standard deviation.
    Months with fewer than ``min_readings`` readings or a MAD of 0 cannot be scored and are skipped.
    """
    keys = ["period", "city"]
    with_stats = with_median_and_mad(
        readings.withColumn("period", epoch_month(F.col("utc_time"))), keys
    )
    score = F.try_divide(
        _MAD_PER_SIGMA * (F.col("value") - F.col("median")), F.col("mad")
    )
    return (
        with_stats.withColumn("score", score)
        .filter((F.col("samples") >= min_readings) & (F.abs("score") > max_score))
        .select("city", "utc_time", "value", "median", "mad", "score")
    )


def find_stuck_runs(readings: DataFrame, min_run_length: int = 6) -> DataFrame:
    """Return runs of consecutive timestamps with the same minimum value, regardless of the gaps between them."""
    second = epoch_second(F.col("utc_time")).alias("second")
    min_values = readings.groupBy("city", second).agg(F.min("value").alias("value"))
    return equal_value_runs(min_values, ["city"], min_run_length).select(
        "city",
        from_epoch_second(F.col("start")).alias("run_start"),
        from_epoch_second(F.col("end")).alias("run_end"),
        F.col("length").alias("instants"),
        "value",
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature outliers such as spikes, error codes and values in the wrong unit."""
    return find_outliers(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's temperature sensor repeatedly reported the same value."""
    return find_stuck_runs(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )
