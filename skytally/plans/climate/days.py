"""Daily city statistics in local time: ranges, anomalies, heat waves, record highs and degree days.

Every job first aggregates the samples to one row per city and day. Later window partitions are therefore
bounded by the number of days, however many sensors a city has.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.weather import FREEZING_POINT
from skytally.operators.sequences import consecutive_day_runs
from skytally.plans.inputs import WeatherData

_CITY_KEY = ["country", "city"]
_DAYS_IN_LEAP_YEAR = 366

# 18 degrees Celsius, at which a building needs neither heating nor cooling.
_BASE_TEMPERATURE_KELVIN = 291.15


def _group_by_city_day(samples_df: DataFrame) -> GroupedData:
    return samples_df.groupBy(*_CITY_KEY, F.col("local_day").alias("day"))


def daily_ranges(samples_df: DataFrame) -> DataFrame:
    """Compute each city's daily ``low`` and ``high``, their ``spread``, and the earliest local time of each."""
    min_reading = F.min(F.struct("value", "local_time"))
    max_reading = F.min(F.struct((-F.col("value")).alias("depth"), "local_time"))
    # min() over structs forces a sort-based aggregation, which is fastest on a numeric leading column.
    ranges_df = samples_df.groupBy(
        F.col("local_day").alias("day"), "city", "country"
    ).agg(
        F.count("*").alias("samples"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (F.max("value") - F.min("value")).alias("spread"),
        min_reading["local_time"].alias("low_time"),
        max_reading["local_time"].alias("high_time"),
    )
    return ranges_df.select(*_CITY_KEY, *ranges_df.drop(*_CITY_KEY).columns)


def anomalies(samples_df: DataFrame, radius_days: int = 7) -> DataFrame:
    """Compare each daily mean with the city's ``normal``: its mean within ``radius_days`` of that date, in any year.

    The day of year wraps around, so days near either end of the year are replicated past the opposite end.
    """
    daily_df = _group_by_city_day(samples_df).agg(F.avg("value").alias("mean"))
    day_index = F.dayofyear("day") + F.col("turn") * _DAYS_IN_LEAP_YEAR
    padded_df = daily_df.withColumn("turn", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "place", day_index
    )
    window = (
        Window.partitionBy(*_CITY_KEY)
        .orderBy("place")
        .rangeBetween(-radius_days, radius_days)
    )
    return (
        padded_df.filter(
            F.col("place").between(1 - radius_days, _DAYS_IN_LEAP_YEAR + radius_days)
        )
        .withColumns(
            {
                "normal": F.avg("mean").over(window),
                "normal_days": F.count("*").over(window).cast("int"),
            }
        )
        .filter("turn = 0")
        .selectExpr(
            *daily_df.columns, "normal", "normal_days", "mean - normal AS anomaly"
        )
    )


def find_heat_waves(
    samples_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of days whose high exceeds ``threshold``, the given percentile of the city's daily highs."""
    highs_df = _group_by_city_day(samples_df).agg(F.max("value").alias("high"))
    city_window = Window.partitionBy(*_CITY_KEY)
    meets_percentile = (
        F.count("*").over(city_window.orderBy("high")) * 100
        >= F.count("*").over(city_window) * percentile
    )
    hot_days_df = highs_df.withColumn(
        "threshold", F.min(F.when(meets_percentile, F.col("high"))).over(city_window)
    ).filter("high > threshold")
    runs_df = consecutive_day_runs(
        hot_days_df,
        _CITY_KEY,
        F.max("high").alias("peak"),
        F.max("threshold").alias("threshold"),
    )
    return runs_df.filter(F.col("days") >= min_days)


def find_record_highs(samples_df: DataFrame) -> DataFrame:
    """Find the days that set a new high for their city and calendar month, along with the previous record."""
    highs_df = (
        _group_by_city_day(samples_df)
        .agg(F.max("value").alias("high"))
        .withColumn("month", F.month("day"))
    )
    month_window = Window.partitionBy(*_CITY_KEY, "month").orderBy("day")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        highs_df.withColumn("previous_high", F.max("high").over(preceding_window))
        .filter("previous_high IS NULL OR high > previous_high")
        .withColumn("previous_day", F.lag("day").over(month_window))
        .filter("previous_day IS NOT NULL")
        .drop("month")
    )


def monthly_degree_days(
    samples_df: DataFrame, base_temperature: float = _BASE_TEMPERATURE_KELVIN
) -> DataFrame:
    """Compute heating and cooling degree days (from daily mid-ranges) and frost days per city and month."""
    daily_df = _group_by_city_day(samples_df).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    delta = (F.col("low") + F.col("high")) / 2 - base_temperature
    return daily_df.groupBy(*_CITY_KEY, *year_and_month("day")).agg(
        F.count("*").cast("int").alias("days"),
        F.sum(F.when(delta < 0, -delta).otherwise(0.0)).alias("heating"),
        F.sum(F.when(delta > 0, delta).otherwise(0.0)).alias("cooling"),
        F.count_if(F.col("low") < FREEZING_POINT).cast("int").alias("frost_days"),
    )


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily low and high temperature, their difference, and when they occurred."""
    return daily_ranges(WeatherData.from_tables(spark, data_dir).samples("temperature"))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each city's daily mean temperature from its normal for that time of year."""
    return anomalies(WeatherData.from_tables(spark, data_dir).samples("temperature"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three days on which a city's high exceeded the 90th percentile of its daily highs."""
    return find_heat_waves(
        WeatherData.from_tables(spark, data_dir).samples("temperature")
    )


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city broke its record high for that calendar month, using only plausible readings."""
    return find_record_highs(
        WeatherData.from_tables(spark, data_dir).plausible_samples("temperature")
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each city's monthly heating and cooling degree days and frost days, using only plausible readings."""
    return monthly_degree_days(
        WeatherData.from_tables(spark, data_dir).plausible_samples("temperature")
    )
