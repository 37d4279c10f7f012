"""Rankings of cities and individual readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.operators.ranking import rank_within_group, top_k_per_group
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.swing import (
    MIDDAY_SWING_RULE,
    SwingRule,
    swing_rank_order,
    season_means,
    compute_yearly_swings,
)
from skytally.workspace import checkpoint


def rank_swings_by_year(
    samples: DataFrame, rule: SwingRule = MIDDAY_SWING_RULE
) -> DataFrame:
    """Rank cities by swing within each country and year, including each city's ``position`` in the previous year."""
    swings = checkpoint(compute_yearly_swings(season_means(samples, rule)))
    ranked = rank_within_group(swings, ["country", "year"], swing_rank_order())
    position = F.col("position").cast("int")
    previous_year_window = (
        Window.partitionBy("country", "city").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.select(
        *swings.columns,
        position,
        F.max(position).over(previous_year_window).alias("previous_position")
    )


def rank_readings(readings: DataFrame) -> DataFrame:
    """Rank each city's readings by descending value, adding ``position`` and empirical ``exceedance`` probability."""
    ranked = rank_within_group(readings, ["city"], [F.desc("value"), F.asc("utc_time")])
    return ranked.selectExpr(
        "city",
        "position",
        "utc_time",
        "value",
        "position / (group_size + 1) AS exceedance",
    )


def top_samples_per_country_month(samples: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` samples by value per country and local month, with their city and local time."""
    group_keys = ["country", "year", "month"]
    samples_with_month = samples.select("*", *year_and_month("local_day"))
    top_samples = top_k_per_group(
        samples_with_month,
        group_keys,
        [F.desc("value"), F.asc("city"), F.asc("local_time")],
        k,
    )
    return top_samples.select(*group_keys, "position", "city", "local_time", "value")


def swing_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by seasonal midday swing per country and year, to track rank changes over time."""
    data = WeatherData.from_tables(spark, data_dir)
    return rank_swings_by_year(
        data.samples("temperature", MIDDAY_SWING_RULE.needed_rows(all_years=True))
    )


def rank_readings_within_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each city's temperature readings from hottest to coldest, regardless of group size."""
    return rank_readings(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )


def hottest_readings_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest temperatures per country and month."""
    return top_samples_per_country_month(
        WeatherData.from_tables(spark, data_dir).samples("temperature")
    )
