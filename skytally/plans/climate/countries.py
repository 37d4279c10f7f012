"""Country temperature rollups, percentiles, diurnal profiles and year-over-year changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.weather import season
from skytally.operators import statistics
from skytally.operators.quantiles import exact_percentiles
from skytally.operators.statistics import group_mean, group_stats, merge_stats
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.metrics import compute_dataset_monthly_stats
from skytally.sources.tables import publish_table
from skytally.workspace import resolve_output_folder

_COUNTRY_MONTH_KEY = ["country", "year", "month"]

# The rollup level at index i groups by the first i columns of _COUNTRY_MONTH_KEY.
_ROLLUP_LEVELS = ["all", "country", "year", "month"]


def roll_up_stats(monthly_stats_df: DataFrame) -> DataFrame:
    """Roll up monthly country statistics to every ``level``, from country-month to overall."""
    exploded_df = monthly_stats_df.select(
        "*", F.posexplode(F.lit(_ROLLUP_LEVELS)).alias("depth", "level")
    )
    grouping_cols = {
        name: F.when(F.col("depth") > index, F.col(name))
        for index, name in enumerate(_COUNTRY_MONTH_KEY)
    }
    return merge_stats(
        exploded_df.withColumns(grouping_cols), ["level", *_COUNTRY_MONTH_KEY]
    )


def monthly_percentiles(
    samples_df: DataFrame, percents: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact percentiles per country and local month, in the columns ``p05``, ``p25`` and so on."""
    dated_df = samples_df.select("country", *year_and_month("local_day"), "value")
    return exact_percentiles(
        dated_df,
        _COUNTRY_MONTH_KEY,
        {f"p{percent:02d}": percent for percent in percents},
    )


def diurnal_stats(samples_df: DataFrame) -> DataFrame:
    """Compute statistics per country, season and local hour, ranking the hours warmest first in ``position``."""
    keys = [
        "country",
        season(F.month("local_day")).alias("season"),
        F.col("local_hour").alias("hour"),
    ]
    hourly_df = group_stats(samples_df, keys).filter("season > 0").drop("min", "max")
    rank_window = Window.partitionBy("country", "season").orderBy(
        F.desc("mean"), "hour"
    )
    return hourly_df.withColumn("position", F.row_number().over(rank_window))


def matched_city_yoy_change(samples_df: DataFrame) -> DataFrame:
    """Compute the year-over-year change per country and month, using only cities that reported in both periods."""
    city_means_df = group_mean(
        samples_df, ["country", "city", *year_and_month("local_day")]
    )
    previous_year_window = (
        Window.partitionBy("country", "city", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        city_means_df.withColumn("previous", F.max("mean").over(previous_year_window))
        .filter("previous IS NOT NULL")
        .groupBy(*_COUNTRY_MONTH_KEY)
        .agg(
            F.count("*").alias("cities"),
            F.avg("mean").alias("mean"),
            F.avg("previous").alias("previous_mean"),
        )
        .withColumn("change", F.col("mean") - F.col("previous_mean"))
    )


def daily_summaries(samples_df: DataFrame) -> DataFrame:
    """Compute the count (``samples``), sum (``total``) and ``mean`` per country, city and local day."""
    return group_mean(samples_df, ["country", "city", F.col("local_day").alias("day")])


def yearly_means(summaries_df: DataFrame) -> DataFrame:
    """Roll up daily summaries to yearly country means, weighted by sample count."""
    return statistics.merge_means(
        summaries_df, ["country", F.year("day").alias("year")]
    )


def _load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeatherData.from_tables(spark, data_dir).samples("temperature")


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature statistics per country-month, country-year, country and overall."""
    return roll_up_stats(
        compute_dataset_monthly_stats(
            WeatherData.from_tables(spark, data_dir), "temperature"
        )
    )


def country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly temperature percentiles per country, which are robust to spikes."""
    return monthly_percentiles(_load_temperatures(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily temperature cycle per country and season, to show whether it peaks at midday."""
    return diurnal_stats(_load_temperatures(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each country's monthly mean temperature, over a matched set of cities."""
    return matched_city_yoy_change(_load_temperatures(spark, data_dir))


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of temperatures per city and local day."""
    return daily_summaries(_load_temperatures(spark, data_dir))


def merge_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily city temperature summaries and compute yearly country means from those summaries alone."""
    path = resolve_output_folder(spark, output_dir, "climate") + "daily_summaries"
    return yearly_means(
        publish_table(daily_city_means(spark, data_dir).drop("total"), path)
    )
