"""Additional clear-day analyses: monthly summaries, threshold sweeps, hour-based counts and longest streaks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.text import normalize_phrase
from skytally.operators.sequences import consecutive_day_runs
from skytally.operators.thresholds import groups_with_all_members
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.clear_sky import (
    CLEAR_SPRING_RULE,
    ClearSkyRule,
    clear_days,
)
from skytally.sources.layouts import DESCRIPTIONS_DATASET

_ALL_MONTHS = tuple(range(1, 13))


def _count_daily_clear_samples(
    descriptions: DataFrame, rule: ClearSkyRule
) -> DataFrame:
    """Count ``clear_samples`` per ``city`` and local ``day``, including observed days with a count of zero."""
    by_day = descriptions.groupBy("city", F.col("local_day").alias("day"))
    return by_day.agg(
        F.count_if(F.col("value") == rule.condition).alias("clear_samples")
    )


def summarize_monthly_clear_days(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Count observed and clear days per city and month in any season, and flag months that meet ``min_days``."""
    by_month = _count_daily_clear_samples(descriptions, rule).groupBy(
        "city", *year_and_month("day")
    )
    monthly_counts = by_month.agg(
        F.count("*").cast("int").alias("observed_days"),
        F.sum("clear_samples").alias("clear_samples"),
        F.count_if(F.col("clear_samples") >= rule.min_samples)
        .cast("int")
        .alias("clear_days"),
    )
    return monthly_counts.withColumn("qualifies", F.col("clear_days") >= rule.min_days)


def sweep_thresholds(
    descriptions: DataFrame,
    min_samples: Sequence[int] = (12, 16, 20, 24),
    min_days: Sequence[int] = (10, 15, 20, 25),
    rule: ClearSkyRule = CLEAR_SPRING_RULE,
) -> DataFrame:
    """Count the ``cities`` with a clear season per year for every pair of thresholds, in a single scan."""
    daily_counts = _count_daily_clear_samples(
        descriptions.filter(F.month("local_day").isin(*rule.months)), rule
    )
    is_clear = F.col("clear_samples") >= F.col("min_samples")
    monthly_count_exprs = [
        F.count_if(is_clear & (F.month("day") == month)) for month in rule.months
    ]
    city_seasons = (
        daily_counts.withColumn(
            "min_samples", F.explode(F.lit(sorted(set(min_samples))))
        )
        .groupBy("min_samples", F.year("day").alias("year"), "city")
        .agg(F.array_min(F.array(*monthly_count_exprs)).alias("fewest_days"))
    )
    return (
        city_seasons.withColumn("min_days", F.explode(F.lit(sorted(set(min_days)))))
        .groupBy("min_samples", "min_days", "year")
        .agg(F.count_if(F.col("fewest_days") >= F.col("min_days")).alias("cities"))
    )


def find_clear_seasons_by_hours(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Find clear seasons, requiring ``min_samples`` clear hours per day instead of clear samples.

    An hour is clear if all its samples match the condition, ignoring case and surrounding spaces.
    Each day's hours are encoded as two 24-bit masks to avoid shuffling hourly rows.
    """
    hour_bit = F.expr("shiftleft(1, hour(local_time))")
    is_clear = (F.col("value") == rule.condition) | (
        normalize_phrase(F.col("value")) == rule.condition
    )
    daily_masks = (
        descriptions.filter(F.month("local_day").isin(*rule.months))
        .groupBy("country", "city", F.col("local_day").alias("day"))
        .agg(
            F.bit_or(hour_bit).alias("observed"),
            F.bit_or(F.when(is_clear, 0).otherwise(hour_bit)).alias("clouded"),
        )
    )
    clear_days_df = daily_masks.filter(
        F.expr("bit_count(observed - clouded)") >= rule.min_samples
    )
    keys = [F.year("day").alias("year"), "country", "city"]
    clear_day_count = F.count("*").cast("int").alias("clear_days")
    return groups_with_all_members(
        clear_days_df,
        keys,
        F.month("day"),
        rule.months,
        rule.min_days,
        [clear_day_count],
    )


def find_longest_clear_streaks(
    descriptions: DataFrame, rule: ClearSkyRule = CLEAR_SPRING_RULE
) -> DataFrame:
    """Return each city's longest streak of clear days in any season, and its streak count (``spells``).

    Ties are broken by the earliest start date.
    """
    streaks = consecutive_day_runs(
        clear_days(descriptions, replace(rule, months=_ALL_MONTHS)), ["city"]
    )
    longest_streak = F.min_by(
        F.struct("first_day", "last_day", "days"), F.struct(-F.col("days"), "first_day")
    )
    per_city = streaks.groupBy("city").agg(
        longest_streak.alias("longest"), F.count("*").cast("int").alias("spells")
    )
    return per_city.select("city", "longest.*", "spells")


def clear_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear days per city and month, to show which cities narrowly met or missed the threshold."""
    return summarize_monthly_clear_days(
        WeatherData.from_tables(spark, data_dir).samples(DESCRIPTIONS_DATASET)
    )


def clear_cities_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the number of cities with a clear spring depends on the daily and monthly thresholds."""
    data = WeatherData.from_tables(spark, data_dir)
    return sweep_thresholds(
        data.samples(DESCRIPTIONS_DATASET, CLEAR_SPRING_RULE.needed_rows())
    )


def clear_cities_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clear springs by distinct hours, so duplicate readings, duplicate city rows and extra sensors cannot inflate counts."""
    data = WeatherData.from_tables(spark, data_dir)
    return find_clear_seasons_by_hours(
        data.samples(DESCRIPTIONS_DATASET, CLEAR_SPRING_RULE.needed_rows())
    )


def longest_clear_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's longest streak of consecutive clear days."""
    return find_longest_clear_streaks(
        WeatherData.from_tables(spark, data_dir).samples(DESCRIPTIONS_DATASET)
    )
