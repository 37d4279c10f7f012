"""Reporting gaps, monthly coverage and reconciliation of two overlapping feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_second,
    from_epoch_second,
    epoch_month,
    split_epoch_month,
)
from skytally.operators.columns import union_with_label
from skytally.operators.sequences import consecutive_intervals
from skytally.plans.hourly import hourly_means
from skytally.plans.inputs import WeatherData
from skytally.sources.layouts import PREJOINED_PREFIX, READING_DATASETS

# Twelve 64-bit words provide one bit per hour of a month (at most 744).
_HOUR_BITMAP_WORDS = 12


def find_outages(
    readings: DataFrame, min_seconds: int = SECONDS_PER_HOUR, factor: int = 3
) -> DataFrame:
    """Return the gaps longer than both ``min_seconds`` and ``factor`` times the city's median interval.

    Only long intervals keep their start time; the rest are aggregated into counts by duration. This leaves
    few rows per city, so a per-city window can compute the median and compare each gap with it.
    """
    duration = F.col("end") - F.col("start")
    interval_counts = (
        consecutive_intervals(
            readings.withColumn("second", epoch_second(F.col("utc_time"))), ["city"]
        )
        .groupBy(
            "city",
            duration.alias("gap_seconds"),
            F.when(duration > min_seconds, F.col("start")).alias("start"),
        )
        .count()
    )
    city_window = Window.partitionBy("city")
    start = F.col("start")
    gap = F.col("gap_seconds")
    in_upper_half = 2 * F.sum("count").over(city_window.orderBy(gap)) >= F.sum(
        "count"
    ).over(city_window)
    return (
        interval_counts.withColumn(
            "usual_seconds", F.min(F.when(in_upper_half, gap)).over(city_window)
        )
        .filter(start.isNotNull() & (gap > factor * F.col("usual_seconds")))
        .select(
            "city",
            from_epoch_second(start).alias("gap_start"),
            from_epoch_second(start + gap).alias("gap_end"),
            gap,
            "usual_seconds",
        )
    )


def compute_monthly_coverage(readings: Mapping[str, DataFrame]) -> DataFrame:
    """Count readings and covered hours per dataset and city, for every UTC month from its first reading to its last.

    Distinct hours are counted in a bitmap, so only one row per city and month is shuffled.
    """
    utc_time = F.col("utc_time")
    all_readings = union_with_label(
        "dataset", {name: df.select("city", utc_time) for name, df in readings.items()}
    )
    hour_slots = all_readings.withColumns(
        {
            "period": epoch_month(utc_time),
            "slot": (F.dayofmonth(utc_time) - 1) * 24 + F.hour(utc_time),
        }
    )
    bit_count_exprs = [
        f"bit_count(bit_or(if(slot >> 6 = {word}, 1L << (slot & 63), 0L)))"
        for word in range(_HOUR_BITMAP_WORDS)
    ]
    monthly_counts = hour_slots.groupBy("dataset", "city", "period").agg(
        F.count("*").alias("readings"),
        F.expr(" + ".join(bit_count_exprs)).cast("long").alias("covered_hours"),
    )
    period = F.col("period")
    fill_until = F.coalesce(
        F.lead(period).over(Window.partitionBy("dataset", "city").orderBy(period)) - 1,
        period,
    )
    exploded = monthly_counts.withColumn("until", fill_until).withColumn(
        "each", F.explode(F.sequence(period, "until"))
    )
    has_readings = (F.col("each") == period).cast("long")
    count_cols = [
        (F.col(name) * has_readings).alias(name)
        for name in ("readings", "covered_hours")
    ]
    hours_in_month = (
        F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))) * 24
    )
    all_months = exploded.select(
        "dataset", "city", *split_epoch_month(F.col("each")), *count_cols
    )
    return all_months.withColumn("coverage", F.col("covered_hours") / hours_in_month)


def compare_feeds(normalized: DataFrame, prejoined: DataFrame) -> DataFrame:
    """Count the hours covered by one or both feeds per city, and summarize the differences in their hourly means."""
    difference = F.col("prejoined") - F.col("normalized")
    return (
        hourly_means({"normalized": normalized, "prejoined": prejoined})
        .groupBy("city")
        .agg(
            F.count(difference).alias("shared_hours"),
            F.count_if(F.isnull("prejoined")).alias("normalized_only"),
            F.count_if(F.isnull("normalized")).alias("prejoined_only"),
            F.avg(difference).alias("bias"),
            F.avg(F.abs(difference)).alias("mean_abs_diff"),
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps much longer than a city's median interval between temperature readings."""
    return find_outages(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly coverage per city and dataset, including months without readings."""
    data = WeatherData.from_tables(spark, data_dir)
    return compute_monthly_coverage(
        {name: data.readings(name) for name in READING_DATASETS}
    )


def reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the normalized and pre-joined temperature feeds for each city."""
    data = WeatherData.from_tables(spark, data_dir)
    return compare_feeds(
        data.readings("temperature"), data.readings(PREJOINED_PREFIX + "temperature")
    )
