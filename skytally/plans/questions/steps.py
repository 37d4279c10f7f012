"""Intermediate results of the three core queries, for tracing how each output is derived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.operators.ranking import rank_within_group
from skytally.operators.thresholds import count_per_group
from skytally.plans.inputs import PerCityTransform, WeatherData
from skytally.plans.questions import clear_sky, metrics, swing
from skytally.plans.questions.clear_sky import CLEAR_SPRING_RULE
from skytally.plans.questions.swing import MIDDAY_SWING_RULE
from skytally.sources.json_lines import to_json_rows
from skytally.sources.layouts import DESCRIPTIONS_DATASET
from skytally.workspace import checkpoint


def _load_description_samples(
    spark: SparkSession, data_dir: str, transform: PerCityTransform
) -> DataFrame:
    return WeatherData.from_tables(spark, data_dir).samples(
        DESCRIPTIONS_DATASET, CLEAR_SPRING_RULE.needed_rows(), transform
    )


def _load_temperature_samples(
    spark: SparkSession,
    data_dir: str,
    pruning_filter: Column,
    transform: PerCityTransform,
) -> DataFrame:
    return WeatherData.from_tables(spark, data_dir).samples(
        "temperature", pruning_filter, transform
    )


def _load_swings_for_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Load swings that are complete only for ``year``. The scan prunes other years, except for boundary rows."""
    return swing.compute_yearly_swings(
        _load_temperature_samples(
            spark, data_dir, MIDDAY_SWING_RULE.rows_of_years(year), swing.season_means
        )
    )


def clear_spring_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and local time of every clear-sky sample in March, April or May."""
    return _load_description_samples(spark, data_dir, clear_sky.clear_samples).select(
        "city", "local_time"
    )


def clear_samples_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear-sky samples per city and spring day."""
    return _load_description_samples(spark, data_dir, clear_sky.daily_clear_samples)


def clear_spring_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's spring days that meet the clear-sky sample threshold."""
    return _load_description_samples(spark, data_dir, clear_sky.clear_days)


def clear_days_per_spring_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clear days per city and spring month, omitting months with none."""
    return count_per_group(
        clear_spring_days(spark, data_dir),
        ["city", *year_and_month("day")],
        "clear_days",
    )


def clear_springs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year and city with enough clear days in all three spring months, without publishing."""
    return _load_description_samples(spark, data_dir, clear_sky.find_clear_cities)


def monthly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics and sample counts per country."""
    return metrics.compute_dataset_monthly_stats(
        WeatherData.from_tables(spark, data_dir), "temperature"
    )


def monthly_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly temperature statistics in the nested output schema."""
    return metrics.to_metrics_records(monthly_temperature_stats(spark, data_dir))


def monthly_temperature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the monthly temperature records to JSON, for consumers that read messages instead of files."""
    return to_json_rows(monthly_temperature_records(spark, data_dir))


def compared_midday_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midday temperature samples in the seasons and years that the swing ranking compares."""
    midday = _load_temperature_samples(
        spark, data_dir, MIDDAY_SWING_RULE.needed_rows(), swing.midday_samples
    )
    filtered = midday.filter(
        F.col("year").isin(MIDDAY_SWING_RULE.old_year, MIDDAY_SWING_RULE.new_year)
    )
    return filtered.select(*swing.CITY_SEASON_KEYS, "local_time", "value")


def season_midday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of midday temperatures per city, year and season."""
    return _load_temperature_samples(
        spark,
        data_dir,
        MIDDAY_SWING_RULE.needed_rows(all_years=True),
        swing.season_means,
    )


def city_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the swing between the two seasonal means for every city and year."""
    return swing.compute_yearly_swings(season_midday_means(spark, data_dir))


def new_year_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's swing in ``new_year``, the year being ranked."""
    return swing.filter_swings_by_year(
        _load_swings_for_year(spark, data_dir, MIDDAY_SWING_RULE.new_year),
        MIDDAY_SWING_RULE.new_year,
    )


def new_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three cities in ``new_year``, including those with no ``old_year`` rank."""
    return swing.select_top_cities(
        _load_swings_for_year(spark, data_dir, MIDDAY_SWING_RULE.new_year)
    )


def old_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every city within its country by its swing in ``old_year``, the baseline year."""
    year = MIDDAY_SWING_RULE.old_year
    swings = checkpoint(
        swing.filter_swings_by_year(_load_swings_for_year(spark, data_dir, year), year)
    )
    return rank_within_group(swings, ["country"], swing.swing_rank_order()).drop(
        "group_size"
    )


def rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top cities with their ``new_year`` and ``old_year`` ranks, without publishing."""
    return swing.compare_ranks(
        _load_temperature_samples(
            spark, data_dir, MIDDAY_SWING_RULE.needed_rows(), swing.season_means
        )
    )
