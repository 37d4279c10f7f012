"""Weather conditions per country: frequencies, temperature statistics and transition probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.functions.text import normalize_phrase
from skytally.operators.partitioning import prepare_shuffle
from skytally.operators.ranking import top_k_per_group
from skytally.operators.skew import lookup_join
from skytally.operators.statistics import group_stats, merge_stats
from skytally.plans.hourly import CITY_HOUR_KEY, hourly_conditions, with_hour
from skytally.plans.inputs import CityTable, WeatherData
from skytally.sources.layouts import DESCRIPTIONS_DATASET
from skytally.workspace import checkpoint


def _with_share(
    counts: DataFrame, keys: Sequence[str], count_col: str, share_col: str
) -> DataFrame:
    """Add each count's share of its group total.

    Free text has unbounded cardinality, so totals are joined back rather than computed over a window.
    """
    counts = checkpoint(counts)
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    return lookup_join(counts, totals, keys).select(
        *counts.columns, (F.col(count_col) / F.col("_total")).alias(share_col)
    )


def find_top_conditions(descriptions: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent descriptions per country and local month, ignoring case and surrounding spaces."""
    keys = ["country", "year", "month"]
    counts = descriptions.groupBy(
        "country",
        *year_and_month("local_day"),
        normalize_phrase(F.col("value")).alias("description")
    ).agg(F.count("*").alias("samples"))
    shares = _with_share(counts, keys, "samples", "share")
    top_conditions = top_k_per_group(
        shares, keys, [F.desc("samples"), F.asc("description")], k
    )
    return top_conditions.select(*keys, "position", "description", "samples", "share")


def compute_stats_by_condition(
    readings: DataFrame, descriptions: DataFrame, cities: CityTable
) -> DataFrame:
    """Compute statistics per country and description, joining readings to descriptions on city and hour.

    Readings are pre-aggregated per hour to avoid join fan-out in hours with many rows.
    """
    num_partitions = prepare_shuffle(readings, descriptions)
    keyed_readings, keyed_descriptions = (
        with_hour(df).repartition(num_partitions, *CITY_HOUR_KEY)
        for df in (readings, descriptions)
    )
    hourly_stats = group_stats(keyed_readings, CITY_HOUR_KEY)
    distinct_descriptions = (
        keyed_descriptions.distinct()
        .withColumnRenamed("value", "description")
        .hint("merge")
    )
    return merge_stats(
        cities.with_country(hourly_stats.join(distinct_descriptions, CITY_HOUR_KEY)),
        ["country", "description"],
    )


def compute_hourly_transitions(descriptions: DataFrame, cities: CityTable) -> DataFrame:
    """Compute transition counts and probabilities per country between consecutive hours' most frequent descriptions."""
    city_window = Window.partitionBy("city").orderBy("hour")
    next_state = F.when(
        F.lead("hour").over(city_window) == F.col("hour") + 1,
        F.lead("description").over(city_window),
    )
    transitions = hourly_conditions(descriptions).select(
        "city", F.col("description").alias("from_state"), next_state.alias("to_state")
    )
    per_city = (
        transitions.filter("to_state IS NOT NULL")
        .groupBy("city", "from_state", "to_state")
        .count()
    )
    per_country = (
        cities.with_country(per_city, once_per_country=True)
        .groupBy("country", "from_state", "to_state")
        .agg(F.sum("count").alias("transitions"))
    )
    return _with_share(
        per_country, ["country", "from_state"], "transitions", "probability"
    )


def top_conditions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent descriptions of each country and month, with their shares."""
    return find_top_conditions(
        WeatherData.from_tables(spark, data_dir).samples(DESCRIPTIONS_DATASET)
    )


def metrics_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per country and weather condition."""
    data = WeatherData.from_tables(spark, data_dir)
    return compute_stats_by_condition(
        data.readings("temperature"), data.readings(DESCRIPTIONS_DATASET), data.cities
    )


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hour-to-hour transition probabilities between weather conditions per country."""
    data = WeatherData.from_tables(spark, data_dir)
    return compute_hourly_transitions(data.readings(DESCRIPTIONS_DATASET), data.cities)
