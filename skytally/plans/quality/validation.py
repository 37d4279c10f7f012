"""Find the rows and city entries that cause other jobs to drop, duplicate or misattribute readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.parsing import is_non_empty
from skytally.functions.text import normalize_name
from skytally.operators.cleaning import (
    all_fields_non_empty,
    filter_complete_rows,
    diagnose_readings,
)
from skytally.operators.columns import union_with_label
from skytally.operators.local_time import is_known_zone
from skytally.plans.inputs import CityTable, WeatherData
from skytally.sources.layouts import CITIES_DATASET, LAYOUTS, READING_DATASETS
from skytally.sources.tables import publish_table
from skytally.workspace import resolve_output_folder

ACCEPTED = "accepted"
UNKNOWN_CITY = "unknown_city"


def add_validation_status(
    raw_df: DataFrame, numeric: bool, cities: CityTable
) -> DataFrame:
    """Add a ``status`` to each raw row: its first validation error, ``unknown_city`` or ``accepted``."""
    diagnosed_df = cities.with_listed(diagnose_readings(raw_df, numeric))
    status = F.coalesce(
        "fault", F.when(F.col("listed"), ACCEPTED).otherwise(UNKNOWN_CITY)
    )
    return diagnosed_df.select(*raw_df.columns, status.alias("status"))


def audit_cities(raw_cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the entries, distinct countries and time zones, and affected readings for each listed city."""
    is_usable = F.col("usable")
    entry_counts = (
        raw_cities.filter(is_non_empty(F.col("city")))
        .groupBy(*raw_cities.columns, all_fields_non_empty(raw_cities).alias("usable"))
        .count()
    )
    has_unknown_zone = is_usable & ~is_known_zone(raw_cities.sparkSession)
    city_stats = entry_counts.groupBy("city").agg(
        F.sum("count").alias("entries"),
        F.sum(F.col("count") * is_usable.cast("int")).alias("usable_entries"),
        F.count_distinct(F.when(is_usable, F.col("country"))).alias("countries"),
        F.count_distinct(F.when(is_usable, F.col("timezone"))).alias("zones"),
        F.sum(F.col("count") * has_unknown_zone.cast("int")).alias(
            "unknown_zone_entries"
        ),
    )
    reading_counts = readings.groupBy("city").agg(F.count("*").alias("readings"))
    return city_stats.join(reading_counts, "city", "left").withColumn(
        "readings", F.zeroifnull("readings")
    )


def find_unknown_cities(
    raw_readings: Mapping[str, DataFrame], raw_cities: DataFrame
) -> DataFrame:
    """Return the city names in the readings that have no usable entry, with a suggested match by normalized name."""
    all_names = union_with_label(
        "dataset",
        {name: raw_df.select("city") for name, raw_df in raw_readings.items()},
    )
    name_counts = (
        all_names.filter(is_non_empty(F.col("city")))
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("dataset").cast("int").alias("datasets"),
        )
    )
    listed_cities = filter_complete_rows(raw_cities).select("city")
    normalized_name = normalize_name(F.col("city"))
    suggestions = (
        listed_cities.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(F.min("city").alias("suggestion"))
    )
    unmatched_df = name_counts.join(listed_cities, "city", "left_anti").withColumn(
        "folded", normalized_name
    )
    return unmatched_df.join(suggestions, "folded", "left").drop("folded")


def validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the four raw reading tables into accepted and quarantined rows, and count the rows per status.

    Both outputs are written in a single pass to ``validated/outcome={accepted,quarantine}/dataset={name}``.
    """
    data = WeatherData.from_tables(spark, data_dir)
    validated_by_dataset = {
        name: add_validation_status(
            data.raw(name), LAYOUTS[name].numeric, data.cities_for(name)
        )
        for name in READING_DATASETS
    }
    outcome = F.when(F.col("status") == ACCEPTED, ACCEPTED).otherwise("quarantine")
    validated_df = union_with_label("dataset", validated_by_dataset).withColumn(
        "outcome", outcome
    )
    output_path = resolve_output_folder(spark, output_dir, "quality") + "validated"
    published_df = publish_table(validated_df, output_path, ["outcome", "dataset"])
    return published_df.groupBy("dataset", "status").agg(
        F.count("*").alias("row_count")
    )


def audit_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which city entries would duplicate, drop or misattribute temperature readings, and how many."""
    data = WeatherData.from_tables(spark, data_dir)
    return audit_cities(data.raw(CITIES_DATASET), data.readings("temperature"))


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city names whose readings are silently dropped because they have no matching city entry."""
    data = WeatherData.from_tables(spark, data_dir)
    return find_unknown_cities(
        {name: data.raw(name) for name in READING_DATASETS}, data.raw(CITIES_DATASET)
    )
