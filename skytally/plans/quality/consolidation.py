"""Consolidate several temperature feeds into one authoritative hourly table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import epoch_hour, hour_start
from skytally.functions.parsing import is_non_empty
from skytally.functions.text import normalize_name
from skytally.functions.weather import is_plausible
from skytally.operators.cleaning import filter_complete_rows, diagnose_readings
from skytally.operators.columns import union_by_name, union_with_label
from skytally.operators.partitioning import spread
from skytally.operators.skew import lookup_join
from skytally.plans.hourly import CITY_HOUR_KEY
from skytally.plans.inputs import WeatherData
from skytally.plans.quality.validation import UNKNOWN_CITY
from skytally.sources.layouts import CITIES_DATASET, PREJOINED_PREFIX
from skytally.sources.tables import publish_table
from skytally.workspace import checkpoint, resolve_output_folder, materialize_to_parquet

# Temperature feeds, highest priority first.
SOURCES = ("temperature", PREJOINED_PREFIX + "temperature", "zoned_temperature")


def resolve_city_names(names: DataFrame, raw_cities: DataFrame) -> DataFrame:
    """Map each distinct ``city`` to its ``listed_as`` name: an exact match, else the first normalized match alphabetically."""
    listed_cities = filter_complete_rows(raw_cities).select("city").distinct()
    normalized_name = normalize_name(F.col("city"))
    canonical_names = (
        listed_cities.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(F.min("city").alias("alike"))
    )
    return (
        names.filter(is_non_empty(F.col("city")))
        .distinct()
        .withColumn("folded", normalized_name)
        .join(listed_cities.withColumn("exact", F.col("city")), "city", "left")
        .join(canonical_names, "folded")
        .select("city", F.coalesce("exact", "alike").alias("listed_as"))
    )


def validate_feeds(feeds: Mapping[str, DataFrame], raw_cities: DataFrame) -> DataFrame:
    """Union the raw feeds, adding ``source``, parsed fields, ``listed_as`` and a rejection ``reason`` (null if valid)."""
    projected_feeds = {
        source: raw_df.select("datetime", "city", "value")
        for source, raw_df in feeds.items()
    }
    diagnosed_feeds = {
        source: diagnose_readings(raw_df, numeric=True).withColumn(
            "value", F.col("value").cast("string")
        )
        for source, raw_df in projected_feeds.items()
    }
    name_lookup = checkpoint(
        resolve_city_names(
            union_by_name(raw_df.select("city") for raw_df in feeds.values()),
            raw_cities,
        )
    )
    reason = F.coalesce(
        "fault",
        F.when(~is_plausible("temperature", "number"), "implausible"),
        F.when(F.isnull("listed_as"), UNKNOWN_CITY),
    )
    return lookup_join(
        union_with_label("source", diagnosed_feeds), name_lookup, ["city"], "left"
    ).withColumn("reason", reason)


def consolidate_hourly_readings(
    valid_df: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return the count and mean of the highest-priority source per city and UTC hour, and the range of all source means."""
    priority = (
        F.array_position(F.lit(list(sources)), F.col("source"))
        .cast("int")
        .alias("trust")
    )
    hour = epoch_hour(F.col("utc_time")).alias("hour")
    partitioned = spread(
        valid_df.select(
            hour, F.col("listed_as").alias("city"), priority, "utc_time", "number"
        ),
        *CITY_HOUR_KEY
    )
    deduplicated = _first_row_per_group(
        partitioned, [*CITY_HOUR_KEY, "trust", "utc_time", "number"], "number"
    )
    source_means = _first_row_per_group(
        deduplicated,
        [*CITY_HOUR_KEY, "trust"],
        "utc_time",
        readings=F.count("*"),
        value=F.avg("number"),
    )
    consolidated = _first_row_per_group(
        source_means,
        CITY_HOUR_KEY,
        "trust",
        sources=F.count("*"),
        low=F.min("value"),
        high=F.max("value"),
    )
    return consolidated.select(
        "city",
        hour_start(F.col("hour")).alias("hour_start"),
        F.element_at(F.lit(list(sources)), F.col("trust")).alias("source"),
        "readings",
        "value",
        F.col("sources").cast("int"),
        (F.col("high") - F.col("low")).alias("spread"),
    )


def _first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return each group's first row with group aggregates. Nested groupings share one sort and avoid hash aggregation."""
    ordered_window = Window.partitionBy(*keys).orderBy(order_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregate_cols = {
        name: aggregate.over(unbounded_window) for name, aggregate in aggregates.items()
    }
    return (
        df.withColumns(
            {**aggregate_cols, "_place": F.row_number().over(ordered_window)}
        )
        .filter("_place = 1")
        .drop("_place")
    )


def consolidate_temperature_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the three temperature feeds into an hourly table, and quarantine invalid rows with a reason."""
    data = WeatherData.from_tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "consolidated")
    validated_df = materialize_to_parquet(
        validate_feeds(
            {name: data.raw(name) for name in SOURCES}, data.raw(CITIES_DATASET)
        ),
        "screened-feeds",
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "source", "datetime", "city", "value", "reason"
    )
    publish_table(rejected_df, output_folder + "quarantine")
    return publish_table(
        consolidate_hourly_readings(validated_df.filter("reason IS NULL"), SOURCES),
        output_folder + "hourly_temperature",
    )
