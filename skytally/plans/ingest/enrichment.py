"""Typed, location-enriched tables that let downstream jobs skip parsing and the city join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import calendar_fields, hour_start
from skytally.functions.weather import season
from skytally.operators.columns import union_with_label
from skytally.plans.hourly import hourly_means
from skytally.plans.inputs import WeatherData
from skytally.sources.json_lines import publish_json_lines
from skytally.sources.layouts import DESCRIPTIONS_DATASET, PREJOINED_PREFIX
from skytally.sources.tables import publish_table
from skytally.workspace import resolve_output_folder


def with_calendar(samples: DataFrame) -> DataFrame:
    """Add the local ``year``, ``month``, ``day``, ``hour`` and ``season``."""
    return samples.select("*", *calendar_fields()).withColumn(
        "season", season(F.col("month"))
    )


def align_hourly_readings(
    measures: dict[str, DataFrame], descriptions: DataFrame
) -> DataFrame:
    """Return each measure's mean and the most frequent description for every city and UTC hour with a reading."""
    hourly = hourly_means(measures, descriptions)
    return hourly.select(
        "city",
        hour_start(F.col("hour")).alias("hour_start"),
        *measures,
        "description",
        "readings",
    )


def enrich_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all numeric samples with country and calendar fields, partitioned by measure and local year."""
    samples = with_calendar(WeatherData.from_tables(spark, data_dir).measure_samples())
    dimension_cols = ["measure", "city", "country", "utc_time", "local_time"]
    table = samples.select(
        *dimension_cols, "year", "month", "day", "hour", "season", "value"
    )
    return publish_table(
        table,
        resolve_output_folder(spark, output_dir, "enriched") + "measures",
        ["measure", "year"],
    )


def enrich_descriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the descriptions from both input layouts to one table in local time."""
    data = WeatherData.from_tables(spark, data_dir)
    samples_by_layout = {
        "normalized": data.samples(DESCRIPTIONS_DATASET),
        "prejoined": data.samples(PREJOINED_PREFIX + DESCRIPTIONS_DATASET),
    }
    table = union_with_label("layout", samples_by_layout).selectExpr(
        "layout", "city", "local_time", "value AS description"
    )
    return publish_table(
        table, resolve_output_folder(spark, output_dir, "enriched") + "descriptions"
    )


def hourly_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the four datasets and write them as a wide table with one row per city and hour."""
    data = WeatherData.from_tables(spark, data_dir)
    measures = {
        name: data.readings(name) for name in ("temperature", "humidity", "pressure")
    }
    table = align_hourly_readings(measures, data.readings(DESCRIPTIONS_DATASET))
    return publish_table(
        table,
        resolve_output_folder(spark, output_dir, "enriched") + "hourly_observations",
    )


def export_samples_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measure: str = "pressure",
) -> DataFrame:
    """Publish one measure's enriched samples as JSON Lines, for consumers that cannot read Parquet."""
    samples = WeatherData.from_tables(spark, data_dir).samples(measure)
    path = f"{resolve_output_folder(spark, output_dir, 'enriched')}{measure}_samples"
    return publish_json_lines(
        samples.select("country", "city", "local_time", "value"), path
    )
