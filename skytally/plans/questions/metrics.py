"""Query for monthly weather statistics per country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import year_and_month
from skytally.operators.columns import nest, union_with_label, unnest
from skytally.operators.statistics import STATISTICS, group_stats, merge_stats
from skytally.plans.inputs import CityTable, WeatherData, export_and_load
from skytally.sources.json_lines import publish_all_json_lines
from skytally.sources.layouts import LAYOUTS, MEASURES, PREJOINED_PREFIX
from skytally.workspace import resolve_output_folder

COUNTRY_MONTH_KEYS = ("year", "month", "country")
METRICS_STRUCT_FIELDS = {"metrics": {name: name for name in STATISTICS}}


def metrics_dataset_name(measure: str) -> str:
    """Return the output dataset name for a measure's statistics."""
    return f"{measure}_country_metrics"


def compute_monthly_stats(samples: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute statistics per local ``year``, ``month`` and ``country``, pooling samples across cities."""
    return group_stats(samples, [*also_by, *year_and_month("local_day"), "country"])


def compute_monthly_stats_with_cities(
    readings: DataFrame, cities: CityTable, also_by: Sequence[str] = ()
) -> DataFrame:
    """Join readings to cities and return the same result as :func:`compute_monthly_stats`.

    If the city table is too large to broadcast, pre-aggregate before the join to avoid shuffling every
    reading. Except on the first and last day of a UTC month, a reading falls in the same month in every
    time zone, so those readings can be aggregated per city under a mid-month placeholder timestamp.
    """
    if cities.fits_broadcast:
        return compute_monthly_stats(cities.place(readings), also_by)
    utc_date = F.to_date("utc_time")
    is_month_boundary = (F.dayofmonth(utc_date) == 1) | (
        utc_date == F.last_day(utc_date)
    )
    grouping_time = F.when(is_month_boundary, F.col("utc_time")).otherwise(
        (F.trunc(utc_date, "month") + 14).cast("timestamp_ntz")
    )
    partial_stats = cities.place(
        group_stats(readings, [*also_by, "city", grouping_time.alias("utc_time")])
    )
    return merge_stats(
        partial_stats.select("*", *year_and_month("local_day")),
        [*also_by, *COUNTRY_MONTH_KEYS],
    )


def compute_dataset_monthly_stats(data: WeatherData, dataset_name: str) -> DataFrame:
    """Compute monthly country statistics for a dataset, joining the city table unless it is prejoined."""
    if LAYOUTS[dataset_name].has_zone:
        return compute_monthly_stats(data.samples(dataset_name))
    return compute_monthly_stats_with_cities(
        data.readings(dataset_name), data.cities_for(dataset_name)
    )


def to_metrics_records(stats: DataFrame) -> DataFrame:
    """Convert monthly statistics to the output schema, with a nested ``metrics`` struct."""
    return nest(stats.select(*COUNTRY_MONTH_KEYS, *STATISTICS), METRICS_STRUCT_FIELDS)


def country_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly mean, standard deviation, minimum and maximum temperature of each country."""
    return _publish_metrics(
        spark, WeatherData.from_tables(spark, data_dir), ["temperature"], output_dir
    ).drop("measure")


def country_metrics_all_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly country statistics of humidity, pressure and temperature, one dataset each."""
    return _publish_metrics(
        spark, WeatherData.from_tables(spark, data_dir), MEASURES, output_dir
    )


def country_metrics_prejoined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three metrics datasets from an Avro export prejoined with time zone and country."""
    dataset_names = [PREJOINED_PREFIX + measure for measure in MEASURES]
    return _publish_metrics(
        spark,
        export_and_load(spark, data_dir, dataset_names, "avro"),
        dataset_names,
        output_dir,
    )


def _publish_metrics(
    spark: SparkSession,
    data: WeatherData,
    dataset_names: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    stats = {
        name.removeprefix(PREJOINED_PREFIX): compute_dataset_monthly_stats(data, name)
        for name in dataset_names
    }
    records = {
        metrics_dataset_name(measure): to_metrics_records(stats[measure])
        for measure in stats
    }
    published = publish_all_json_lines(
        spark, records, resolve_output_folder(spark, output_dir, "answers")
    )
    by_measure = {
        measure: published[metrics_dataset_name(measure)] for measure in stats
    }
    return unnest(union_with_label("measure", by_measure), METRICS_STRUCT_FIELDS)
