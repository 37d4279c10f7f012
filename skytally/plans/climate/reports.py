"""Yearly city reports as nested JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.columns import nest
from skytally.plans.inputs import WeatherData
from skytally.plans.questions.metrics import (
    METRICS_STRUCT_FIELDS,
    compute_monthly_stats,
)
from skytally.sources.json_lines import publish_json_lines
from skytally.workspace import resolve_output_folder

_REPORT_KEY = ["country", "city", "year"]


def city_reports(samples: DataFrame) -> DataFrame:
    """Build one document per country, city and local year, with a sorted ``months`` array of up to twelve entries."""
    monthly_stats = nest(
        compute_monthly_stats(samples, also_by=["city"]), METRICS_STRUCT_FIELDS
    )
    sorted_months = F.sort_array(
        F.collect_list(F.struct("month", "samples", "metrics"))
    )
    return monthly_stats.groupBy(*_REPORT_KEY).agg(sorted_months.alias("months"))


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Explode each document's ``months`` array into flat rows, with the 1-based array index as ``slot``."""
    exploded = reports.select(
        *_REPORT_KEY, F.posexplode("months").alias("place", "entry")
    )
    return exploded.selectExpr(
        *_REPORT_KEY,
        "entry.month",
        "place + 1 AS slot",
        "entry.samples",
        "entry.metrics.*"
    )


def export_city_reports_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a temperature report per city and year, and return the written entries as flat rows."""
    reports = city_reports(
        WeatherData.from_tables(spark, data_dir).samples("temperature")
    )
    return flatten_reports(
        publish_json_lines(
            reports,
            resolve_output_folder(spark, output_dir, "climate") + "city_reports",
        )
    )
