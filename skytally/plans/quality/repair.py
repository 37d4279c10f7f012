"""Repair time series by deduplicating timestamps and interpolating short gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import hour_start
from skytally.operators.statistics import group_mode
from skytally.plans.hourly import hourly_means
from skytally.plans.inputs import WeatherData
from skytally.sources.tables import publish_table
from skytally.workspace import resolve_output_folder


def deduplicate_by_timestamp(readings: DataFrame) -> DataFrame:
    """Keep the most frequent value per city and timestamp (smallest on a tie), with row and distinct value counts."""
    modes = group_mode(readings, ["utc_time", "city"])
    return modes.selectExpr(
        "city", "utc_time", "value", "rows AS copies", "distinct_values"
    )


def interpolate_hours(readings: DataFrame, max_missing: int = 5) -> DataFrame:
    """Return each city's hourly means, plus linearly interpolated ``filled`` rows for gaps of up to ``max_missing`` hours."""
    city_window = Window.partitionBy("city").orderBy("hour")
    hour = F.col("hour")
    value = F.col("value")
    step = F.col("step")
    span = F.col("span")
    hourly_df = hourly_means({"value": readings}).withColumns(
        {
            "span": F.lead(hour).over(city_window) - hour,
            "rise": F.lead(value).over(city_window) - value,
        }
    )
    hours_to_fill = F.when(span <= max_missing + 1, span - 1).otherwise(0)
    return hourly_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "city",
        hour_start(hour + step).alias("hour_start"),
        F.when(step > 0, value + F.col("rise") * step / span)
        .otherwise(value)
        .alias("value"),
        (step > 0).alias("filled"),
    )


def deduplicate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the temperatures with duplicate and conflicting readings reduced to one row per city and timestamp."""
    deduplicated = deduplicate_by_timestamp(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )
    return publish_table(
        deduplicated,
        resolve_output_folder(spark, output_dir, "quality") + "deduplicated",
    )


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to hourly means and interpolate gaps of up to five hours."""
    return interpolate_hours(
        WeatherData.from_tables(spark, data_dir).readings("temperature")
    )
