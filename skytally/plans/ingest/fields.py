"""Row-level views of how individual fields are parsed or derived: timestamps, numbers and calendar parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import calendar_fields
from skytally.functions.parsing import (
    parse_finite_decimal,
    parse_utc,
    parse_utc_with_pattern,
    stamp_with_offset,
)
from skytally.functions.weather import season
from skytally.plans.inputs import WeatherData

# ISO 8601 with an offset such as -0500.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssZ"


def add_offset_timestamps(
    raw_df: DataFrame, offset: str, pattern: str = ISO_WITH_OFFSET
) -> DataFrame:
    """Add the offset-qualified ``stamped`` string and corrected ``utc_time`` to rows recorded at a fixed UTC offset.

    All rows are preserved. ``utc_time`` is null unless the original ``datetime`` is well formed.
    """
    raw_datetime = F.col("datetime")
    datetime_with_offset = stamp_with_offset(raw_datetime, offset)
    utc_time = F.when(
        parse_utc(raw_datetime).isNotNull(),
        parse_utc_with_pattern(datetime_with_offset, pattern),
    )
    return raw_df.withColumns({"stamped": datetime_with_offset, "utc_time": utc_time})


def format_with_offset(
    spark: SparkSession,
    data_dir: str,
    offset: str = "-0500",
    pattern: str = ISO_WITH_OFFSET,
) -> DataFrame:
    """Apply :func:`add_offset_timestamps` to every temperature row."""
    raw_df = WeatherData.from_tables(spark, data_dir).raw("temperature")
    return add_offset_timestamps(raw_df.select("city", "datetime"), offset, pattern)


def parse_timestamps(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Return each temperature row's ``datetime`` and its ``utc_time``, parsed with the default or given pattern."""
    raw_datetime = F.col("datetime")
    utc_time = (
        parse_utc(raw_datetime)
        if pattern is None
        else parse_utc_with_pattern(raw_datetime, pattern)
    )
    raw_df = WeatherData.from_tables(spark, data_dir).raw("temperature")
    return raw_df.select("city", "datetime", utc_time.alias("utc_time"))


def cast_measures(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Return each row's raw ``value`` and its parsed ``number``, which is null if the value is invalid."""
    return (
        WeatherData.from_tables(spark, data_dir)
        .raw(measure)
        .withColumn("number", parse_finite_decimal(F.col("value")))
    )


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature sample's UTC time and the local time in its city."""
    return (
        WeatherData.from_tables(spark, data_dir)
        .samples("temperature")
        .select("city", "utc_time", "local_time")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local year, month, day and hour of each temperature sample."""
    samples = WeatherData.from_tables(spark, data_dir).samples("temperature")
    return samples.select("city", "utc_time", *calendar_fields())


def season_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season assigned to each temperature sample, or 0 if there is none."""
    samples = WeatherData.from_tables(spark, data_dir).samples("temperature")
    return samples.select(
        "city", "utc_time", "local_time", season(F.month("local_day")).alias("season")
    )
