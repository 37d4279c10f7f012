"""Loaders for each input type, reading from the archive or from its export in a delivery format."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.cleaning import clean_readings
from skytally.operators.columns import union_with_label
from skytally.plans.inputs import WeatherData, export_and_load
from skytally.session import run_concurrently
from skytally.sources.avro import read_avro, write_avro
from skytally.sources.datasets import FORMATS
from skytally.sources.layouts import (
    CITIES_DATASET,
    DESCRIPTIONS_DATASET,
    PREJOINED_PREFIX,
)
from skytally.sources.tables import read_raw_table
from skytally.workspace import new_temp_path


def read_numeric_avro(
    spark: SparkSession, path: str, on_error: str = "drop"
) -> DataFrame:
    """Read ``utc_time``, ``city`` and ``value`` from Avro files with any mix of source networks and schemas."""
    raw_df = read_avro(spark, path, ["datetime", "city", "value"])
    return clean_readings(raw_df, numeric=True, on_error=on_error).select(
        "utc_time", "city", "value"
    )


def scan_avro_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three temperature networks as one Avro dataset with mixed string, float and double values."""
    folder = new_temp_path(spark, "temperatures")

    def export_table(name: str) -> None:
        write_avro(read_raw_table(spark, data_dir, name), folder + name)

    run_concurrently(
        spark,
        export_table,
        ["temperature", PREJOINED_PREFIX + "temperature", "zoned_temperature"],
    )
    return read_numeric_avro(spark, folder)


def load_city_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load portable logger temperatures, which include a time zone but no country, and add local time."""
    samples = WeatherData.from_tables(spark, data_dir).samples("zoned_temperature")
    return samples.select("city", "utc_time", "local_time", "value")


def load_prejoined_measures(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Load numeric readings that already include a time zone and country, and add local time."""
    samples = WeatherData.from_tables(spark, data_dir).samples(
        PREJOINED_PREFIX + measure
    )
    return samples.select("city", "country", "utc_time", "local_time", "value")


def load_prejoined_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load descriptions that already include a time zone, and add local time."""
    samples = WeatherData.from_tables(spark, data_dir).samples(
        PREJOINED_PREFIX + DESCRIPTIONS_DATASET
    )
    return samples.selectExpr("city", "utc_time", "local_time", "value AS description")


def load_city_attributes(
    spark: SparkSession, data_dir: str, file_format: str = "avro"
) -> DataFrame:
    """Load the valid city entries the same way the batch application reads them from its input files."""
    return export_and_load(
        spark, data_dir, [CITIES_DATASET], file_format
    ).cities.entries


def scan_avro(
    spark: SparkSession, data_dir: str, name: str = "temperature"
) -> DataFrame:
    """Export a dataset to Avro and read its raw rows back by field name. The round trip must be lossless."""
    return export_and_load(spark, data_dir, [name], "avro").raw(name)


def load_raw_readings(
    spark: SparkSession, data_dir: str, name: str = DESCRIPTIONS_DATASET
) -> DataFrame:
    """Export a dataset to CSV and read its raw rows back by column position. Empty fields are read as null."""
    return export_and_load(spark, data_dir, [name], "csv").raw(name)


def scan_dataset(
    spark: SparkSession, data_dir: str, name: str = "humidity"
) -> DataFrame:
    """Load the named dataset's readings from each input ``format``. All formats must yield the same rows."""
    readings_by_format = {
        fmt: export_and_load(spark, data_dir, [name], fmt).readings(name)
        for fmt in FORMATS
    }
    return union_with_label("format", readings_by_format)
