"""Input datasets addressed by name and format, at ``{base}{format}/{name}.{format}``."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.avro import read_avro, write_avro
from skytally.sources.csv import read_csv, write_csv
from skytally.sources.layouts import (
    CITIES_DATASET,
    DESCRIPTIONS_DATASET,
    LAYOUTS,
    PREJOINED_PREFIX,
)

FORMATS = ("avro", "csv")


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is one of :data:`FORMATS`."""
    if file_format not in FORMATS:
        raise ValueError(
            f"The input format must be one of {', '.join(FORMATS)}, not {file_format!r}."
        )


def dataset_path(base_path: str, name: str, file_format: str) -> str:
    """Return a dataset's path. ``base_path`` is a plain prefix holding one layout, so pre-joined data reuses the same names."""
    check_format(file_format)
    stem = quote(name.removeprefix(PREJOINED_PREFIX), safe="")
    return f"{base_path}{file_format}/{stem}.{file_format}"


def read_dataset(
    spark: SparkSession,
    base_path: str,
    name: str,
    file_format: str,
    csv_multiline: bool = False,
) -> DataFrame:
    """Read a dataset's raw fields as strings, with the same column names for either format."""
    path = dataset_path(base_path, name, file_format)
    fields = _fields(name)
    if file_format == "csv":
        return read_csv(spark, path, fields, csv_multiline)
    return read_avro(spark, path, _stored_field_names(name)).toDF(*fields)


def write_dataset(
    raw_df: DataFrame,
    base_path: str,
    name: str,
    file_format: str,
    csv_gzip: bool = False,
) -> None:
    """Write raw rows to a dataset unchanged, replacing any existing data."""
    write_fn = partial(write_csv, gzip=csv_gzip) if file_format == "csv" else write_avro
    write_fn(
        raw_df.select(_fields(name)).toDF(*_stored_field_names(name)),
        dataset_path(base_path, name, file_format),
    )


def _fields(name: str) -> list[str]:
    """Return a dataset's field names. Unknown datasets default to the plain readings schema."""
    return LAYOUTS.get(name, LAYOUTS[DESCRIPTIONS_DATASET]).fields


def _stored_field_names(name: str) -> list[str]:
    """Return the field names as stored in the files, where the city table capitalizes its first field."""
    fields = _fields(name)
    return ["City", *fields[1:]] if name == CITIES_DATASET else fields
