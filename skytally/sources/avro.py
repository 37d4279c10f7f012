"""Read and write Avro container files, resolving fields by name."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.parsing import float_to_string
from skytally.operators.columns import with_columns_no_inline
from skytally.sources.filesystem import publishing

# Spark 4 ships this class, but registers the short name "avro" only with an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_VALUE_TYPES = ("string", "int", "long", "float", "double")


def read_avro(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the given fields as strings from all Avro files under a path.

    Files may order their fields differently, have extra fields, and store ``value`` as a string or any
    numeric type. Avro resolves each file against one reader schema, so all are read in a single scan.
    Fields missing from a file are null.
    """
    reader_fields = [
        {
            "name": name,
            "type": ["null", *(_VALUE_TYPES if name == "value" else ["string"])],
            "default": None,
        }
        for name in fields
    ]
    reader_schema = json.dumps(
        {"type": "record", "name": "topLevelRecord", "fields": reader_fields}
    )
    df = (
        spark.read.format(AVRO_FORMAT)
        .options(avroSchema=reader_schema, recursiveFileLookup=True)
        .load(path)
    )
    if "value" not in fields:
        return df
    return with_columns_no_inline(df, {"value": _union_as_text(F.col("value"))}).select(
        *fields
    )


def _union_as_text(union_col: Column) -> Column:
    members = {
        avro_type: union_col[f"member{index}"]
        for index, avro_type in enumerate(_VALUE_TYPES)
    }
    float_member = members.pop("float")
    string_cols = [member.cast("string") for member in members.values()]
    return F.coalesce(*string_cols, float_to_string(float_member))


def write_avro(df: DataFrame, path: str) -> None:
    """Write the DataFrame as an Avro dataset, replacing any existing data."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.format(AVRO_FORMAT).save(staging_path)
