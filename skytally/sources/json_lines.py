"""JSON Lines datasets: folders of part files with one compact object per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import run_concurrently
from skytally.sources.filesystem import SUCCESS_MARKER_CONF, publishing


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``json`` column that matches the output of :func:`write_json_lines`."""
    return df.select(F.to_json(F.struct("*")).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite a dataset with the DataFrame. If the write fails, the existing data is left intact."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(**SUCCESS_MARKER_CONF).json(staging_path)


def write_all_json_lines(
    spark: SparkSession, datasets: Mapping[str, DataFrame], base_path: str
) -> None:
    """Write several datasets concurrently, each to ``{base_path}{name}``."""
    run_concurrently(
        spark, lambda name: write_json_lines(datasets[name], base_path + name), datasets
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset, failing on malformed records instead of parsing them as nulls."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def publish_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write a dataset and read it back."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, df.schema)


def publish_all_json_lines(
    spark: SparkSession, datasets: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Write several datasets concurrently and read each one back."""
    write_all_json_lines(spark, datasets, base_path)
    return {
        name: read_json_lines(spark, base_path + name, df.schema)
        for name, df in datasets.items()
    }
