"""Raw CSV deliveries: unquoted ``datetime,city,value`` lines, in one folder per dataset."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.parsing import parse_utc
from skytally.operators.cleaning import diagnose_readings
from skytally.operators.columns import (
    union_by_name,
    union_with_label,
    with_columns_no_inline,
)
from skytally.session import run_concurrently
from skytally.sources.csv import read_data_lines, split_unquoted
from skytally.sources.datasets import read_dataset, write_dataset
from skytally.sources.filesystem import list_subfolders
from skytally.sources.layouts import DESCRIPTIONS_DATASET, LAYOUTS
from skytally.sources.tables import create_empty_df, publish_table, read_raw_table
from skytally.workspace import new_temp_path, resolve_output_folder

_FIELDS = LAYOUTS[DESCRIPTIONS_DATASET].fields
_SCAN_SCHEMA = f"dataset string, {LAYOUTS[DESCRIPTIONS_DATASET].schema}"
_LINES_PER_PART = 1_000_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def unpack_deliveries(csv_lines: DataFrame, folder: str) -> dict[str, str]:
    """Write archived lines back to text files and return the folder of each dataset.

    Each file becomes a folder of part files in line order, so that large files can be processed in parallel.
    Readers strip a byte order mark (BOM) at the start of a part file, so a first line that begins with a BOM
    is prefixed with a second one.
    """
    partition_cols = ["dataset", "file_name", "part"]
    line = F.col("line")
    lines_with_part = csv_lines.withColumn(
        "part", F.format_string("%013d", F.floor(F.col("line_no") / _LINES_PER_PART))
    )
    is_first_line = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    escaped_line = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    sorted_lines = lines_with_part.withColumn(
        "line", escaped_line.otherwise(line)
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).text(folder)
    subfolders = list_subfolders(csv_lines.sparkSession, folder)
    return {
        unquote(name.removeprefix("dataset=")): f"{folder.rstrip('/')}/{name}"
        for name in subfolders
    }


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read each data ``line`` of a dataset with its three fields as strings, all null if it has too few fields.

    Only a line feed terminates a line. Carriage returns are preserved as data.
    """
    lines = read_data_lines(spark, folder, line_end="\n")
    split_lines = with_columns_no_inline(
        lines, {"_fields": split_unquoted("line", len(_FIELDS))}
    )
    return split_lines.select(
        "line",
        *[F.col("_fields")[index].alias(name) for index, name in enumerate(_FIELDS)],
    )


def scan_deliveries(
    spark: SparkSession, folders: dict[str, str], quarantine_path: str
) -> DataFrame:
    """Read the raw readings of all datasets. Lines with too few fields are written to ``quarantine_path``."""
    deliveries = {
        dataset: read_delivery(spark, folder) for dataset, folder in folders.items()
    }
    if not deliveries:
        return create_empty_df(spark, _SCAN_SCHEMA)
    lines = union_with_label("dataset", deliveries)
    publish_table(
        lines.filter("value IS NULL").select("dataset", "line"), quarantine_path
    )
    return lines.filter("value IS NOT NULL").drop("line")


def convert_deliveries(
    spark: SparkSession, folders: dict[str, str], base_path: str
) -> DataFrame:
    """Load valid lines into the Avro datasets that the batch application reads, and return a load summary.

    Invalid lines are written to ``{base_path}quarantine/{dataset}`` with their rejection reason. The summary is
    computed from the Avro files and contains the count of ``readings`` and their time range per dataset and city.
    """

    def convert_dataset(dataset: str) -> None:
        lines = diagnose_readings(
            read_delivery(spark, folders[dataset]),
            numeric=dataset != DESCRIPTIONS_DATASET,
        )
        write_dataset(lines.filter("fault IS NULL"), base_path, dataset, "avro")
        rejected = lines.filter("fault IS NOT NULL").select(
            F.lit(dataset).alias("dataset"), "line", "fault"
        )
        publish_table(rejected, f"{base_path}quarantine/{quote(dataset, safe='')}")

    run_concurrently(spark, convert_dataset, folders)
    loaded_dfs = [
        read_dataset(spark, base_path, name, "avro").withColumn("dataset", F.lit(name))
        for name in folders
    ]
    utc_time = parse_utc(F.col("datetime"))
    return (
        union_by_name([create_empty_df(spark, _SCAN_SCHEMA), *loaded_dfs])
        .groupBy("dataset", "city")
        .agg(
            F.count("*").alias("readings"),
            F.min(utc_time).alias("first_time"),
            F.max(utc_time).alias("last_time"),
        )
    )


def scan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archived CSV deliveries as raw readings, excluding repeated headers and lines with too few fields."""
    quarantine_path = resolve_output_folder(spark, output_dir, "scanned") + "quarantine"
    return scan_deliveries(spark, _unpack_archive(spark, data_dir), quarantine_path)


def convert_csv_to_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the archived CSV deliveries to validated Avro datasets, and return a load summary."""
    return convert_deliveries(
        spark,
        _unpack_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "loaded"),
    )


def _unpack_archive(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return unpack_deliveries(
        read_raw_table(spark, data_dir, "csv_lines"), new_temp_path(spark, "deliveries")
    )
