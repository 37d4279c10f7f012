"""Read and write CSV files, resolving columns by position.

A dataset's header is the first line of its first file in name order. Every line equal to it is dropped,
wherever it appears, and all other lines are data. Concatenated files and files without a header
therefore neither gain nor lose rows.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally.sources.filesystem import exists, create_marker, publishing

# Marker file indicating that a dataset has line breaks inside quoted fields.
MULTILINE_MARKER = "_MULTILINE"

# RFC 4180 quoting, with whitespace preserved.
_DIALECT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def read_csv(
    spark: SparkSession, path: str, fields: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the leading columns of CSV files as strings, with support for quoted fields.

    Extra columns are ignored; missing and empty ones are null. With ``multiline``, or if the dataset has the
    multiline marker, quoted fields may contain line breaks, at the cost of making the files non-splittable.
    """
    multiline = multiline or exists(spark, f"{path}/{MULTILINE_MARKER}")
    schema = ", ".join(f"`{name}` string" for name in fields)
    options = {**_DIALECT_OPTIONS, "multiLine": multiline, "recursiveFileLookup": True}
    return _read_without_header(spark.read.schema(schema).options(**options).csv, path)


def read_data_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the text files under a path into a ``line`` column, dropping headers and keeping blank lines.

    Lines are split on ``line_end``, or by default on any standard line separator.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, **({"lineSep": line_end} if line_end else {})
    )
    return _read_without_header(reader.text, path).toDF("line")


def _read_without_header(read_fn: Callable[[str], DataFrame], path: str) -> DataFrame:
    df = read_fn(path)
    for file in sorted(map(unquote, df.inputFiles()), key=_path_sort_key):
        header = (
            read_fn(_escape_wildcards(file))
            .filter("_metadata.file_block_start = 0")
            .first()
        )
        if header is not None:
            is_header = F.lit(True)
            for name, header_value in zip(df.columns, header):
                is_header &= F.col(name).eqNullSafe(header_value)
            return df.filter(~is_header)
    return df


def _path_sort_key(file: str) -> list[str]:
    """Return a key that sorts paths segment by segment, URL-decoding partition folder names."""
    return [
        unquote(segment) if "=" in segment else segment for segment in file.split("/")
    ]


def _escape_wildcards(file: str) -> str:
    return "".join(
        f"\\{character}" if character in "\\{}[]*?" else character for character in file
    )


def split_unquoted(line_col: str, num_fields: int) -> Column:
    """Split ``line_col`` on every comma and return the first ``num_fields`` fields, or null if there are fewer.

    Trailing empty fields are not counted. Quotes and spaces are treated as literal characters.
    """
    fields = F.split(
        F.expr(f"trim(TRAILING ',' FROM `{line_col}`)"), ",", num_fields + 1
    )
    return F.when(F.size(fields) >= num_fields, F.slice(fields, 1, num_fields))


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write the DataFrame as CSV with a header, quoting fields as needed and replacing any existing data.

    If any field contains a line break, a marker file is added so that readers enable multiline parsing.
    """
    row_text = F.concat_ws(
        "", *[name for name, dtype in df.dtypes if dtype == "string"]
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias("broken"),
    )
    with publishing(df.sparkSession, path) as staging_path:
        observed_df.write.options(
            **_DIALECT_OPTIONS, **(_GZIP_OPTIONS if gzip else {}), header=True
        ).csv(staging_path)
        if observation.get["broken"]:
            create_marker(df.sparkSession, f"{staging_path}/{MULTILINE_MARKER}")
