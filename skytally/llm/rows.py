"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> dict[str, Column]:
    """Return the columns that identify and order documents: the id (nulls last), then a hash of the text."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        "digest": F.xxhash64("text"),
    }


def wrap_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct, so that they cannot collide with the added temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unwrap_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten ``row`` and add the result columns, replacing input columns of the same name (case-insensitive)."""
    columns = {}
    for name in df.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in result_columns else name] = F.col(
            "row"
        )[name]
    return df.select(
        *[column.alias(name) for name, column in (columns | result_columns).items()]
    )
