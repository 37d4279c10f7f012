"""Reshaping helpers: evaluate columns once, nest and flatten structs, and union DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions once even if they are filtered on.

    The optimizer inlines a column's expression into every filter that references it, so a timestamp
    would be parsed again for each predicate. It does not do this for generator output, hence the
    one-element ``inline``. Filters on the other columns are still pushed down to the scan.
    """
    temp_aliases = {f"_once_{name}": name for name in columns}
    computed = F.struct(
        *[columns[name].alias(alias) for alias, name in temp_aliases.items()]
    )
    passthrough = [f"`{name}`" for name in df.columns if name not in columns]
    renamed = [f"`{alias}` AS `{name}`" for alias, name in temp_aliases.items()]
    return df.select("*", F.inline(F.array(computed))).selectExpr(
        *passthrough, *renamed
    )


def nest(df: DataFrame, structs: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Move flat columns into structs, specified as ``{struct_name: {field: column}}``."""
    source_columns = {
        column for fields in structs.values() for column in fields.values()
    }
    struct_columns = [
        F.struct(
            *[F.col(column).alias(field) for field, column in fields.items()]
        ).alias(struct_name)
        for struct_name, fields in structs.items()
    ]
    return df.select(
        *[name for name in df.columns if name not in source_columns], *struct_columns
    )


def unnest(df: DataFrame, structs: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Flatten structs into top-level columns. This is the inverse of :func:`nest`."""
    flat_columns = [
        F.col(struct_name)[field].alias(column)
        for struct_name, fields in structs.items()
        for field, column in fields.items()
    ]
    return df.select(
        *[name for name in df.columns if name not in structs], *flat_columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like :func:`union_by_name`, adding a leading column that names each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
