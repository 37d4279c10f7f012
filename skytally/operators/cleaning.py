"""Validate raw rows and parse them into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.parsing import (
    finite_or_null,
    float_to_string,
    parse_decimal,
    parse_utc,
)
from skytally.operators.columns import with_columns_no_inline

ERROR_POLICIES = ("fail", "drop")


def validate_error_policy(on_error: str) -> None:
    """Raise ``ValueError`` unless the policy is one of :data:`ERROR_POLICIES`."""
    if on_error not in ERROR_POLICIES:
        raise ValueError(
            f"on_error must be one of {', '.join(ERROR_POLICIES)}, not {on_error!r}."
        )


def all_fields_non_empty(raw_df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or empty field."""
    conditions = [f"`{name}` IS NOT NULL" for name in raw_df.columns]
    conditions += [
        f"`{name}` <> ''" for name, dtype in raw_df.dtypes if dtype == "string"
    ]
    return F.expr(" AND ".join(conditions))


def filter_complete_rows(raw_df: DataFrame, on_error: str = "drop") -> DataFrame:
    """Return the rows with no null or empty field. Other rows are dropped or fail the job, per ``on_error``."""
    return _apply_error_policy(raw_df, all_fields_non_empty(raw_df), on_error)


def clean_readings(
    raw_df: DataFrame, numeric: bool, on_error: str = "drop"
) -> DataFrame:
    """Return the valid readings, with ``utc_time`` replacing ``datetime`` and, if numeric, ``value`` as a double.

    Rows with a null, empty or malformed field are dropped or fail the job, per ``on_error``.
    """
    value = F.col("number" if numeric else "value")
    is_valid = (
        all_fields_non_empty(raw_df) & F.isnotnull("utc_time") & value.isNotNull()
    )
    location_columns = [
        name for name in raw_df.columns if name not in ("datetime", "value")
    ]
    return _apply_error_policy(
        _parse_readings(raw_df, numeric), is_valid, on_error
    ).select(*location_columns, "utc_time", value.alias("value"))


def diagnose_readings(raw_df: DataFrame, numeric: bool) -> DataFrame:
    """Add ``utc_time``, ``number`` (if numeric) and ``fault``, the first failed check, to every raw row.

    ``fault`` is ``missing_field``, ``bad_datetime`` or ``bad_number``, or null for a valid row.
    """
    fault = F.when(~all_fields_non_empty(raw_df), "missing_field").when(
        F.col("utc_time").isNull(), "bad_datetime"
    )
    if numeric:
        fault = fault.when(F.col("number").isNull(), "bad_number")
    return _parse_readings(raw_df, numeric).withColumn("fault", fault)


def _parse_readings(raw_df: DataFrame, numeric: bool) -> DataFrame:
    utc_time = parse_utc(F.col("datetime"))
    if not numeric:
        return with_columns_no_inline(raw_df, {"utc_time": utc_time})
    number = _as_double(F.col("value"), dict(raw_df.dtypes)["value"])
    parsed = with_columns_no_inline(raw_df, {"utc_time": utc_time, "number": number})
    return parsed.withColumn("number", finite_or_null(F.col("number")))


def _as_double(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return parse_decimal(value)
    return (float_to_string(value) if dtype == "float" else value).cast("double")


def _apply_error_policy(df: DataFrame, is_valid: Column, on_error: str) -> DataFrame:
    validate_error_policy(on_error)
    if on_error == "drop":
        return df.filter(is_valid)
    failure = F.raise_error(
        F.concat(F.lit("Null, empty or malformed field in "), F.to_json(F.struct("*")))
    )
    # Route every column through the check, so that filter pushdown or column pruning cannot let a bad row skip it.
    return df.select(
        F.inline(F.when(is_valid, F.array(F.struct("*"))).otherwise(failure))
    )
