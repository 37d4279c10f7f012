"""Helpers for building small test archives and comparing results."""

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import skytally
from skytally.session import MAX_GROUP_ROWS_KEY
from skytally.sources.layouts import LAYOUTS
from skytally.sql_definitions import get_job_sql

# Use a time zone with DST; results must not depend on the session time zone.
SESSION_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}

# Lower the thresholds so that small tables exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS_KEY: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def discover_jobs() -> list[Callable]:
    """Return every public library function whose only required parameters are `spark` and `data_dir`."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(skytally.__path__, "skytally.")
    ]
    functions = [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
    return [
        function
        for function in functions
        if _required_parameters(function) == ["spark", "data_dir"]
    ]


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def write_archive(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to an archive and return its path. All other datasets are written empty."""
    for name in {*LAYOUTS, *tables}:
        write_raw_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_raw_file(path: Path, dataset: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the dataset's schema."""
    fields = [field.split() for field in LAYOUTS[dataset].schema.split(",")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query against an archive in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in LAYOUTS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float fields first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = [
            (index, field)
            for index, field in enumerate(row)
            if not isinstance(field, float | None)
        ]
        return exact_fields, [
            (index, round(field, 7))
            for index, field in enumerate(row)
            if isinstance(field, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has exactly the expected rows in any order, comparing floats within `tolerance`."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _rows_approx_equal(
            left, right, tolerance
        ), f"Found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _rows_approx_equal(left: tuple, right: tuple, tolerance: float) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> int:
    """Assert that the job's columns and rows match its reference SQL, and return the row count."""
    columns, expected = run_sql(data_dir, get_job_sql(job))
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its Parquet scans output after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
