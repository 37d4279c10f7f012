"""Reference SQL queries for validating job results against a second engine (DuckDB).

A job's query is the ``.sql`` file of the same name next to its code. It may reference the CTEs
defined in ``plans/inputs.sql``, and a ``$name`` placeholder expands to another job's query.
"""

import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Jobs with learned or approximate results have none."""
    return any(_PACKAGE_DIR.rglob(f"{job.__name__}.sql"))


def get_job_sql(job: Callable) -> str:
    """Return the job's SQL as one self-contained query over views named after the raw datasets."""
    return with_input_ctes(_expand_sql_template(job.__name__))


def with_input_ctes(query: str) -> str:
    """Make a query self-contained by prepending the CTEs for validated readings and enriched samples."""
    return f"{_expand_sql_template('inputs')}SELECT * FROM (\n{query}\n)"


def _expand_sql_template(name: str) -> str:
    (sql_file,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{_expand_sql_template(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
