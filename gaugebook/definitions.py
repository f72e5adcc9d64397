"""Reference queries for the jobs, in plain, unoptimized DuckDB SQL. Tests compare each job's output against them.

A job's query lives in ``sql/<job>.sql`` next to its module. It reads tables through views of the same name,
may use the shared CTEs in ``terms.sql``, and assumes the job's default parameters.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("terms.sql")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a complete statement."""
    return f"{_SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_path.read_text()) if sql_path.exists() else None
