"""DuckDB reference queries that define each job's expected output independently of the Spark code.

A job's query is stored as ``sql/<job name>.sql`` in the job's package. It can reference the lake tables by name
and the CTEs in ``shared_terms.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's runnable reference query, or None for sketches, samples and models, which SQL cannot reproduce."""
    sql_path = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Wrap a query so that it can reference the shared CTEs."""
    ctes = (files(__package__) / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
