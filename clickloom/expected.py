"""Reference SQL queries for validating job output on small datasets with DuckDB.

Each query is in the ``sql`` directory next to its job. They favor readability over scalability, using the most
direct joins and window functions so that they stay independent of the Spark implementation. Their dates match
those in `clickloom.replays`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from clickloom import replays
from clickloom.jobs import JOBS

SHARED_DEFINITIONS = (
    Path(__file__).parent / "sources" / "sql" / "shared_definitions.sql"
)


def read_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Read the query called ``name`` (the job's name by default), or return None if it does not exist."""
    source_job = JOBS[job.__name__] if job.__module__ == replays.__name__ else job
    sql_path = (
        Path(inspect.getfile(source_job)).parent / "sql" / f"{name or job.__name__}.sql"
    )
    return sql_path.read_text() if sql_path.exists() else None


def build_expected_sql(job: Callable, name: str | None = None) -> str | None:
    """Prepend the shared definitions to the query from `read_job_sql`, so it can run against the source tables."""
    query = read_job_sql(job, name)
    return query and f"{SHARED_DEFINITIONS.read_text()}SELECT * FROM (\n{query})"
