"""End-to-end batch jobs.  Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``sql/<job>.sql`` holds, for most jobs, an independent statement of the job's result in
plain SQL over the input tables (as DuckDB runs it).  The tests compare every job with its
statement; jobs with estimated results (sketches) have none.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def result_sql(job: str) -> str:
    """The SQL statement of ``job``'s expected result."""
    with open(os.path.join(_SQL_DIR, f"{job}.sql"), encoding="utf-8") as fh:
        return fh.read()


def result_sql_all() -> dict[str, str]:
    """Every job that has a SQL statement, mapped to it."""
    return {
        f[: -len(".sql")]: result_sql(f[: -len(".sql")])
        for f in sorted(os.listdir(_SQL_DIR))
        if f.endswith(".sql")
    }
