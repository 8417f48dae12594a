"""Complete jobs: each reads a data folder and returns a report DataFrame.

Many jobs have a DuckDB statement beside them (``<job name>.sql``) that states
the same result in plain SQL over the raw tables, at the default reporting
instant.  The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """The plain-SQL statement of job ``name`` (DuckDB dialect)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
