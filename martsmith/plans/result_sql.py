"""Plain-SQL statements of what some queries return.

Each ``sql/<query>.sql`` file restates a query's result in ANSI-style SQL
over the raw tables registered as views under their own names.  They are an
independent second implementation used to test the Spark plans (for
example with DuckDB); the library never executes them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    return resources.files("martsmith.plans").joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files("martsmith.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def all_result_sql() -> dict[str, str]:
    return {name: result_sql(name) for name in result_sql_names()}
