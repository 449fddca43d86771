"""Hand-written SQL statements of what each report returns, for cross-checking.

Each ``sql/<report>.sql`` file states the report's result in plain SQL over
the raw tables (registered as views under their table names). The
statements spell out the definitions literally, join fan-out included, so
they are an independent check of the Spark plans, which compute the same
results by other routes. They run on any SQL engine with DuckDB-style
date functions; the test suite runs them with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    """The SQL statement for report ``name``."""
    return resources.files("ledgerline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
