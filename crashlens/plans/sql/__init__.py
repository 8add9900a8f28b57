"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file is plain ANSI-style SQL (tested with DuckDB) over the raw crash
extracts registered as views under their table names. The SQL follows the question
directly, with the plain inner and outer joins the Spark plans avoid, so comparing the
two checks the rewrites (semi-joins, pre-aggregated fan-out) as well as the semantics.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
