"""Reference SQL (DuckDB dialect) stating what a query returns, where SQL can.

Each ``<query>.sql`` beside the query modules reads the input tables as views
named after them.  Tests run it and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text for ``name``, or None when the query has no exact SQL form."""
    path = resources.files("tabload.queries").joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("tabload.queries").iterdir()
        if p.name.endswith(".sql")
    )
