"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``<job>.sql`` file states in plain SQL what the job of that name returns, the page
extractors included (HTML is read there with regular expressions, a second, independent
reading of the pages); the tests run it in DuckDB over the same Parquet tables and compare
the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every reference query by job name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
