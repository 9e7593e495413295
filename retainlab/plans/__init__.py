"""Runnable retention jobs and the reference SQL that states what some of them return."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating the result of job ``name`` over the raw tables.

    The tables are expected as views named after them (``users``,
    ``daily_activity``, ...).  Used by tests to check the Spark plans.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
