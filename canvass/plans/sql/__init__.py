"""DuckDB statements stating what each report returns.

Each ``<report>.sql`` file here computes the same rows as the Spark report of
that name, written independently in plain SQL over views named after the
tables (``responses``, ``upload_lines``, ``codebook``).  The test suite runs
both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The SQL statement for report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
