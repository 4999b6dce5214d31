"""Reference SQL implementations of the reports, in the DuckDB dialect.

The queries are stored in the ``sql`` directory next to each report's code. They are written for clarity
rather than scale, and are used to validate a report on a small extract of the tables.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load the SQL query ``name`` from a subpackage such as ``analytics``."""
    return (files(f"tidebook.{package}") / "sql" / f"{name}.sql").read_text()
