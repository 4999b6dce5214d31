"""Predefined queries. Each takes a SparkSession and a folder of tables (see ``Backup``) and returns a DataFrame.

The queries in ``jobs`` and ``live`` run a job to completion against a new store in the shared scratch space and
return its output. The input folder is never modified.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidebook.queries import jobs, live, raw, reports


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (jobs, live, raw, reports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
