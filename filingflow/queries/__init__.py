"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job write its outputs to scratch space, then read them back and return them.
Each ``<topic>_sql`` module holds equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "feeds",
    "archives",
    "mirror",
    "catalog",
    "filings",
    "lookups",
    "facts",
    "financials",
    "concepts",
    "documents",
    "downloads",
    "relations",
    "models",
    "streams",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
