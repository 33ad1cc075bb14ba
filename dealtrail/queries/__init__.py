"""Built-in queries. Each takes a SparkSession and a directory of raw Parquet tables.

Queries that write a table also take a ``target`` directory, which defaults to scratch space. Where
a query has a plain SQL equivalent, it is kept in ``sql/`` and the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from dealtrail.errors import NotFoundError

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "staging",
    "entities",
    "identity",
    "ads",
    "attribution",
    "marts",
    "features",
    "history",
    "quality",
    "learning",
    "builds",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find(name: str) -> Query:
    """Look up a built-in query by name."""
    queries = get_all_queries()
    if name not in queries:
        raise NotFoundError(
            f"there is no query named {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
