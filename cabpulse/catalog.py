"""Discovery and lookup of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cabpulse.analytics import queries as reports
from cabpulse.models import queries as models
from cabpulse.plans import queries as jobs
from cabpulse.streaming import queries as streams

QueryFunction = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, QueryFunction]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, QueryFunction]:
    """Return all queries in the package, keyed by name."""
    return {
        name: query
        for module in (jobs, reports, streams, models)
        for name, query in discover_queries(module).items()
    }
