"""Query registry. A query takes a SparkSession and the input data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "daybook.plans.queries",
    "daybook.sources.queries",
    "daybook.web.queries",
    "daybook.power.queries",
    "daybook.power.sections",
    "daybook.bank.queries",
    "daybook.bank.sections",
    "daybook.repos.queries",
    "daybook.repos.sections",
    "daybook.topics.queries",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions defined in the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and name[0] != "_"
        and function.__annotations__["return"] == "DataFrame"
    }
