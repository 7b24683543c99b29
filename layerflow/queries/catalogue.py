"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import layerflow.queries

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = {"catalogue", "fragments", "inputs"}


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in iter_modules(layerflow.queries.__path__):
        if module.name not in _SUPPORT_MODULES:
            queries.update(
                get_module_queries(import_module(f"layerflow.queries.{module.name}"))
            )
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
