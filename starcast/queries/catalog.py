"""Look up the built-in queries by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import starcast.queries

Query = Callable[[SparkSession, str], DataFrame]

_NON_QUERY_MODULES = {"catalog", "inputs", "sql"}


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(starcast.queries.__path__):
        if module_info.name not in _NON_QUERY_MODULES:
            module = importlib.import_module(f"starcast.queries.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
