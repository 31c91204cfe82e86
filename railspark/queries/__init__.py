"""Query entry points. Each takes a SparkSession and a folder of tables and returns a DataFrame.

Queries that modify tables write to a new store under the shared checkpoint directory and leave
their input unchanged. To keep a store and resume from it, call `railspark.jobs` directly.

`sql/` contains DuckDB versions of most queries, which the tests use as an independent reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "inputs"
    ]
    modules = [import_module(f"{__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the given query."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
