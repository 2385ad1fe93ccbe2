"""Predefined queries over a marketplace extract, each a function of ``(spark, data_dir)``.

A query runs the library's jobs and operators over full tables and writes any output tables to a new temporary
lakehouse. If its result can be expressed in SQL, a ``*_SQL`` constant next to the query provides an independent
DuckDB reference implementation, and the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name: the public functions of this package's modules, excluding helper modules."""
    module_names = {module.name for module in pkgutil.iter_modules(__path__)} - {
        "inputs",
        "duckdb_views",
    }
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{name}") for name in sorted(module_names)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
