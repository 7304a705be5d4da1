"""Registry of named queries, discovered from the public functions in each package's `queries` module.

Each query takes a SparkSession and a directory of input tables (see `schemas.INPUT_TABLES`) and returns a DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "feeds",
    "layers",
    "history",
    "quality",
    "analytics",
    "matching",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(f"jobstrata.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
