"""Registry of the queries in all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
PACKAGES = (
    "sources",
    "profiling",
    "cleaning",
    "quality",
    "warehouse",
    "plans",
    "catalog",
    "reports",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
