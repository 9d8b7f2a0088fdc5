"""Discover the built-in jobs: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "incremental",
    "learning",
    "plans",
    "quality",
    "reports",
    "sinks",
    "sources",
    "streaming",
    "warehouse",
)


def discover_entry_points(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job functions in the given packages (default: all), keyed by name."""
    modules = [
        import_module(f"{__package__}.{name}.queries") for name in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
