"""Registry of built-in queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "sources", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and data folder and returns a DataFrame."""
    modules = [import_module(f"meterlake.{package}.queries") for package in _PACKAGES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
