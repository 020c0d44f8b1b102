"""Query registry, built from the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "tariffs",
    "warehouse",
    "plans",
    "serving",
    "quality",
    "analytics",
    "duties",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes ``(spark, data_dir)`` plus optional parameters and returns a DataFrame."""
    modules = [import_module(f"quayledger.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
