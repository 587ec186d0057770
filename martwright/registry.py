"""Registry of order data queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "cleansing",
    "customers",
    "marts",
    "models",
    "plans",
    "profiling",
    "quality",
    "sources",
    "streaming",
    "warehouse",
)


def all_queries() -> dict[str, Query]:
    """Discover the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""
    queries = {}
    for module in (
        importlib.import_module(f"martwright.{name}.queries") for name in PACKAGES
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries
