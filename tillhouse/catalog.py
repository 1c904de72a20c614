"""Catalog of built-in queries, each a function of a SparkSession and a folder of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "jobs.queries",
    "quality.queries",
    "stores.queries",
    "promotions.queries",
    "products.queries",
    "streaming.queries",
    "estimates.queries",
    "models.queries",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"tillhouse.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
