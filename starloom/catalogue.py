"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet input tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.queries",
    "plans.rules",
    "plans.storage_steps",
    "landing.queries",
    "incremental.queries",
    "streaming.queries",
    "upkeep.queries",
    "quality.queries",
    "identity.queries",
    "monitoring.queries",
    "reports.queries",
    "estimates.queries",
    "models.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"starloom.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
