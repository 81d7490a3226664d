"""The ready-made queries of all packages, by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "models",
    "incremental",
    "history",
    "ingest",
    "quality",
    "dashboard",
    "analytics",
    "streaming",
    "learning",
    "loadtest",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's `queries` module. They take a data folder."""
    modules = [import_module(f"storemart.{package}.queries") for package in _PACKAGES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
