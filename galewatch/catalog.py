"""Registry of queries that can be run by name against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "galewatch.sources.queries",
    "galewatch.extraction.queries",
    "galewatch.layers.queries",
    "galewatch.warehouse.queries",
    "galewatch.warehouse.trials",
    "galewatch.reports.queries",
    "galewatch.dashboard.queries",
    "galewatch.quality.queries",
    "galewatch.forecasts.queries",
    "galewatch.models.queries",
)


def catalog() -> dict[str, Query]:
    """Return the public functions in `QUERY_MODULES` that take `data_dir`, keyed by name."""
    return {
        name: function
        for module in map(import_module, QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
