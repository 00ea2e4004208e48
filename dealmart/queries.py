"""Registry of built-in queries by name. Each takes a SparkSession and a folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dealmart.incremental import queries as incremental
from dealmart.learning import queries as learning
from dealmart.models import queries as models
from dealmart.plans import queries as plans
from dealmart.quality import queries as quality
from dealmart.reports import queries as reports


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from every package, keyed by name."""
    modules = (plans, models, quality, incremental, reports, learning)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
