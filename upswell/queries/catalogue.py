"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from upswell.queries import (
    estimates,
    jobs,
    marts,
    models,
    networks,
    reports,
    scoring,
    serving,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = discover_queries(
    marts, jobs, serving, scoring, reports, upkeep, estimates, networks, models
)
