"""Registry of built-in queries. Each takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilake.detections import queries as detections
from vigilake.intel import queries as intel
from vigilake.logs import queries as logs
from vigilake.models import queries as models
from vigilake.plans import queries as plans
from vigilake.records import queries as records
from vigilake.sources import queries as sources
from vigilake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            sources,
            logs,
            intel,
            records,
            plans,
            detections,
            streaming,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }
