"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wavewarden.queries import (
    drift,
    evaluation,
    features,
    feed,
    loading,
    models,
    profiling,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (loading, profiling, features, models, evaluation, drift, feed)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
