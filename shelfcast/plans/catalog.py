"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    accuracy,
    demand,
    features,
    forecasts,
    history,
    ingest,
    requests,
    streams,
    training,
)

_QUERY_MODULES = [
    ingest,
    history,
    features,
    requests,
    forecasts,
    accuracy,
    demand,
    training,
    streams,
]


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
