"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadtrail.plans import (
    archives,
    comments,
    communities,
    conversations,
    graphs,
    models,
    network,
    store,
    streams,
    threads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    archives,
    comments,
    conversations,
    threads,
    store,
    graphs,
    communities,
    network,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
