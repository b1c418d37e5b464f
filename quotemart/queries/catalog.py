"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemart.queries import (
    analysis,
    auditing,
    checking,
    fitting,
    live,
    loading,
    merging,
    models,
    publishing,
    reporting,
    serving,
)

QUERY_MODULES = (
    loading,
    models,
    merging,
    publishing,
    serving,
    checking,
    reporting,
    auditing,
    analysis,
    fitting,
    live,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
