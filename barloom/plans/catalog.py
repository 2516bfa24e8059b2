"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.plans import (
    audits,
    bars,
    broker,
    dashboard,
    derivatives,
    equities,
    learning,
    loading,
    streams,
)

QUERY_MODULES = (
    loading,
    broker,
    bars,
    dashboard,
    audits,
    equities,
    derivatives,
    learning,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
