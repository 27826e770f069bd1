"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartwright.queries import (
    catalog,
    charts,
    facts,
    files,
    networks,
    quality,
    repair,
    reports,
    streams,
)

MODULES = (
    files,
    catalog,
    facts,
    repair,
    quality,
    charts,
    reports,
    streams,
    networks,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
