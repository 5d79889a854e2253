"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from brewatlas.plans import (
    boundaries,
    cells,
    checkins,
    containment,
    elements,
    gazetteer,
    inference,
    polygons,
    rankings,
    rings,
    streams,
)

QUERY_MODULES = (
    rankings,
    elements,
    boundaries,
    rings,
    containment,
    cells,
    polygons,
    inference,
    gazetteer,
    checkins,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
