"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from servicebay.queries import (
    changes,
    churn,
    cleaning,
    customers,
    demand,
    reports,
    runs,
    scores,
    streams,
    uploads,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            uploads,
            cleaning,
            demand,
            customers,
            churn,
            scores,
            reports,
            changes,
            streams,
            runs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
