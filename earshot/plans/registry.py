"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot.plans import (
    audits,
    estimates,
    features,
    loading,
    models,
    sessions,
    skips,
    streams,
    updates,
)

QUERY_MODULES = (
    loading,
    audits,
    features,
    skips,
    sessions,
    estimates,
    models,
    updates,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
