"""Catalog of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from estatelake.plans import (
    features,
    history,
    ingestion,
    linking,
    market,
    monitoring,
    pricing,
    registry,
    search,
    streams,
)

QUERY_MODULES = (
    ingestion,
    history,
    registry,
    features,
    market,
    monitoring,
    linking,
    search,
    pricing,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
