"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from feedledger.queries import (
    estimates,
    events,
    feed,
    ingestion,
    monitoring,
    publications,
    streams,
    updates,
)

QUERIES: dict[str, Callable] = {
    name: function
    for module in (
        ingestion,
        feed,
        updates,
        monitoring,
        publications,
        events,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
