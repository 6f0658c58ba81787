"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowsift.queries import (
    cleaning,
    devices,
    estimates,
    health,
    ingest,
    ocsf,
    security,
    traffic,
    triage,
)

_MODULES = (
    ingest,
    cleaning,
    ocsf,
    health,
    devices,
    traffic,
    security,
    triage,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
