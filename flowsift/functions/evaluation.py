"""Helpers that avoid evaluating expensive expressions more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` so downstream filters read the projected column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expressions, regardless of
    their cost. It does not push a filter below a generator whose output the filter references.
    """
    return F.explode(F.array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in several branches."""
    return F.transform(F.array(value), func)[0]
