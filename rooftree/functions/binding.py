"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pinned(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters read instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a page once per reference. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(value))
