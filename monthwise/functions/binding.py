"""Helpers that bind intermediate values in column expressions to avoid re-evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read the projected column without recomputing it.

    Predicate pushdown moves a filter below a plain projection and inlines the expression, which
    would parse every document twice. A filter on a generator's output cannot be pushed below it.
    """
    return explode(array(value))
