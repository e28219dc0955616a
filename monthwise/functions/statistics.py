"""Relative change, compounding and correlation. Degenerate series return null and never raise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    product,
    stddev_pop,
    try_divide,
    when,
)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is null or zero."""
    return try_divide(value, base) - 1


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether there is more than one distinct value.

    Variance is unreliable here because merging partial aggregates adds floating-point error.
    """
    return F.min(value) < F.max(value)


def compound_returns(returns: Column, periods: int | None = None) -> Column:
    """Aggregate: compound the non-null ``returns`` into a total return.

    If ``periods`` is set, the result is null unless there are exactly that many non-null returns.
    Uses a product rather than a sum of logarithms to support returns of -100% and below.
    """
    total_return = product(1 + returns) - 1
    return (
        total_return
        if periods is None
        else when(count(returns) == periods, total_return)
    )


def pearson(x: str, y: str, min_pairs: int = 2) -> Column:
    """Aggregate: compute the Pearson correlation over rows where both values are non-null.

    Returns null with fewer than ``min_pairs`` such rows or a constant column. The built-in ``corr``
    raises on constant input in ANSI mode, so one flat ticker would fail the whole job.
    """
    paired_x = when(isnotnull(y), col(x))
    paired_y = when(isnotnull(x), col(y))
    return when(
        (count(paired_x) >= min_pairs)
        & is_non_constant(paired_x)
        & is_non_constant(paired_y),
        try_divide(covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)),
    )


def rolling_pearson(x: str, y: str, window: WindowSpec, min_pairs: int = 2) -> Column:
    """Compute ``pearson`` over a window frame. Both columns must be non-null.

    A frame is aggregated in a single pass, so a constant column has exactly zero variance here.
    """
    stddev_product = stddev_pop(x).over(window) * stddev_pop(y).over(window)
    correlation = try_divide(covar_pop(x, y).over(window), stddev_product)
    return when(count("*").over(window) >= min_pairs, correlation)
