"""Metrics over date windows of a time series stored in an array column.

The array size is bounded by the number of calendar dates. Many windows over one series can
therefore be evaluated together, without exploding to one row per window and month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from monthwise.functions.binding import let
from monthwise.functions.months import month_key
from monthwise.functions.statistics import relative_change


def monthly_means_between(daily_totals: Column, start: Column, end: Column) -> Column:
    """Return ``(ym, mean)`` for each month with an entry in an inclusive window, oldest first.

    ``daily_totals`` is a sorted array of ``(day, total, n)``: the sum and count of each day's
    values. A null array is treated as empty, and a month without values has a null mean.
    """

    def aggregate_by_month(in_window: Column) -> Column:
        def get_month_key(idx: Column) -> Column:
            return month_key(get(in_window, idx).day)

        def aggregate_month(start_idx: Column, end_idx: Column) -> Column:
            def compute_mean(entries: Column) -> Column:
                return try_divide(_array_sum(entries.total), _array_sum(entries.n))

            entries = F.slice(
                in_window, start_idx + 1, coalesce(end_idx, size(in_window)) - start_idx
            )
            return struct(
                get_month_key(start_idx).alias("ym"),
                let(entries, compute_mean).alias("mean"),
            )

        month_starts = transform(
            in_window,
            lambda _, i: when(~get_month_key(i).eqNullSafe(get_month_key(i - 1)), i),
        )
        return let(
            array_compact(month_starts),
            lambda starts: transform(
                starts,
                lambda start_idx, i: aggregate_month(start_idx, get(starts, i + 1)),
            ),
        )

    in_window = F.filter(
        coalesce(daily_totals, array()), lambda entry: entry.day.between(start, end)
    )
    return let(in_window, aggregate_by_month)


def changes(monthly_means: Column) -> Column:
    """Map each ``ym`` to the relative change in its ``mean`` from the previous entry."""
    growth = transform(
        monthly_means,
        lambda month, i: relative_change(month.mean, get(monthly_means, i - 1).mean),
    )
    return map_from_arrays(monthly_means.ym, growth)


def compound_trailing_returns(returns: Column, periods: int) -> Column:
    """Compound the last ``periods`` non-null returns in an array; null if there are fewer."""

    def compound(trailing: Column) -> Column:
        product = aggregate(trailing, lit(1.0), lambda acc, x: acc * (1 + x))
        return when(size(trailing) == periods, product - 1)

    return let(F.slice(array_compact(returns), -periods, periods), compound)


def pearson_by_key(left_map: Column, right_map: Column, min_pairs: int) -> Column:
    """Correlate two maps over keys with non-null values in both, using ``pearson`` semantics."""

    def demean(values: Column) -> Column:
        mean = _array_sum(values) / size(values)
        return let(
            mean, lambda bound_mean: transform(values, lambda value: value - bound_mean)
        )

    def dot(left: Column, right: Column) -> Column:
        return _array_sum(zip_with(left, right, lambda x, y: x * y))

    def cosine_similarity(vectors: Column) -> Column:
        norm_product = sqrt(dot(vectors.x, vectors.x)) * sqrt(dot(vectors.y, vectors.y))
        return try_divide(dot(vectors.x, vectors.y), norm_product)

    def correlate(pairs: Column) -> Column:
        x, y = pairs.x, pairs.y
        both_non_constant = (array_min(x) < array_max(x)) & (
            array_min(y) < array_max(y)
        )
        vectors = struct(demean(x).alias("x"), demean(y).alias("y"))
        return when(
            (size(pairs) >= min_pairs) & both_non_constant,
            let(vectors, cosine_similarity),
        )

    def make_pair(_: Column, x: Column, y: Column) -> Column:
        return when(x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y")))

    return let(
        array_compact(map_values(map_zip_with(left_map, right_map, make_pair))),
        correlate,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
