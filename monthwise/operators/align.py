"""Align monthly series without shuffling the larger side by month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from monthwise.functions.binding import let
from monthwise.functions.months import month_number
from monthwise.functions.statistics import relative_change


def align_monthly(
    df: DataFrame, single_series: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join any number of series to a single series, such as the rate, on ``ym``.

    ``single_series`` must have at most one row per date. Its size is therefore bounded by the date
    range regardless of data volume, so it is safe to broadcast.
    """
    return df.join(broadcast(single_series), "ym", how)


def pack_timeline(
    monthly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    as_changes: bool = False,
) -> DataFrame:
    """Pack each series into one row, with an array slot for every month from its first to its last.

    After a join on the series key alone, rows on the other side can look up any month in constant
    time with ``timeline_value_at``, and that side keeps its partitioning. With ``as_changes``, the
    slots hold each month's ``period_return``, computed without a window function.
    """

    def build_timeline(entries: Column) -> Column:
        def pad_missing_months(entry: Column, index: Column) -> Column:
            prev = get(entries, index - 1)
            n_missing = coalesce(entry["month"] - prev["month"] - 1, lit(0))
            slot = (
                relative_change(entry[value_col], prev[value_col])
                if as_changes
                else entry[value_col]
            )
            return concat(
                array_repeat(lit(None).cast("double"), n_missing), array(slot)
            )

        return struct(
            entries[0]["month"].alias("first_month"),
            flatten(transform(entries, pad_missing_months)).alias("slots"),
        )

    entries = sort_array(
        collect_list(struct(month_number("ym").alias("month"), value_col))
    )
    # Repartition first: raw rows are much cheaper to shuffle than map-side single-month lists.
    return (
        monthly.repartition(*keys)
        .groupBy(*keys)
        .agg(let(entries, build_timeline).alias(alias))
    )


def timeline_value_at(timeline_col: str, month: Column) -> Column:
    """Return a packed timeline's value at a ``month_number``, or null if it is missing."""
    return get(col(timeline_col)["slots"], month - col(timeline_col)["first_month"])


def timeline_value_as_of(timeline_col: str, month: Column) -> Column:
    """Return a packed timeline's latest non-null value as of a ``month_number``, or null."""
    n_slots = greatest(month - col(timeline_col)["first_month"] + 1, lit(0))
    history = array_compact(F.slice(col(timeline_col)["slots"], 1, n_slots))
    return coalesce(
        timeline_value_at(timeline_col, month), try_element_at(history, lit(-1))
    )
