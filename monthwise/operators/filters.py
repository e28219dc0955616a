"""Row filters that support predicate pushdown."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, last_day, lit

from monthwise.functions.months import month_key, shift_months
from monthwise.operators.skew import salted_join

Bounds = Literal["exact", "whole_months", "month_starts"]
SeriesList = DataFrame | Collection[str] | None


def within(
    day: str, start: date | str | None, end: date | str | None, bounds: Bounds = "exact"
) -> Column:
    """Build a predicate for ``day`` being in an inclusive date range. A null bound matches nothing.

    ``exact`` compares dates as given, so a range ending on the first of a month excludes that
    month's month-end prices. ``whole_months`` keeps every month that overlaps the range, and
    ``month_starts`` every month whose first day is in it. Only the literals are adjusted; the
    column is left as is so that Parquet can skip row groups.
    """
    lower = lit(start).cast("date")
    upper = lit(end).cast("date")
    if bounds == "whole_months":
        lower, upper = month_key(lower), last_day(upper)
    elif bounds == "month_starts":
        lower = shift_months(date_sub(lower, 1), 1)
        upper = last_day(upper)
    elif bounds != "exact":
        raise ValueError(
            f"bounds must be exact, whole_months or month_starts, not {bounds!r}"
        )
    return col(day).between(lower, upper)


def filter_period(
    df: DataFrame,
    start: date | str | None,
    end: date | str | None,
    bounds: Bounds = "exact",
    day: str = "period_date",
) -> DataFrame:
    """Filter rows to a date range, as defined by ``within``."""
    return df.filter(within(day, start, end, bounds))


def filter_series(
    df: DataFrame, key: str, series_ids: SeriesList, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Filter to ``series_ids``: a list, a DataFrame with the column ``key``, or None for all.

    A raw feed can have unbounded rows per series, so pass ``spread_by`` columns to salt the join.
    """
    if series_ids is None:
        return df
    if isinstance(series_ids, DataFrame) and spread_by:
        matched = salted_join(df, series_ids.select(key), [key], spread_by, "left_semi")
        return matched.select(df.columns)
    if isinstance(series_ids, DataFrame):
        return df.join(series_ids.select(key), key, "left_semi").select(df.columns)
    return df.filter(
        col(key).isin([series_ids] if isinstance(series_ids, str) else list(series_ids))
    )
