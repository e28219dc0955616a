"""Deduplicate overlapping deliveries, keeping the latest values.

Each rule is a ``max`` over a struct. Unlike a ranking window, this allows map-side aggregation, so
even a heavily skewed series shuffles only one row per key per task. The result is independent of
row order, duplicates and batch boundaries, so it also works for streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, last_day, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest ``order_cols`` tuple for each key, comparing columns left to right."""
    max_per_key = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_best"))
    return max_per_key.select("*", "_best.*").drop("_best")


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version_col: str, value_col: str
) -> DataFrame:
    """Keep the highest version (delivery number) for each key, breaking ties by greatest value."""
    return greatest_per_key(df, keys, [version_col, value_col])


def resample_month_end(
    df: DataFrame, keys: Sequence[str], date_col: str, version_col: str, value_col: str
) -> DataFrame:
    """Return the latest non-null value per series and month, with its date and version.

    Rows are ranked by date, then version. ``period_date`` is the month's last calendar day, even
    for an incomplete month, so that a later run overwrites the provisional value on the same key.
    """
    month_end = last_day(date_col).alias("period_date")
    non_null = df.filter(isnotnull(value_col))
    return greatest_per_key(
        non_null, [*keys, month_end], [date_col, version_col, value_col]
    )
