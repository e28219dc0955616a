"""Time-series transformations that operate on many series at once.

Every transformation expects at most one row per series and date. The date range then bounds the
size of each window partition or collected list, regardless of skew in the source feed.
Transformations over the same keys share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    col,
    collect_list,
    count,
    desc,
    first,
    isnotnull,
    map_from_entries,
    map_keys,
    max_by,
    product,
    struct,
    try_divide,
    try_element_at,
    when,
)

from monthwise.defaults import DELTA_MONTHS, MOMENTUM_HORIZONS
from monthwise.functions.months import month_key, month_number, shift_months
from monthwise.functions.statistics import compound_returns, relative_change
from monthwise.operators.skew import repartition_by_size

# Column metadata key that marks a table's bucketing column.
BUCKETED = "bucketed"


def repartition_by_series(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the series ``key``, unless the table is already bucketed by it."""
    return df if BUCKETED in df.schema[key].metadata else repartition_by_size(df, key)


def series_date_ranges(
    df: DataFrame, keys: Sequence[str], date_col: str = "period_date"
) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each series."""
    return df.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def series_window(keys: Sequence[str], date_col: Column | str) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def aggregate_monthly(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "period_date",
    **aggregates: Column,
) -> DataFrame:
    """Group by series and calendar month ``ym``, and compute the named aggregates."""
    return df.groupBy(*keys, month_key(date_col).alias("ym")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def period_return(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the relative change from the series' previous row, however old. Gaps are not filled."""
    previous = F.lag(value_col).over(series_window(keys, date_col))
    return df.withColumn(output_col, relative_change(col(value_col), previous))


def rebase_index(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    output_col: str,
    base: float = 100.0,
) -> DataFrame:
    """Add an index rebased to ``base`` at each series' first row, along with its ``base_date``.

    The index is null for a series whose first value is zero.
    """
    window = series_window(keys, date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "base_date": first(date_col).over(window),
            output_col: try_divide(col(value_col), first(value_col).over(window))
            * base,
        }
    )


def latest_value(date_col: str, value_col: str) -> Column:
    """Return an aggregate expression for the most recent non-null value."""
    return max_by(value_col, when(isnotnull(value_col), col(date_col)))


def calendar_deltas(
    monthly_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lags: Sequence[int] = DELTA_MONTHS,
) -> DataFrame:
    """Return each series' ``latest_month``, ``latest_value`` and one ``delta_<n>m`` per lag."""
    history_df = monthly_df.groupBy(*keys).agg(
        collect_history(value_col).alias("history")
    )
    return history_df.select(*keys, *delta_columns(col("history"), lags))


def collect_history(value_col: str) -> Column:
    """Return an aggregate expression that collects non-null values into a map keyed by month."""
    return map_from_entries(
        collect_list(when(isnotnull(value_col), struct("ym", value_col)))
    )


def delta_columns(history: Column, lags: Sequence[int] = DELTA_MONTHS) -> list[Column]:
    """Build the ``calendar_deltas`` columns from a month-to-value map.

    Lags are exact calendar months. A delta is null if the lagged month is missing, since using a
    neighbouring month would misreport a longer-period change as a monthly or yearly one.
    """
    latest_month = array_max(map_keys(history))

    def value_at_lag(months_back: int) -> Column:
        return try_element_at(history, shift_months(latest_month, -months_back))

    return [
        latest_month.alias("latest_month"),
        value_at_lag(0).alias("latest_value"),
        *((value_at_lag(0) - value_at_lag(lag)).alias(f"delta_{lag}m") for lag in lags),
    ]


def with_recency_rank(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add ``recency``, which ranks each series' non-null values from newest (1) to oldest."""
    window = series_window(keys, date_col)
    full = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prior = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(
        "recency", count(value_col).over(full) - count(value_col).over(prior)
    )


def trailing_return(value_col: str, periods: int) -> Column:
    """Return an aggregate expression that compounds the last ``periods`` returns.

    Requires the ``recency`` column from ``with_recency_rank``. Date gaps are ignored. The result is
    null if there are fewer than ``periods`` returns or if ``periods`` is not positive.
    """
    return compound_returns(when(col("recency") <= periods, col(value_col)), periods)


def momentum_aggregates(
    value_col: str, prefix: str, horizons: Sequence[int] = MOMENTUM_HORIZONS
) -> list[Column]:
    """Return one ``trailing_return`` expression per horizon, aliased ``<prefix>_<n>m``."""
    return [trailing_return(value_col, n).alias(f"{prefix}_{n}m") for n in horizons]


def momentum(
    monthly_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    prefix: str = "return",
    horizons: Sequence[int] = MOMENTUM_HORIZONS,
) -> DataFrame:
    """Compute ``momentum_aggregates``, returning one row per series."""
    ranked_df = with_recency_rank(monthly_df, keys, "ym", value_col)
    return ranked_df.groupBy(*keys).agg(
        *momentum_aggregates(value_col, prefix, horizons)
    )


def rolling_momentum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizons: Sequence[int] = MOMENTUM_HORIZONS,
) -> DataFrame:
    """Compute the trailing ``return_<n>m`` as of each month with a non-null return."""
    window = series_window(keys, "ym")

    def rolling_return(n: int) -> Column:
        compounded = product(1 + col(value_col)).over(window.rowsBetween(1 - n, 0)) - 1
        return when(F.row_number().over(window) >= n, compounded)

    returns_df = df.filter(isnotnull(value_col))
    return returns_df.withColumns({f"return_{n}m": rolling_return(n) for n in horizons})


def head_per_series(
    df: DataFrame, keys: Sequence[str], date_col: str, n: int
) -> DataFrame:
    """Return the ``n`` oldest rows of each series, with ``place`` 1 for the oldest."""
    return top_per_group(df, keys, [asc(date_col)], n)


def tail_per_series(
    df: DataFrame, keys: Sequence[str], date_col: str, n: int
) -> DataFrame:
    """Return the ``n`` newest rows of each series, with ``place`` 1 for the newest."""
    return top_per_group(df, keys, [desc(date_col)], n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``place``.

    Spark applies the limit map-side before the shuffle, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def month_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per run of consecutive missing months between two observed months."""
    lagged_df = df.withColumn(
        "before", F.lag(date_col).over(series_window(keys, date_col))
    )
    return lagged_df.select(
        *keys,
        shift_months("before", 1).alias("gap_start"),
        shift_months(date_col, -1).alias("gap_end"),
        (month_number(date_col) - month_number("before") - 1).alias("n_months"),
    ).filter(col("n_months") > 0)
