"""Seasonal factors for monthly series, using the ratio-to-moving-average method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    median,
    month,
    try_divide,
    when,
)

from monthwise.functions.months import month_number
from monthwise.operators.series import series_window

MONTHS_PER_YEAR = 12
HALF_YEAR = 6


def ratio_to_centred_mean(keys: Sequence[str], value_col: str) -> Column:
    """Return the ratio of each value to its centred moving average over 13 calendar months.

    The first and last months get half weight, so every month of the year is weighted equally.
    The result is null unless all 13 values are positive.
    """
    window = series_window(keys, month_number("ym"))
    wide, narrow = (
        window.rangeBetween(-radius, radius) for radius in (HALF_YEAR, HALF_YEAR - 1)
    )
    mean = (F.sum(value_col).over(wide) + F.sum(value_col).over(narrow)) / (
        2 * MONTHS_PER_YEAR
    )
    is_complete = count_if(col(value_col) > 0).over(wide) == MONTHS_PER_YEAR + 1
    return when(is_complete, try_divide(col(value_col), mean))


def with_seasonal_factor(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``seasonal_factor`` for each row's month of the year.

    Expects one row per series and ``ym``. The factor is the median of that month's ratios across
    all years, which is robust to outliers such as strikes or downturns, normalised so that a
    series' twelve factors average 1. If any month of the year has no ratio, all factors for that
    series are null. Every window is partitioned by the series keys, so only one shuffle is needed.
    """
    by_month = Window.partitionBy(*keys, month("ym"))
    ratios_df = monthly_df.withColumn(
        "_ratio", ratio_to_centred_mean(keys, value_col)
    ).withColumns(
        {
            "_median": median("_ratio").over(by_month),
            "_first": F.min("ym").over(by_month),
        }
    )
    by_series = Window.partitionBy(*keys)
    month_median = when(col("ym") == col("_first"), col("_median"))
    complete = count(month_median).over(by_series) == MONTHS_PER_YEAR
    factor = when(
        complete, try_divide(col("_median"), avg(month_median).over(by_series))
    )
    return ratios_df.select(*monthly_df.columns, factor.alias("seasonal_factor"))
