"""Levels and changes of the individual employment series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, try_divide, when

from monthwise.functions.months import shift_months
from monthwise.functions.statistics import relative_change
from monthwise.operators.seasons import with_seasonal_factor
from monthwise.operators.series import calendar_deltas, series_window, rebase_index
from monthwise.plans.panel import monthly_employment
from monthwise.schemas import SECTORS
from monthwise.sources.tables import Source, read_table


def employment_index(spark: SparkSession, source: Source) -> DataFrame:
    """Rebase each employment series to 100 at its first row to make the series comparable."""
    employment = read_table(spark, source, SECTORS)
    indexed = rebase_index(
        employment,
        ["sector_code"],
        "period_date",
        "employment_thousands",
        "employment_index",
    )
    return indexed.select("sector_code", "period_date", "base_date", "employment_index")


def employment_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each series' latest level with its month-over-month and year-over-year changes.

    The changes are in thousands of jobs, and are null if the exact comparison month is missing.
    """
    employment = monthly_employment(read_table(spark, source, SECTORS))
    return calendar_deltas(employment, ["sector_code"], "employment_thousands")


def employment_contractions(
    spark: SparkSession, source: Source, *, min_months: int = 6
) -> DataFrame:
    """Find periods when a series declined for at least ``min_months`` consecutive calendar months.

    ``peak_month`` is the last month before the decline, and ``change`` is the relative change from
    it to ``trough_month``. A missing month ends a contraction.
    """
    window = series_window(["sector_code"], "ym")
    level = col("employment_thousands")
    prev_level = lag("employment_thousands").over(window)
    is_decline = (level < prev_level) & (
        lag("ym").over(window) == shift_months("ym", -1)
    )
    return (
        monthly_employment(read_table(spark, source, SECTORS))
        .withColumn("is_peak", ~is_decline.eqNullSafe(True))
        .withColumn("peak_month", F.max(when(col("is_peak"), col("ym"))).over(window))
        .groupBy("sector_code", "peak_month")
        .agg(
            F.max("ym").alias("trough_month"),
            (count("*") - 1).alias("n_months"),
            relative_change(F.min(level), F.max(level)).alias("change"),
        )
        .filter(col("n_months") >= min_months)
    )


def seasonal_adjustment(spark: SparkSession, source: Source) -> DataFrame:
    """Seasonally adjust each employment series so that changes reflect underlying hiring.

    ``adjusted_thousands`` is the monthly mean divided by ``seasonal_factor``, including at either
    end of the series. Both are null if the series is too short or sparse to estimate a factor for
    every month.
    """
    employment = monthly_employment(read_table(spark, source, SECTORS))
    with_factors = with_seasonal_factor(
        employment, ["sector_code"], "employment_thousands"
    )
    adjusted = try_divide("employment_thousands", "seasonal_factor")
    return with_factors.withColumn("adjusted_thousands", adjusted)
