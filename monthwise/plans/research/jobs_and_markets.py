"""Analyses of the relationship between employment and returns over time, by lag and by sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
)

from monthwise.defaults import MIN_JOBS_PAIRS
from monthwise.functions.months import month_number, shift_months
from monthwise.functions.statistics import rolling_pearson, share
from monthwise.operators.align import timeline_value_as_of, timeline_value_at
from monthwise.operators.reshape import union_all
from monthwise.operators.series import series_window
from monthwise.plans.dashboard.correlations import jobs_corr
from monthwise.plans.panel import (
    Panel,
    monthly_employment,
    monthly_prices,
    monthly_returns,
)
from monthwise.schemas import EQUITIES, SECTORS
from monthwise.sources.tables import Source


def rolling_jobs_correlation(
    spark: SparkSession, source: Source, *, n_months: int = 36
) -> DataFrame:
    """Compute each fund's jobs correlation over a trailing window of ``n_months`` calendar months.

    This shows whether the correlation between a fund and its sector is stable over time.
    """
    pairs = Panel(spark, source).jobs_pairs().withColumn("month", month_number("ym"))
    window = series_window(["ticker"], "month").rangeBetween(1 - n_months, 0)
    return pairs.select(
        "ticker",
        "ym",
        count("*").over(window).alias("n_pairs"),
        rolling_pearson("monthly_return", "growth", window, MIN_JOBS_PAIRS).alias(
            "jobs_corr"
        ),
    )


def lead_lag_correlation(
    spark: SparkSession, source: Source, *, max_shift: int = 12
) -> DataFrame:
    """Compute each fund's jobs correlation at leads and lags of up to ``max_shift`` months.

    A positive shift means that returns lead employment growth. Shifted values are looked up in the
    sector timeline within the fund's existing partition, so they add no shuffle volume.
    """
    panel = Panel(spark, source)
    shifts = explode(sequence(lit(-max_shift), lit(max_shift)))
    is_complete_pair = isnotnull("monthly_return") & isnotnull("growth")
    return (
        panel.with_sector_timeline(monthly_prices(panel.rows(EQUITIES)), "growth")
        .withColumn("month", month_number("ym"))
        .withColumn("shift_months", shifts)
        .withColumn(
            "growth", timeline_value_at("timeline", col("month") + col("shift_months"))
        )
        .groupBy("ticker", "shift_months")
        .agg(count_if(is_complete_pair).alias("n_pairs"), jobs_corr())
    )


def sector_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the equal-weighted fund return, employment and growth per sector and month.

    A month is included if any of the sector's funds has a return, even if employment is missing.
    """
    panel = Panel(spark, source)
    return (
        panel.with_sector_name(panel.fund_returns())
        .groupBy("sector_name", "ym")
        .agg(count("*").alias("n_funds"), avg("monthly_return").alias("mean_return"))
        .join(panel.sector_months(), ["sector_name", "ym"], "left")
    )


def market_and_jobs_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly share of funds with a positive return and of employment series that grew.

    Funds and series are equally weighted regardless of size. A series is counted only if it also
    has data for the previous calendar month.
    """
    panel = Panel(spark, source)
    funds = panel.fund_returns().select(
        "ym", (col("monthly_return") > 0).alias("fund_up")
    )

    window = series_window(["sector_code"], "ym")
    is_consecutive = lag("ym").over(window) == shift_months("ym", -1)
    is_increase = col("employment_thousands") > lag("employment_thousands").over(window)
    sectors = (
        monthly_employment(panel.rows(SECTORS))
        .select("ym", when(is_consecutive, is_increase).alias("sector_up"))
        .filter(isnotnull("sector_up"))
    )
    return (
        union_all([funds, sectors])
        .groupBy("ym")
        .agg(
            count("fund_up").alias("n_funds"),
            share(col("fund_up")).alias("share_funds_up"),
            count("sector_up").alias("n_sectors"),
            share(col("sector_up")).alias("share_sectors_up"),
        )
    )


def jobs_rotation_backtest(
    spark: SparkSession, source: Source, *, publication_lag: int = 2
) -> DataFrame:
    """Compare the mean monthly returns of funds in sectors with and without employment growth.

    Employment is published early in the following month, so the first full month that can be traded
    on it is ``publication_lag`` months later. The signal is the latest growth available by then,
    with no staleness limit. ``n_no_signal`` counts the funds without a signal. A consistently
    positive ``spread`` means that the strategy is profitable.

    The stored figures include later revisions, so the backtest has look-ahead bias.
    ``release_day_reaction`` uses the figures as first published.
    """
    panel = Panel(spark, source)
    lagged_growth = timeline_value_as_of(
        "timeline", month_number("ym") - publication_lag
    )
    returns = panel.with_sector_timeline(
        monthly_returns(panel.rows(EQUITIES)), "growth"
    )
    is_hiring = col("hiring")
    return (
        returns.withColumn("hiring", lagged_growth > 0)
        .groupBy("ym")
        .agg(
            count_if(is_hiring).alias("n_hiring"),
            avg(when(is_hiring, col("monthly_return"))).alias("hiring_return"),
            count_if(~is_hiring).alias("n_other"),
            avg(when(~is_hiring, col("monthly_return"))).alias("other_return"),
            count_if(is_hiring.isNull()).alias("n_no_signal"),
        )
        .withColumn("spread", col("hiring_return") - col("other_return"))
    )
