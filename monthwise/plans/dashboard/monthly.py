"""Calendar-month aggregations and user-supplied SQL queries over the stored tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from monthwise.defaults import BENCHMARK_SYMBOLS, DEFAULT_FUND
from monthwise.operators.filters import Bounds, SeriesList, filter_series
from monthwise.operators.reshape import stack
from monthwise.operators.series import latest_value
from monthwise.plans.panel import Panel, Period, resolve_window, monthly_prices
from monthwise.schemas import EQUITIES
from monthwise.sources.tables import Source, read_monthly_tables

# Default date range for the price reports.
REPORT_START = date(2000, 1, 1)
REPORT_END = date(2024, 5, 1)

PRICE_QUERY = """
    SELECT trunc(period_date, 'month') AS ym,
           ticker,
           max(adj_close) AS adj_close,
           avg(monthly_return) AS monthly_return
    FROM equities_monthly
    WHERE ticker IN (:spx, :etf) AND period_date >= :start AND period_date <= :end
    GROUP BY ALL
"""
PRICE_PARAMETERS = {
    "start": REPORT_START,
    "end": REPORT_END,
    "spx": BENCHMARK_SYMBOLS[0],
    "etf": DEFAULT_FUND,
}


def parameterized_query(
    spark: SparkSession,
    source: Source,
    *,
    statement: str = PRICE_QUERY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameters. Defaults to querying monthly benchmark and fund prices.

    The three monthly tables are registered as temporary views with the same names. Parameters are
    bound as values, never interpolated into the SQL. Unused parameters are ignored.
    """
    for table, df in read_monthly_tables(spark, source).items():
        df.createOrReplaceTempView(table.name)
    defaults = PRICE_PARAMETERS if statement == PRICE_QUERY else {}
    return spark.sql(statement, args={**defaults, **(parameters or {})})


def monthly_equities(
    spark: SparkSession,
    source: Source,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END,
    tickers: SeriesList = None,
    bounds: Bounds = "whole_months",
) -> DataFrame:
    """Return the maximum price and mean return per ticker and month within a date range.

    By default the range is expanded to whole months so the last month's prices are not dropped.
    """
    equities_df = Panel(spark, source, Period(start, end, bounds)).rows(EQUITIES)
    monthly_df = monthly_prices(filter_series(equities_df, "ticker", tickers))
    return monthly_df.select("ym", "ticker", "adj_close", "monthly_return")


def employment_growth(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    sectors: SeriesList = None,
) -> DataFrame:
    """Return mean employment and its growth per sector name and month within the window.

    Growth is relative to the sector's previous month with data, so it is null for the first month.
    """
    monthly_df = Panel(
        spark, source, resolve_window(spark, source, start, end)
    ).sector_months()
    return filter_series(monthly_df, "sector_name", sectors)


def latest_values(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return the latest price, rate or employment per stored series, optionally as of a date."""
    stacked_df = stack(read_monthly_tables(spark, source))
    filtered_df = (
        stacked_df if as_of is None else stacked_df.filter(col("period_date") <= as_of)
    )
    return filtered_df.groupBy("table_name", "series_key").agg(
        F.max("period_date").alias("latest_date"),
        latest_value("period_date", "measure").alias("latest_value"),
    )
