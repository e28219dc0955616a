"""Datasets for the dashboard's two charts.

Prices are rebased before being joined to the labour series, so if that series starts later, the
chart's first point is not 100.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from monthwise.operators.align import align_monthly
from monthwise.operators.filters import SeriesList
from monthwise.operators.series import rebase_index
from monthwise.plans.panel import Panel, resolve_window, monthly_prices
from monthwise.schemas import EQUITIES
from monthwise.sources.tables import Source


def rate_vs_benchmark(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    benchmark: str | None = None,
) -> DataFrame:
    """Rebase the benchmark to 100 and join it to the monthly unemployment rate.

    The base is the benchmark's first month in the window. Months missing either series are dropped.
    """
    panel = Panel(spark, source, resolve_window(spark, source, start, end), benchmark)
    chart_df = align_monthly(
        _rebase_prices(panel.benchmark_rows(), "spx_indexed"), panel.rate_months()
    )
    return chart_df.select("ym", "unemployment_rate", "spx_indexed")


def sector_vs_etf(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Rebase each fund to 100 and join it to its sector's employment.

    The base is the fund's first month in the window. Months missing either series are dropped.
    """
    panel = Panel(spark, source, resolve_window(spark, source, start, end), funds=funds)
    rebased_df = _rebase_prices(panel.rows(EQUITIES), "etf_indexed")
    return (
        panel.with_sector_figure(rebased_df, "employment_thousands")
        .filter(isnotnull("employment_thousands"))
        .select("ym", "ticker", "sector_name", "employment_thousands", "etf_indexed")
    )


def _rebase_prices(prices: DataFrame, output_col: str) -> DataFrame:
    return rebase_index(
        monthly_prices(prices), ["ticker"], "ym", "adj_close", output_col
    )
