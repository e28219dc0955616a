"""Dashboard filter options and defaults, derived from the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from monthwise.defaults import BENCHMARK_SYMBOLS, DEFAULT_FUND
from monthwise.errors import MissingDataError
from monthwise.operators.lookups import (
    filter_available_funds,
    map_ticker_to_sector,
    resolve_symbol,
)
from monthwise.operators.ordering import add_row_number
from monthwise.plans.panel import common_window
from monthwise.schemas import EQUITIES, ETF_SECTORS, ETF_UNIVERSE
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.coverage import stored_tickers
from monthwise.sources.tables import Source, read_table


def dashboard_controls(spark: SparkSession, source: Source) -> DataFrame:
    """Build the fund menu, with each fund's sector, a default flag, the benchmark and date window.

    Raises ``MissingDataError`` if there are no prices, no benchmark or no listed fund with prices.
    """
    tickers = stored_tickers(spark, source)
    benchmark = resolve_symbol(tickers, BENCHMARK_SYMBOLS)
    if benchmark is None:
        symbols = " or ".join(BENCHMARK_SYMBOLS)
        missing = "prices" if tickers.isEmpty() else f"benchmark ({symbols})"
        raise MissingDataError(f"{EQUITIES.name} holds no {missing}")

    funds = checkpoint_to_scratch(
        filter_available_funds(read_table(spark, source, ETF_UNIVERSE), tickers)
    )
    preferred = resolve_symbol(funds, [DEFAULT_FUND])
    if preferred is None and funds.isEmpty():
        raise MissingDataError(f"no fund of {ETF_UNIVERSE.name} has prices")

    menu_df = add_row_number(funds, ["list_position", "ticker"], "menu_position")
    is_default = col("ticker") == preferred if preferred else col("menu_position") == 1
    window = common_window(spark, source)
    return map_ticker_to_sector(menu_df, read_table(spark, source, ETF_SECTORS)).select(
        "ticker",
        "menu_position",
        is_default.alias("is_default"),
        "sector_name",
        lit(benchmark).alias("benchmark"),
        lit(window.start).cast("date").alias("window_start"),
        lit(window.end).cast("date").alias("window_end"),
    )
