"""Partial upserts that write a subset of the price table's columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day

from monthwise.schemas import DAILY_PRICES, EQUITIES
from monthwise.sources.prices import month_end_closes
from monthwise.sources.tables import Source, read_table
from monthwise.sources.warehouse import Warehouse


def refresh_prices_only(
    spark: SparkSession, source: Source, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert month-end prices from the feed, preserving stored returns, and return the table.

    New months have a null return. Use ``stored_return_audit`` to find returns that no longer match
    the prices.
    """
    closes = month_end_closes(read_table(spark, source, DAILY_PRICES))
    batch = closes.select(
        "period_date", "ticker", col("close_price").alias("adj_close")
    )
    return _apply_patch(Warehouse(spark, warehouse_dir, seed=source), batch)


def register_ticker_months(
    spark: SparkSession, source: Source, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert a placeholder row for each new ticker-month in the feed and return the table.

    Quotes without a price are included, so the new rows identify months received but never loaded.
    """
    quotes = read_table(spark, source, DAILY_PRICES)
    batch = quotes.select(
        last_day("trade_date").alias("period_date"), "ticker"
    ).distinct()
    return _apply_patch(Warehouse(spark, warehouse_dir, seed=source), batch)


def _apply_patch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    warehouse.upsert(EQUITIES, batch)
    return warehouse.read(EQUITIES)
