"""Filter, deduplicate and resample daily price downloads."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from monthwise.defaults import FIRST_TRADE_DATE
from monthwise.functions.parsing import is_finite
from monthwise.operators.deliveries import deduplicate_by_version, resample_month_end
from monthwise.operators.filters import SeriesList, filter_series
from monthwise.operators.skew import crowded_keys, repartition_for_deduplication

log = logging.getLogger(__name__)


def has_valid_close() -> Column:
    """Return whether a quote has a finite close price. Zero and negative prices are valid."""
    return is_finite(col("close_price"))


def before_run_date(run_date: date | str | None) -> Column:
    """Return whether a quote's trade date is before ``run_date``, which defaults to today."""
    return col("trade_date") < lit(run_date or date.today()).cast("date")


def select_quotes(
    quotes: DataFrame,
    start: date | str = FIRST_TRADE_DATE,
    run_date: date | str | None = None,
    tickers: SeriesList = None,
) -> DataFrame:
    """Return quotes from ``start`` (inclusive) to ``run_date`` (exclusive, defaults to today)."""
    on_or_after_start = col("trade_date") >= lit(start).cast("date")
    in_range = quotes.filter(on_or_after_start & before_run_date(run_date))
    return filter_series(
        in_range, "ticker", tickers, spread_by=["download_id", "trade_date"]
    )


def quotes_not_due(
    quotes: DataFrame, run_date: date | str | None = None, tickers: SeriesList = None
) -> int:
    """Count quotes deferred to a later run. Predicate pushdown skips earlier Parquet row groups."""
    deferred = quotes.filter(~before_run_date(run_date))
    n_quotes = filter_series(
        deferred, "ticker", tickers, ["download_id", "trade_date"]
    ).count()
    log.info(
        "%d quotes are dated on or after the run date, and were left out", n_quotes
    )
    return n_quotes


def panel_quotes(closes: DataFrame) -> DataFrame:
    """Convert unpivoted panel closes to quotes. A null ``panel_id`` becomes ``download_id`` 0."""
    download_id = zeroifnull("panel_id").alias("download_id")
    return closes.select(
        download_id, "trade_date", "ticker", col("price").alias("close_price")
    )


def repartition_by_ticker_day(quotes: DataFrame) -> DataFrame:
    """Repartition into bounded partitions for grouping by ticker, day and optionally download."""
    keys = ["ticker", "trade_date"]
    return repartition_for_deduplication(
        quotes, keys, "download_id", crowded_keys(quotes, keys)
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest valid ``close_price`` and its ``download_id`` per ticker and trade date."""
    keys = ["ticker", "trade_date"]
    return deduplicate_by_version(
        quotes.filter(has_valid_close()), keys, "download_id", "close_price"
    )


def month_end_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest close for each ticker's last priced day per month, in one aggregation."""
    valid_quotes = quotes.filter(has_valid_close())
    return resample_month_end(
        valid_quotes, ["ticker"], "trade_date", "download_id", "close_price"
    )
