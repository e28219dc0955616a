"""Refreshing the stored prices from wide downloads in which tickers come and go."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from monthwise.defaults import FIRST_TRADE_DATE, PINNED_RUN_DATE
from monthwise.operators.filters import filter_series
from monthwise.plans.etl.batches import equity_rows
from monthwise.schemas import EQUITIES, PRICE_PANELS
from monthwise.scratch import cached, staged
from monthwise.sources.database import Database
from monthwise.sources.panel_files import PanelFolder
from monthwise.sources.prices import month_end_closes, panel_quotes, select_quotes
from monthwise.sources.reports import write_report
from monthwise.sources.stores import open_store
from monthwise.sources.tables import Source, table_path


def refresh_from_panel_files(
    spark: SparkSession,
    source: Source,
    *,
    panel_dir: str | None = None,
    warehouse_dir: str | None = None,
    database: Database | str | None = None,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = PINNED_RUN_DATE,
) -> DataFrame:
    """Upsert the month-end prices of a folder of wide downloads, and account for every ticker.

    ``panel_dir`` defaults to the source's ``price_panels``. Each ticker with a close column in any
    file gets a row: the panels that have the column, its months that were new and those that were
    stored already, changed or not, and its latest stored price afterwards. The rows are also kept
    as the ``panel_tickers`` report. A rerun leaves the table as it is, and counts nothing as new.
    """
    store = open_store(spark, warehouse_dir, source, database)
    panels = PanelFolder(spark, panel_dir or table_path(source, PRICE_PANELS))
    listings_by_ticker = panels.listings().groupBy("ticker")
    tickers = staged(
        spark,
        listings_by_ticker.agg(
            count("*").alias("n_panels"),
            F.min("panel_id").alias("first_panel_id"),
            F.max("panel_id").alias("last_panel_id"),
        ),
    )
    existing_df = filter_series(store.read(EQUITIES), "ticker", tickers)
    closes = month_end_closes(
        select_quotes(panel_quotes(panels.cells()), start, run_date)
    )
    with cached(equity_rows(closes)) as batch:
        store.upsert(EQUITIES, batch)
        summary_df = tickers.join(
            _summarize_upsert(existing_df, batch), "ticker", "left"
        )
        report_df = summary_df.fillna(0, ["rows_inserted", "rows_updated"])
        return write_report(report_df, store.root, "panel_tickers")


def _summarize_upsert(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each ticker's insert and update counts and its latest price after the upsert."""
    keys = list(EQUITIES.keys)
    old_df, new_df = (
        df.select(*keys, struct("adj_close").alias(name))
        for df, name in ((existing_df, "old"), (batch, "new"))
    )
    return (
        old_df.join(new_df, keys, "full")
        .groupBy("ticker")
        .agg(
            count_if(isnull("old")).alias("rows_inserted"),
            count_if(isnotnull("old") & isnotnull("new")).alias("rows_updated"),
            F.max("period_date").alias("latest_date"),
            max_by(coalesce("new", "old")["adj_close"], "period_date").alias(
                "latest_close"
            ),
        )
    )
