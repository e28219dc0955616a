"""The nightly refresh: ingest both feeds and upsert all three monthly tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from monthwise.defaults import (
    FIRST_LABOUR_YEAR,
    FIRST_TRADE_DATE,
    HEADLINE_SERIES,
    LAST_LABOUR_YEAR,
    PINNED_RUN_DATE,
)
from monthwise.operators.filters import SeriesList
from monthwise.operators.reshape import stack, union_all, unstack
from monthwise.plans.etl.batches import feed_batches, report_rejections, sift_responses
from monthwise.plans.etl.feeds import listed_tickers
from monthwise.plans.etl.ingest import export_table_csv, read_export
from monthwise.plans.etl.loads import ROW_COUNTS, STACKED_KEY
from monthwise.schemas import (
    DAILY_PRICES,
    EQUITIES,
    HEADLINE,
    SECTOR_LABELS,
    SECTORS,
    SERIES_RESPONSES,
    MonthlyTable,
)
from monthwise.scratch import cached, checkpoint_to_scratch, new_scratch_path, staged
from monthwise.session import run_concurrently
from monthwise.sources.database import Database
from monthwise.sources.prices import quotes_not_due
from monthwise.sources.reports import report_counts
from monthwise.sources.stores import open_store
from monthwise.sources.tables import Source, read_monthly_tables, read_table
from monthwise.sources.warehouse import Warehouse

# Returns are computed by division, so they can differ by rounding error even if no price changed.
RETURN_TOLERANCE = 1e-9
NOT_DUE = "quotes_not_due"
SERIES_KEY = ["table_name", "series_key"]


def nightly_refresh(
    spark: SparkSession,
    source: Source,
    *,
    warehouse_dir: str | None = None,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = LAST_LABOUR_YEAR,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = PINNED_RUN_DATE,
    strict: bool = False,
    headline_series: str = HEADLINE_SERIES,
    series: SeriesList = None,
    tickers: SeriesList = None,
    database: Database | str | None = None,
    price_buckets: int | None = None,
) -> DataFrame:
    """Upsert all or selected series from the feeds and return the stacked tables.

    Any month can be revised, so every run ingests the full history but writes only changed rows.
    Each table commits independently, to the warehouse or a ``database``, and reruns are idempotent.
    The ``row_counts`` report records the rows upserted per table and the quotes skipped for being
    dated on or after the run date. If ``price_buckets`` is set, the warehouse also stores the prices
    in that many buckets so downstream analyses avoid a shuffle.
    """
    store = open_store(spark, warehouse_dir, source, database)
    responses, labels, quotes = _read_feeds(spark, source)
    parsed_df = sift_responses(responses, start_year, end_year)
    series_filters = (headline_series, series, tickers)
    batches = feed_batches(parsed_df, labels, quotes, start, run_date, *series_filters)
    prices = batches.pop(EQUITIES)

    def refresh_labour() -> dict[str, int]:
        with cached(parsed_df):
            report_rejections(parsed_df, store.root, strict)
            return store.upsert_all(batches)

    def refresh_prices() -> dict[str, int]:
        n_rows = store.upsert(EQUITIES, prices)
        if price_buckets:
            store.bucket(EQUITIES, price_buckets)
        return {
            EQUITIES.name: n_rows,
            NOT_DUE: quotes_not_due(quotes, run_date, tickers),
        }

    # The feeds are independent, but strict mode runs them in order so it can fail before any upsert.
    if strict:
        counts = refresh_labour() | refresh_prices()
    else:
        results = run_concurrently(
            spark, {"labour": refresh_labour, "prices": refresh_prices}
        )
        counts = results["labour"] | results["prices"]
    report_counts(spark, store.root, ROW_COUNTS, counts)
    return store.read_stacked()


def refresh_watchlist(
    spark: SparkSession,
    source: Source,
    *,
    warehouse_dir: str | None = None,
    headline_series: str = HEADLINE_SERIES,
    series: SeriesList = None,
    tickers: SeriesList = None,
    run_date: date | None = PINNED_RUN_DATE,
) -> DataFrame:
    """Refresh only the watchlist's series and tickers, and return the outcome per known series.

    The watchlist defaults to the labelled series, the listed funds and the benchmark. A watchlist
    series is ``refreshed``, or ``missing`` if absent from the feed. Other series are ``ignored`` if
    in the feed and ``untouched`` otherwise. The other columns describe the rows after the refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir, seed=source)
    responses, labels, quotes = _read_feeds(spark, source)
    watchlist = {
        HEADLINE: [headline_series],
        SECTORS: labels if series is None else series,
        EQUITIES: listed_tickers(spark, source) if tickers is None else tickers,
    }
    watchlist_df = union_all(
        _listed(spark, table, names) for table, names in watchlist.items()
    )
    is_rate = col("table_name") == HEADLINE.name
    headline_key_override = {
        "series_key": when(is_rate, headline_series).otherwise(col("series_key"))
    }

    with cached(sift_responses(responses, end_year=LAST_LABOUR_YEAR)) as parsed_df:
        report_rejections(parsed_df, warehouse.root)
        batches = feed_batches(
            parsed_df, labels, quotes, FIRST_TRADE_DATE, run_date, headline_series
        )
        incoming_df = staged(spark, stack(batches).withColumns(headline_key_override))
    matched_df = incoming_df.join(watchlist_df, SERIES_KEY, "left_semi")
    upsert_counts = warehouse.upsert_all(
        {table: unstack(matched_df, table) for table in watchlist}
    )
    _report_row_counts(
        warehouse, upsert_counts, quotes_not_due(quotes, run_date, watchlist[EQUITIES])
    )
    return _watchlist_outcomes(
        watchlist_df,
        incoming_df,
        warehouse.read_stacked().withColumns(headline_key_override),
    )


def refresh_through_csv(
    spark: SparkSession,
    source: Source,
    *,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    run_date: date | None = PINNED_RUN_DATE,
) -> DataFrame:
    """Refresh in two stages: export all three tables as CSV, then load those files.

    Produces the same tables as ``nightly_refresh`` and keeps the CSV files for other consumers.
    """
    warehouse = Warehouse(spark, warehouse_dir, seed=source)
    out_dir = out_dir or new_scratch_path(spark, "handoff")
    responses, labels, quotes = _read_feeds(spark, source)
    with cached(sift_responses(responses, end_year=LAST_LABOUR_YEAR)) as parsed_df:
        report_rejections(parsed_df, out_dir)
        exported_batches = {
            table: read_export(spark, export_table_csv(batch, table, out_dir), table)
            for table, batch in feed_batches(
                parsed_df, labels, quotes, run_date=run_date
            ).items()
        }
    _report_row_counts(
        warehouse,
        warehouse.upsert_all(exported_batches),
        quotes_not_due(quotes, run_date),
    )
    return warehouse.read_stacked()


def refresh_change_set(
    spark: SparkSession,
    source: Source,
    *,
    start_year: int = FIRST_LABOUR_YEAR,
    end_year: int | None = LAST_LABOUR_YEAR,
    start: date = FIRST_TRADE_DATE,
    run_date: date | None = PINNED_RUN_DATE,
) -> DataFrame:
    """Dry-run the refresh: count inserted, changed, unchanged and untouched rows per series.

    No tables are modified. A series with many changed rows has been restated, and one with only
    untouched rows is no longer in the feed.
    """
    responses, labels, quotes = _read_feeds(spark, source)
    parsed_df = checkpoint_to_scratch(sift_responses(responses, start_year, end_year))
    values = struct("sector_name", "measure", "monthly_return")
    incoming_df = stack(feed_batches(parsed_df, labels, quotes, start, run_date))
    stored_df = stack(read_monthly_tables(spark, source))
    joined_df = incoming_df.select(*STACKED_KEY, values.alias("new")).join(
        stored_df.select(*STACKED_KEY, values.alias("old")), STACKED_KEY, "full"
    )
    is_matched = isnotnull("new") & isnotnull("old")
    is_unchanged = _same_values(col("new"), col("old"))
    return joined_df.groupBy("table_name", "series_key").agg(
        count_if(isnull("old")).alias("n_inserted"),
        count_if(is_matched & ~is_unchanged).alias("n_changed"),
        count_if(is_matched & is_unchanged).alias("n_unchanged"),
        count_if(isnull("new")).alias("n_untouched"),
    )


def _read_feeds(spark: SparkSession, source: Source) -> list[DataFrame]:
    tables = (SERIES_RESPONSES, SECTOR_LABELS, DAILY_PRICES)
    return [read_table(spark, source, table) for table in tables]


def _report_row_counts(
    store: Warehouse, upsert_counts: dict[str, int], n_not_due: int
) -> None:
    report_counts(
        store.spark, store.root, ROW_COUNTS, upsert_counts | {NOT_DUE: n_not_due}
    )


def _listed(spark: SparkSession, table: MonthlyTable, names: SeriesList) -> DataFrame:
    if isinstance(names, DataFrame):
        keys = names.select(table.series)
    else:
        names_array = lit([names] if isinstance(names, str) else list(names)).cast(
            "array<string>"
        )
        keys = spark.range(1).select(explode(names_array))
    return keys.toDF("series_key").withColumn("table_name", lit(table.name))


def _watchlist_outcomes(
    watchlist_df: DataFrame, incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    dfs_by_origin = {
        "chosen": watchlist_df,
        "delivered": incoming_df.select(SERIES_KEY),
        "stored": stored_df,
    }
    combined_df = union_all(
        df.withColumn("origin", lit(name)) for name, df in dfs_by_origin.items()
    )
    n_watchlist, n_incoming, n_stored = (
        count_if(col("origin") == name) for name in dfs_by_origin
    )
    outcome = (
        when((n_watchlist > 0) & (n_incoming > 0), "refreshed")
        .when(n_watchlist > 0, "missing")
        .when(n_incoming > 0, "ignored")
        .otherwise("untouched")
    )
    return combined_df.groupBy(SERIES_KEY).agg(
        outcome.alias("outcome"),
        when(n_watchlist > 0, n_incoming).otherwise(0).alias("rows_upserted"),
        n_stored.alias("rows_stored"),
        F.max("period_date").alias("latest_date"),
        max_by("measure", "period_date").alias("latest_measure"),
    )


def _same_values(new: Column, old: Column) -> Column:
    def field_equals(name: str) -> Column:
        return new[name].eqNullSafe(old[name])

    within_tolerance = (
        F.abs(new["monthly_return"] - old["monthly_return"]) <= RETURN_TOLERANCE
    )
    returns_match = field_equals("monthly_return") | coalesce(
        within_tolerance, lit(False)
    )
    return field_equals("sector_name") & field_equals("measure") & returns_match
