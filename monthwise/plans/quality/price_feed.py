"""Data quality checks for duplicates, conflicts, errors and coverage in the daily price feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    last_day,
    max_by,
    median,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from monthwise.defaults import SPIKE_FACTOR
from monthwise.operators.deliveries import deduplicate_by_version
from monthwise.operators.screening import NOT_POSITIVE, SPIKE, with_quarantine_reason
from monthwise.operators.series import latest_value, aggregate_monthly
from monthwise.operators.skew import (
    crowded_keys,
    repartition_for_deduplication,
    with_lag_and_lead,
)
from monthwise.schemas import DAILY_PRICES
from monthwise.scratch import new_scratch_path, staged
from monthwise.sources.prices import (
    repartition_by_ticker_day,
    daily_closes,
    has_valid_close,
)
from monthwise.sources.reports import write_report
from monthwise.sources.tables import Source, read_table

# 2^14 registers give a standard error of 0.8%, and near-exact results at low cardinality.
SKETCH_PRECISION = 14


def screen_price_feed(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Quarantine non-positive closes and spikes, and return each month's raw and clean close.

    Each day's current close is validated, with no fallback to an earlier download. Failing closes
    are written to the ``quarantined_closes`` report in ``out_dir`` with their download ID and
    reason. Where ``clean_close`` differs from ``raw_close``, ingestion would store a wrong return.
    """
    closes = daily_closes(read_table(spark, source, DAILY_PRICES))
    screened = with_quarantine_reason(
        closes, ["ticker"], "trade_date", "close_price", spike_factor
    )
    is_clean = isnull("reason")
    finding = struct("trade_date", "download_id", "close_price", "reason")
    monthly = screened.groupBy(
        "ticker", last_day("trade_date").alias("period_date")
    ).agg(
        count("*").alias("n_closes"),
        count_if(col("reason") == NOT_POSITIVE).alias("n_not_positive"),
        count_if(col("reason") == SPIKE).alias("n_spikes"),
        latest_value("trade_date", "close_price").alias("raw_close"),
        max_by("close_price", when(is_clean, col("trade_date"))).alias("clean_close"),
        # Each group has at most 31 findings, and collecting them here avoids a second pass.
        collect_list(when(~is_clean, finding)).alias("findings"),
    )
    monthly = staged(spark, monthly)
    quarantined = monthly.select("ticker", inline("findings"))
    write_report(
        quarantined, out_dir or new_scratch_path(spark, "screen"), "quarantined_closes"
    )
    return monthly.drop("findings")


def download_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, unpriced, superseded, duplicate and current rows in each download.

    A row is superseded if a later download has a price for the same ticker and day. Among the
    remaining priced rows for a ticker and day, one is current and the rest are duplicates. A
    download with no current rows no longer affects any result and can be moved to cold storage.
    """
    quotes = read_table(spark, source, DAILY_PRICES)
    totals = quotes.groupBy("download_id").agg(
        count("*").alias("rows_read"), count_if(has_valid_close()).alias("priced")
    )
    key_cols = ["ticker", "trade_date"]
    key_counts = (
        repartition_by_ticker_day(quotes.filter(has_valid_close()))
        .groupBy(*key_cols, "download_id")
        .count()
    )
    latest_counts = (
        deduplicate_by_version(key_counts, key_cols, "download_id", "count")
        .groupBy("download_id")
        .agg(count("*").alias("days_held"), F.sum("count").alias("rows_held"))
    )
    n_current = zeroifnull("days_held")
    n_not_superseded = zeroifnull("rows_held")
    return totals.join(latest_counts, "download_id", "left").select(
        "download_id",
        "rows_read",
        (col("rows_read") - col("priced")).alias("rows_unpriced"),
        (col("priced") - n_not_superseded).alias("rows_superseded"),
        (n_not_superseded - n_current).alias("rows_repeated"),
        n_current.alias("rows_current"),
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with a duplicate trade date and dates with conflicting closes, per ticker.

    Duplicates across downloads are expected. Duplicates within a download indicate a faulty feed.
    """
    close = when(has_valid_close(), col("close_price"))
    daily_stats = (
        repartition_by_ticker_day(read_table(spark, source, DAILY_PRICES))
        .groupBy("ticker", "trade_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("download_id").alias("n_downloads"),
            (F.min(close) < F.max(close)).alias("conflicting"),
        )
    )
    return daily_stats.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - 1).alias("extra_rows"),
        F.sum(col("n_rows") - col("n_downloads")).alias("extra_in_download"),
        count_if("conflicting").alias("conflicting_days"),
    )


def price_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find downloads that restated a ticker's earlier closes, e.g. after a split or dividend.

    Each close is compared with the same day's close in the most recent earlier download. A median
    ratio of 0.5 over many days indicates a two-for-one split; a single changed day is usually an
    intraday quote.
    """
    key_cols = ["ticker", "trade_date"]
    quotes = read_table(spark, source, DAILY_PRICES).filter(
        has_valid_close() & (col("close_price") > 0)
    )
    skewed_keys = crowded_keys(quotes, key_cols)
    closes = (
        repartition_for_deduplication(quotes, key_cols, "download_id", skewed_keys)
        .groupBy(*key_cols, "download_id")
        .agg(F.max("close_price").alias("close_price"))
    )
    new_close = col("close_price")
    old_close = col("previous.close_price")
    # An exact median is safe here: each ticker and download group has at most one close per day.
    return (
        with_lag_and_lead(closes, key_cols, "download_id", "close_price", skewed_keys)
        .filter(old_close.isNotNull())
        .groupBy("ticker", "download_id")
        .agg(
            count("*").alias("days_compared"),
            count_if(new_close != old_close).alias("days_changed"),
            median(when(new_close != old_close, new_close / old_close)).alias(
                "median_ratio"
            ),
        )
        .filter(col("days_changed") > 0)
    )


def approx_feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct priced tickers and ticker-days per month, counting redeliveries once.

    Only one HyperLogLog sketch per month and task is shuffled, not the distinct keys.
    """

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION))

    return aggregate_monthly(
        read_table(spark, source, DAILY_PRICES).filter(has_valid_close()),
        [],
        "trade_date",
        n_rows=count("*"),
        approx_tickers=approx_distinct("ticker"),
        approx_ticker_days=approx_distinct("ticker", "trade_date"),
    )
