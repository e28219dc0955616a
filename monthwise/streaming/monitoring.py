"""Streaming jobs that archive and monitor the source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from monthwise.schemas import (
    DAILY_PRICES,
    DATE,
    DOUBLE,
    LONG,
    SERIES_RESPONSES,
    Table,
    columns,
)
from monthwise.sources.prices import has_valid_close
from monthwise.sources.responses import classify_responses
from monthwise.sources.tables import stream_table
from monthwise.sources.warehouse import Warehouse
from monthwise.streaming.runner import (
    append_to_parquet,
    run_available_now,
    foreach_update_batch,
)

RESPONSE_HEALTH = Table(
    "response_health",
    columns(fetch_date=DATE, n_responses=LONG, n_failed=LONG, failed_share=DOUBLE),
    ("fetch_date",),
)


def stream_dedupe_prices(
    spark: SparkSession,
    source: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate quotes across downloads, append them to the archive and return the archive.

    A restated close counts as a new quote. State is keyed by the full quote, so even the benchmark
    ticker causes no partition skew. Duplicates can arrive at any time, so state grows with the
    archive and should be stored in RocksDB, as configured by ``build_session``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    archive_path = f"{warehouse.root}/quote_archive"
    quotes_df = (
        stream_table(spark, source, DAILY_PRICES, files_per_batch).filter(
            has_valid_close()
        )
        # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        .select("ticker", "trade_date", (col("close_price") + 0.0).alias("close_price"))
    )
    run_available_now(
        warehouse,
        quote_archive=append_to_parquet(quotes_df.dropDuplicates(), archive_path),
    )
    return spark.read.schema(quotes_df.schema).parquet(archive_path)


def stream_response_health(
    spark: SparkSession,
    source: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain response and failure counts by fetch date.

    A late-arriving response updates the counts for its fetch date, however old that date is.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_counts_df = (
        classify_responses(
            stream_table(spark, source, SERIES_RESPONSES, files_per_batch)
        )
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"))
        .agg(count("*").alias("n_responses"), count("problem").alias("n_failed"))
        .withColumn("failed_share", col("n_failed") / col("n_responses"))
    )
    writer = foreach_update_batch(
        daily_counts_df, lambda df: warehouse.upsert(RESPONSE_HEALTH, df)
    )
    run_available_now(warehouse, response_health=writer)
    return warehouse.read(RESPONSE_HEALTH)
