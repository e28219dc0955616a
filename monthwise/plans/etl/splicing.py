"""Build one daily price history per ticker, on the adjustment basis of its latest download."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, explode, isnotnull

from monthwise.operators.skew import (
    repartition_by_size,
    salted_join,
    spread,
    estimate_partition_count,
)
from monthwise.schemas import DAILY_PRICES
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.prices import repartition_by_ticker_day, has_valid_close
from monthwise.sources.tables import Source, read_table

DOWNLOAD_KEY = ["ticker", "download_id"]


def spliced_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily closes per ticker, rescaled to remove restatement jumps between downloads.

    Each day uses the positive close with the highest ``download_id``, multiplied by that download's
    ``factor``. The latest download has factor 1. An earlier download's factor is the median ratio
    of the spliced closes to its own, over the days that overlap with later downloads. If there is
    no overlap, it inherits the factor of the next download.
    """
    quotes = read_table(spark, source, DAILY_PRICES).filter(
        has_valid_close() & (col("close_price") > 0)
    )
    closes = (
        repartition_by_size(quotes, *DOWNLOAD_KEY)
        .groupBy(*DOWNLOAD_KEY, "trade_date")
        .agg(F.max("close_price").alias("close_price"))
        .join(_select_splice_downloads(quotes), DOWNLOAD_KEY, "left_semi")
    )
    by_ticker = spread(closes, "ticker", at_least=estimate_partition_count(quotes))
    schema = "ticker string, trade_date date, download_id long, factor double, adj_close double"
    return by_ticker.groupBy("ticker").applyInArrow(_splice, schema)


def _select_splice_downloads(quotes: DataFrame) -> DataFrame:
    """Select each ticker's downloads that are the latest for some day, plus their successors.

    Only these downloads' factors are needed. A ticker can appear in any number of downloads, but at
    most two are selected per trading day, so the length of its history bounds the work per task.
    """
    latest_ids_by_ticker = checkpoint_to_scratch(
        repartition_by_ticker_day(quotes)
        .groupBy("ticker", "trade_date")
        .agg(F.max("download_id").alias("holder"))
        .select("ticker", "holder")
        .distinct()
        .groupBy("ticker")
        .agg(collect_set("holder").alias("holders"))
    )
    downloads = salted_join(
        quotes.select(DOWNLOAD_KEY).distinct(),
        latest_ids_by_ticker,
        ["ticker"],
        ["download_id"],
    )
    previous_id = array_max(F.filter("holders", lambda x: x < col("download_id")))
    successors = downloads.groupBy("ticker", previous_id.alias("below")).agg(
        F.min("download_id")
    )
    latest = latest_ids_by_ticker.select(
        "ticker", explode("holders").alias("download_id")
    )
    return latest.union(successors.filter(isnotnull("below")).drop("below"))


def _splice(closes: pa.Table) -> pa.Table:
    closes = closes.sort_by([("download_id", "descending")])
    download_ids = closes["download_id"].to_numpy()
    prices = closes["close_price"].to_numpy()
    _, latest_idx, day_idx = np.unique(
        closes["trade_date"].to_numpy(), return_index=True, return_inverse=True
    )
    bounds = [*np.flatnonzero(download_ids[1:] != download_ids[:-1]) + 1, len(closes)]
    factors = np.ones(len(closes))
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        ref_idx = latest_idx[day_idx[start:stop]]
        ratios = (prices[ref_idx] * factors[ref_idx] / prices[start:stop])[
            ref_idx < start
        ]
        factors[start:stop] = np.median(ratios) if len(ratios) else factors[start - 1]
    latest_rows = closes.select(["ticker", "trade_date", "download_id"]).take(
        latest_idx
    )
    with_factors = latest_rows.append_column("factor", [factors[latest_idx]])
    return with_factors.append_column(
        "adj_close", [factors[latest_idx] * prices[latest_idx]]
    )
