"""Streaming jobs that maintain one current row per series.

Each row stores only the recent months needed for its metrics, along with their delivery IDs. There
is no other state, so the size per series is bounded however long the stream runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    get,
    map_from_arrays,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from monthwise.defaults import DELTA_MONTHS
from monthwise.functions.months import month_key
from monthwise.functions.statistics import relative_change
from monthwise.operators.deliveries import greatest_per_key
from monthwise.operators.series import delta_columns
from monthwise.schemas import (
    DAILY_PRICES,
    DATE,
    DOUBLE,
    LONG,
    SERIES_RESPONSES,
    STRING,
    Table,
    columns,
)
from monthwise.sources.prices import has_valid_close
from monthwise.sources.responses import valid_observations
from monthwise.sources.tables import stream_table
from monthwise.sources.warehouse import Warehouse
from monthwise.streaming.runner import run_available_now, foreach_append_batch

QUOTE = columns(trade_date=DATE, download_id=LONG, close_price=DOUBLE)
MONTH_TO_DATE = Table(
    "month_to_date",
    columns(
        ticker=STRING,
        latest_date=DATE,
        latest_close=DOUBLE,
        base_date=DATE,
        month_to_date=DOUBLE,
        recent=ArrayType(QUOTE),
    ),
    ("ticker",),
)

OBSERVATION = columns(period_date=DATE, response_id=LONG, obs_value=DOUBLE)
LABOUR_DELTAS = Table(
    "labour_deltas",
    columns(
        series_id=STRING,
        latest_month=DATE,
        latest_value=DOUBLE,
        delta_1m=DOUBLE,
        delta_12m=DOUBLE,
        recent=ArrayType(OBSERVATION),
    ),
    ("series_id",),
)


def stream_month_to_date(
    spark: SparkSession,
    source: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each ticker's latest close and month-to-date return.

    The return is relative to ``base_date``, the ticker's last priced day in any earlier month.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest = get("recent", 0)
    base = get("recent", 1)

    def upsert_batch(batch_df: DataFrame) -> None:
        merged_df = merge_recent_months(
            warehouse.read(MONTH_TO_DATE), batch_df, "ticker", QUOTE.names, 2
        )
        metrics = {
            "latest_date": latest["trade_date"],
            "latest_close": latest["close_price"],
            "base_date": base["trade_date"],
            "month_to_date": relative_change(
                latest["close_price"], base["close_price"]
            ),
        }
        warehouse.upsert(MONTH_TO_DATE, merged_df.withColumns(metrics))

    quotes_df = stream_table(spark, source, DAILY_PRICES, files_per_batch).filter(
        has_valid_close()
    )
    run_available_now(
        warehouse, month_to_date=foreach_append_batch(quotes_df, upsert_batch)
    )
    return warehouse.read(MONTH_TO_DATE).drop("recent")


def stream_labour_deltas(
    spark: SparkSession,
    source: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each labour series' latest value and its 1-month and 12-month deltas.

    A late revision to an earlier month updates any delta based on that month.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    values_by_month = map_from_arrays("recent.period_date", "recent.obs_value")

    def upsert_batch(batch_df: DataFrame) -> None:
        existing_df = warehouse.read(LABOUR_DELTAS)
        n_months = max(DELTA_MONTHS) + 1
        merged_df = merge_recent_months(
            existing_df, batch_df, "series_id", OBSERVATION.names, n_months
        )
        warehouse.upsert(
            LABOUR_DELTAS, merged_df.select("*", *delta_columns(values_by_month))
        )

    responses_df = stream_table(spark, source, SERIES_RESPONSES, files_per_batch)
    run_available_now(
        warehouse,
        labour_deltas=foreach_append_batch(
            valid_observations(responses_df), upsert_batch
        ),
    )
    return warehouse.read(LABOUR_DELTAS).drop("recent")


def merge_recent_months(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    entry_cols: Sequence[str],
    n_months: int,
) -> DataFrame:
    """Return the updated ``recent`` array for each series in the batch, newest month first.

    ``entry_cols`` names the date, delivery ID and value columns. Entries are compared in that
    order, and the greatest is kept for each of the latest ``n_months`` months with data.
    """
    date_col = entry_cols[0]
    incoming_df = (
        greatest_per_key(batch_df, [key, month_key(date_col).alias("ym")], entry_cols)
        .repartition(key)
        .groupBy(key)
        .agg(collect_list(struct(*entry_cols)).alias("arrived"))
    )
    candidates = concat("arrived", coalesce("recent", array()))
    ranked_df = incoming_df.join(existing_df, key, "left").select(
        key, sort_array(candidates, asc=False).alias("ranked")
    )

    def is_latest_in_month(entry, index):
        previous = get("ranked", index - 1)
        return ~month_key(entry[date_col]).eqNullSafe(month_key(previous[date_col]))

    return ranked_df.select(
        key,
        F.slice(F.filter("ranked", is_latest_in_month), 1, n_months).alias("recent"),
    )
