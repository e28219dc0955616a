"""Compute metrics for all dashboard selections (fund and window) in a single plan.

Selections often repeat, so metrics are computed once per distinct *request* (fund and window),
and rate and benchmark metrics once per distinct window. The default fund, sector and window are
all hot keys, so every join on them is salted. Fund and sector histories are joined to each request
as two arrays, so its metrics can be computed within a single row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    year,
    zeroifnull,
)

from monthwise.defaults import MIN_JOBS_PAIRS, MOMENTUM_HORIZONS
from monthwise.functions.binding import with_pushdown_barrier
from monthwise.functions.histories import (
    changes,
    compound_trailing_returns,
    monthly_means_between,
    pearson_by_key,
)
from monthwise.functions.months import month_key
from monthwise.operators.filters import filter_series
from monthwise.operators.reshape import union_all
from monthwise.operators.series import (
    repartition_by_series,
    delta_columns,
    collect_history,
    momentum_aggregates,
    aggregate_monthly,
    with_recency_rank,
)
from monthwise.operators.skew import salted_join, spread
from monthwise.plans.dashboard.correlations import (
    snapshot_aggregates,
    join_prices_benchmark_rate,
)
from monthwise.plans.dashboard.kpis import FUND_METRICS, MARKET_METRICS, RATE_METRICS
from monthwise.plans.panel import Panel
from monthwise.schemas import EQUITIES, HEADLINE, SECTORS, SELECTIONS
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source, read_table

WINDOW_COLUMNS = ["start_date", "end_date"]
REQUEST_KEY = ["ticker", *WINDOW_COLUMNS]


def window_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Count each selection's available months per input and chart, so empty ones can be hidden.

    A chart counts only months present in both of its series. ``show_kpis`` indicates whether
    ``selection_kpis`` returns a row for the selection.
    """
    panel = Panel(spark, source)
    selections = read_table(spark, source, SELECTIONS)
    has_rate = isnotnull("unemployment_rate")
    market_counts = (
        _market_months(panel, selections)
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            count_if(has_rate).alias("rate_months"),
            count_if("has_benchmark").alias("benchmark_months"),
            count_if(has_rate & col("has_benchmark")).alias("rate_chart_months"),
        )
    )
    request_counts = _request_months(panel, selections).select(
        *REQUEST_KEY,
        size("fund").cast("long").alias("fund_months"),
        size("sector").cast("long").alias("sector_months"),
        size(array_intersect("fund.ym", "sector.ym"))
        .cast("long")
        .alias("sector_chart_months"),
    )
    has_prices = col("benchmark_months") + col("fund_months") > 0
    counts = _join_selection_metrics(selections, request_counts, market_counts).fillna(
        0
    )
    return counts.select(
        "selection_id",
        "rate_months",
        "benchmark_months",
        "fund_months",
        "sector_months",
        "rate_chart_months",
        "sector_chart_months",
        ((col("rate_months") > 0) & has_prices).alias("show_kpis"),
    )


def selection_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ``kpi_summary`` metrics for each selection's fund and window.

    A window may start or end mid-month; only rows dated within it are included.
    """
    panel = Panel(spark, source)
    selections = read_table(spark, source, SELECTIONS)
    market_metrics = (
        with_recency_rank(
            _market_months(panel, selections), WINDOW_COLUMNS, "ym", "spx_return"
        )
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            collect_history("unemployment_rate").alias("rates"),
            bool_or("has_benchmark").alias("has_benchmark"),
            *momentum_aggregates("spx_return", "spx"),
        )
        .select("*", *delta_columns(col("rates")))
        .withColumnsRenamed(RATE_METRICS)
    )
    returns = col("fund.mean")
    growth = changes(col("sector"))
    request_metrics = _request_months(panel, selections).select(
        *REQUEST_KEY,
        "sector_name",
        (size("fund") > 0).alias("has_fund"),
        *(
            compound_trailing_returns(returns, n).alias(f"etf_{n}m")
            for n in MOMENTUM_HORIZONS
        ),
        pearson_by_key(map_from_entries("fund"), growth, MIN_JOBS_PAIRS).alias(
            "jobs_corr"
        ),
    )
    return (
        _join_selection_metrics(selections, request_metrics, market_metrics)
        .filter(isnotnull("rate_latest") & (col("has_fund") | col("has_benchmark")))
        .select("selection_id", "ticker", "sector_name", *MARKET_METRICS, *FUND_METRICS)
    )


def selection_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the two ``correlation_snapshot`` metrics for each selection's fund and window.

    A month is included if its first day is in the window. Every selection is returned, even if
    both metrics are null.
    """
    panel = Panel(spark, source)
    selections = read_table(spark, source, SELECTIONS)
    requests = selections.select(REQUEST_KEY).distinct()
    prices = _rows_in_window(
        requests, panel.rows(EQUITIES), "ticker", month_key("period_date")
    )
    correlations = (
        join_prices_benchmark_rate(panel, prices)
        .groupBy(*REQUEST_KEY)
        .agg(*snapshot_aggregates())
    )
    joined_df = _join_selection_metrics(selections, correlations)
    return joined_df.select(
        "selection_id", "ticker", "corr_spx_unemp", "corr_etf_unemp"
    )


def _rows_in_window(
    requests: DataFrame, series_df: DataFrame, join_key: str, date_col: Column
) -> DataFrame:
    """Join each request to the rows of its series that fall within its window."""
    joined_df = salted_join(requests, series_df, [join_key], spread_by=REQUEST_KEY)
    return joined_df.filter(date_col.between(col("start_date"), col("end_date")))


def _request_months(panel: Panel, selections: DataFrame) -> DataFrame:
    """Return distinct requests with ``fund`` and ``sector`` arrays of in-window monthly means."""
    tickers = checkpoint_to_scratch(
        panel.with_sector_name(selections.select("ticker").distinct())
    )
    prices = repartition_by_series(
        filter_series(panel.rows(EQUITIES), "ticker", tickers), "ticker"
    )
    # Aggregate by day rather than by month, because a window may start or end mid-month.
    fund_histories = _collect_daily_totals(prices, "ticker", "monthly_return", "fund")
    sector_histories = _collect_daily_totals(
        panel.rows(SECTORS), "sector_name", "employment_thousands", "sector"
    )
    with_sector = salted_join(
        tickers, sector_histories, ["sector_name"], ["ticker"], "left"
    )
    histories = with_sector.join(fund_histories, "ticker", "left")
    requests = salted_join(
        selections.select(REQUEST_KEY).distinct(), histories, ["ticker"], WINDOW_COLUMNS
    )
    for name in ("fund", "sector"):
        monthly_means = monthly_means_between(col(name), *map(col, WINDOW_COLUMNS))
        requests = requests.withColumn(name, with_pushdown_barrier(monthly_means))
    return requests


def _collect_daily_totals(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    daily_totals = df.groupBy(key_col, col("period_date").alias("day")).agg(
        zeroifnull(F.sum(value_col)).alias("total"), count(value_col).alias("n")
    )
    return daily_totals.groupBy(key_col).agg(
        sort_array(collect_list(struct("day", "total", "n"))).alias(output_col)
    )


def _market_months(panel: Panel, selections: DataFrame) -> DataFrame:
    """Compute ``unemployment_rate``, ``has_benchmark`` and ``spx_return`` per window and month."""
    market_df = union_all([panel.rows(HEADLINE), panel.benchmark_rows()])
    # Reverse the keys: Spark would optimize away a repartition in the key order of ``distinct``.
    windows = spread(
        selections.select(WINDOW_COLUMNS).distinct(), *reversed(WINDOW_COLUMNS)
    )
    # Explode each window into years to turn the range join into an equi-join. The broadcast side
    # is bounded in size: two series with one row per date.
    years = explode(sequence(year("start_date"), year("end_date")))
    joined_df = (
        windows.withColumn("year", years)
        .join(broadcast(market_df.withColumn("year", year("period_date"))), "year")
        .filter(col("period_date").between(col("start_date"), col("end_date")))
    )
    return aggregate_monthly(
        joined_df,
        WINDOW_COLUMNS,
        unemployment_rate=avg("unemployment_rate"),
        has_benchmark=count("ticker") > 0,
        spx_return=avg("monthly_return"),
    )


def _join_selection_metrics(selections: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join per-request or per-window metrics onto the selections."""
    joined_df = selections
    for metric_df in metric_dfs:
        join_keys = [name for name in REQUEST_KEY if name in metric_df.columns]
        joined_df = salted_join(
            joined_df,
            metric_df,
            join_keys,
            ["selection_id"],
            "left",
            count_in=selections,
        )
    return joined_df
