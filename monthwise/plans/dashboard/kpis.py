"""KPI metrics and display labels for the three dashboard tiles."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from monthwise.functions.formatting import (
    format_kpi,
    concat_with_separator,
    fill_null_with_dash,
)
from monthwise.operators.filters import SeriesList
from monthwise.operators.reshape import union_all
from monthwise.operators.series import (
    calendar_deltas,
    momentum,
    momentum_aggregates,
    with_recency_rank,
)
from monthwise.plans.dashboard.correlations import jobs_corr
from monthwise.plans.panel import Panel, resolve_window, monthly_prices
from monthwise.schemas import EQUITIES
from monthwise.sources.tables import Source

RATE_METRICS = {
    "latest_value": "rate_latest",
    "delta_1m": "rate_mom",
    "delta_12m": "rate_yoy",
}
MARKET_METRICS = [*RATE_METRICS.values(), "spx_1m", "spx_3m", "spx_12m"]
FUND_METRICS = ["etf_1m", "etf_3m", "etf_12m", "jobs_corr"]


def kpi_summary(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    benchmark: str | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Compute per-fund KPIs: latest rate and deltas, benchmark and fund momentum, jobs correlation.

    A fund is included if the window contains an unemployment rate and a fund or benchmark price.
    Only prices within the window are read; the fund list relies on the stored tickers alone.
    """
    panel = Panel(
        spark, source, resolve_window(spark, source, start, end), benchmark, funds
    )
    market_metrics, has_benchmark = _compute_market_metrics(panel)

    monthly_df = panel.with_sector_figure(
        monthly_prices(panel.rows(EQUITIES)), "growth"
    )
    fund_metrics = (
        with_recency_rank(monthly_df, ["ticker"], "ym", "monthly_return")
        .groupBy("ticker")
        .agg(*momentum_aggregates("monthly_return", "etf"), jobs_corr())
    )
    if has_benchmark:
        fund_metrics = panel.funds().join(fund_metrics, "ticker", "left")
    with_sector = panel.with_sector_name(fund_metrics)
    market_cols = (
        lit(market_metrics[name]).cast("double").alias(name) for name in MARKET_METRICS
    )
    summary = with_sector.select("ticker", "sector_name", *market_cols, *FUND_METRICS)
    return summary.filter(isnotnull("rate_latest"))


def kpi_labels(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    benchmark: str | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Format each fund's KPIs as headline and detail text for the three tiles.

    Null metrics render as a dash. A momentum tile needs at least twelve returns to show details.
    """
    summary = kpi_summary(
        spark, source, start=start, end=end, benchmark=benchmark, funds=funds
    )
    return summary.select("ticker", format_kpi_tiles())


def format_kpi_tiles() -> Column:
    """Explode a KPI row into three ``(tile, value_text, detail_text)`` rows."""

    def build_tile(name: str, value: Column, detail: Column) -> Column:
        return struct(
            lit(name).alias("tile"),
            fill_null_with_dash(value).alias("value_text"),
            fill_null_with_dash(detail).alias("detail_text"),
        )

    def build_momentum_tile(name: str, prefix: str, *extra_details: Column) -> Column:
        quarter_text = format_kpi(f"{prefix}_3m", "return", prefix="3m ")
        year_text = format_kpi(f"{prefix}_12m", "return", prefix="12m ")
        has_both_returns = isnotnull(f"{prefix}_3m") & isnotnull(f"{prefix}_12m")
        detail = when(
            has_both_returns,
            concat_with_separator(quarter_text, year_text, *extra_details),
        )
        return build_tile(name, format_kpi(f"{prefix}_1m", "return"), detail)

    rate_changes = concat_with_separator(
        fill_null_with_dash(format_kpi("rate_mom", "change", suffix=" MoM")),
        format_kpi("rate_yoy", "change", suffix=" YoY"),
    )
    correlation = concat(
        lit("corr "), fill_null_with_dash(format_kpi("jobs_corr", "correlation"))
    )
    return inline(
        array(
            build_tile("rate", format_kpi("rate_latest", "level"), rate_changes),
            build_momentum_tile("benchmark", "spx"),
            build_momentum_tile("fund", "etf", correlation),
        )
    )


def _compute_market_metrics(panel: Panel) -> tuple[dict[str, float | None], bool]:
    """Return the six metrics shared by all funds, and whether the benchmark has a price."""
    rate_deltas = calendar_deltas(panel.rate_months(), [], "unemployment_rate")
    spx_momentum = momentum(
        monthly_prices(panel.benchmark_rows()), ["ticker"], "monthly_return", "spx"
    )
    combined_df = union_all(
        [rate_deltas.withColumnsRenamed(RATE_METRICS), spx_momentum]
    )
    *metric_values, n_benchmarks = combined_df.agg(
        *map(F.max, MARKET_METRICS), count("ticker")
    ).first()
    return dict(zip(MARKET_METRICS, metric_values)), n_benchmarks > 0
