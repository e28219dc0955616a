"""Fund momentum and returns, both absolute and relative to the benchmark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    percentile_approx,
    rint,
    stddev_samp,
    struct,
    when,
)

from monthwise.defaults import TIE_DECIMALS
from monthwise.functions.months import month_number, shift_months
from monthwise.functions.statistics import compound_returns, relative_change, share
from monthwise.operators.align import align_monthly, timeline_value_at
from monthwise.operators.series import (
    repartition_by_series,
    series_window,
    latest_value,
    momentum_aggregates,
    aggregate_monthly,
    rolling_momentum,
    top_per_group,
    with_recency_rank,
)
from monthwise.plans.panel import Panel, monthly_prices, monthly_returns
from monthwise.schemas import EQUITIES
from monthwise.sources.tables import Source, read_table

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def latest_momentum(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticker's latest price and its compounded trailing 1, 3 and 12-month returns.

    Months without a return are skipped, and a horizon is null until there are that many returns.
    """
    monthly = aggregate_monthly(
        repartition_by_series(read_table(spark, source, EQUITIES), "ticker"),
        ["ticker"],
        last_date=F.max("period_date"),
        last_close=latest_value("period_date", "adj_close"),
        monthly_return=avg("monthly_return"),
    )
    return (
        with_recency_rank(monthly, ["ticker"], "ym", "monthly_return")
        .groupBy("ticker")
        .agg(
            F.max("last_date").alias("latest_date"),
            latest_value("last_date", "last_close").alias("latest_close"),
            *momentum_aggregates("monthly_return", "return"),
        )
    )


def momentum_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling 1, 3 and 12-month momentum for each ticker and month.

    No row uses data from after its month, so the result can be used in a backtest.
    """
    returns = monthly_returns(read_table(spark, source, EQUITIES))
    return rolling_momentum(returns, ["ticker"], "monthly_return").drop(
        "monthly_return"
    )


def momentum_leaders(
    spark: SparkSession, source: Source, *, n_leaders: int = 10
) -> DataFrame:
    """Rank each month's top funds by 12-month momentum, with excess returns over the benchmark.

    Ties are broken by ascending ticker. ``excess_12m`` is null in months without a benchmark value.
    """

    def compute_12m_momentum(returns: DataFrame) -> DataFrame:
        history = rolling_momentum(returns, ["ticker"], "monthly_return", [12])
        return history.filter(isnotnull("return_12m"))

    panel = Panel(spark, source)
    order_by = [rint(col("return_12m") * 10**TIE_DECIMALS).desc(), "ticker"]
    leaders = top_per_group(
        compute_12m_momentum(panel.fund_returns()), ["ym"], order_by, n_leaders
    )
    benchmark = compute_12m_momentum(monthly_returns(panel.benchmark_rows()))
    benchmark_12m = benchmark.select("ym", col("return_12m").alias("spx_12m"))
    excess = (col("return_12m") - col("spx_12m")).alias("excess_12m")
    joined = align_monthly(leaders, benchmark_12m, "left")
    return joined.select("ym", "place", "ticker", "return_12m", excess)


def annual_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute annual fund and benchmark returns, and December-to-December sector employment growth.

    Each return compounds all of that ticker's months in the year, so check ``n_months`` before
    comparing a fund's first or last year with the benchmark.
    """
    panel = Panel(spark, source)
    year = F.year("ym").alias("calendar_year")
    fund_years = (
        monthly_returns(panel.rows(EQUITIES))
        .groupBy("ticker", year)
        .agg(
            count("*").alias("n_months"),
            compound_returns(col("monthly_return")).alias("etf_return"),
        )
    )
    # Safe to broadcast: one row per calendar year, regardless of table size.
    benchmark_years = broadcast(
        panel.benchmark_returns()
        .groupBy(year)
        .agg(compound_returns(col("spx_return")).alias("spx_return"))
    )
    december = col("calendar_year") * 12 + 11
    growth = relative_change(
        timeline_value_at("timeline", december),
        timeline_value_at("timeline", december - 12),
    )
    return (
        panel.with_sector_timeline(fund_years, "employment_thousands")
        .join(benchmark_years, "calendar_year", "left")
        .select(*fund_years.columns, "spx_return", growth.alias("jobs_growth"))
    )


def fund_drawdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each fund's maximum drawdown and its sector's employment change over that period.

    Only positive prices are used. Funds with no drawdown are omitted.
    """
    panel = Panel(spark, source)
    window = series_window(["ticker"], "ym")
    drawdown = struct(
        "drawdown", col("ym").alias("trough"), col("high.ym").alias("peak")
    )
    max_drawdowns = (
        monthly_prices(panel.rows(EQUITIES).filter(col("adj_close") > 0))
        .withColumn("high", F.max(struct("adj_close", "ym")).over(window))
        .withColumn(
            "drawdown", relative_change(col("adj_close"), col("high.adj_close"))
        )
        .filter(col("drawdown") < 0)
        .groupBy("ticker")
        .agg(F.min(drawdown).alias("fall"))
    )
    jobs_at_peak = timeline_value_at("timeline", month_number("fall.peak"))
    jobs_at_trough = timeline_value_at("timeline", month_number("fall.trough"))
    return panel.with_sector_timeline(max_drawdowns, "employment_thousands").select(
        "ticker",
        "sector_name",
        col("fall.peak").alias("peak_month"),
        col("fall.trough").alias("trough_month"),
        "fall.drawdown",
        relative_change(jobs_at_trough, jobs_at_peak).alias("jobs_change"),
    )


def returns_by_rate_regime(
    spark: SparkSession, source: Source, *, steady_band: float = 0.001
) -> DataFrame:
    """Summarize each ticker's returns by rising, steady or falling year-over-year unemployment.

    A month is steady if its rate is within ``steady_band`` points of the rate twelve months before.
    """
    panel = Panel(spark, source)
    rates = panel.rate_months()
    prior_year = rates.select(
        shift_months("ym", 12).alias("ym"), col("unemployment_rate").alias("year_ago")
    )
    change = col("unemployment_rate") - col("year_ago")
    trend = when(change > steady_band, "rising").when(change < -steady_band, "falling")
    regimes = align_monthly(rates, prior_year).withColumn(
        "regime", trend.otherwise("steady")
    )
    return (
        align_monthly(monthly_returns(panel.rows(EQUITIES)), regimes)
        .groupBy("ticker", "regime")
        .agg(
            count("*").alias("n_months"),
            avg("monthly_return").alias("mean_return"),
            stddev_samp("monthly_return").alias("stddev_return"),
            share(col("monthly_return") > 0).alias("share_up"),
        )
    )


def approx_return_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each month's return quantiles across all tickers using mergeable sketches.

    Each percentile is an observed return with a relative rank error of at most ``rank_error``.
    """
    returns = read_table(spark, source, EQUITIES).filter(isnotnull("monthly_return"))
    sketch = percentile_approx(
        "monthly_return", list(QUANTILES.values()), int(1 / rank_error)
    )
    monthly = aggregate_monthly(returns, [], n_returns=count("*"), quantiles=sketch)
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly.select("ym", "n_returns", *quantile_cols)
