"""Correlations of returns with the unemployment rate and with sector employment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from monthwise.defaults import LAST_LABOUR_YEAR, MIN_JOBS_PAIRS, PINNED_RUN_DATE
from monthwise.functions.months import month_key
from monthwise.functions.statistics import pearson
from monthwise.operators.align import align_monthly
from monthwise.operators.filters import SeriesList
from monthwise.plans.etl.batches import (
    equity_rows,
    headline_rows,
    is_headline,
    sift_responses,
)
from monthwise.plans.panel import Panel, resolve_window
from monthwise.schemas import (
    DAILY_PRICES,
    EQUITIES,
    ETF_UNIVERSE,
    HEADLINE,
    SERIES_RESPONSES,
)
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.prices import month_end_closes, select_quotes
from monthwise.sources.tables import Source, read_table


def join_prices_benchmark_rate(panel: Panel, prices: DataFrame) -> DataFrame:
    """Join each price row to every benchmark row in its month and that month's mean rate.

    Months missing from any of the three inputs are dropped, so a fund with a short history also
    shortens the benchmark's sample.
    """

    def prepare_for_join(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "period_date": f"{prefix}_date",
            "monthly_return": f"{prefix}_return",
        }
        return df.withColumn("ym", month_key("period_date")).withColumnsRenamed(renames)

    spx_df = prepare_for_join(panel.benchmark_rows(), "spx").select(
        "ym", "spx_date", "spx_return"
    )
    return align_monthly(
        prepare_for_join(prices, "etf"), align_monthly(spx_df, panel.rate_months())
    )


def snapshot_aggregates() -> list[Column]:
    """Return aggregates that correlate benchmark and fund returns with the unemployment rate level.

    Apply these to the output of ``join_prices_benchmark_rate``.
    """
    return [
        pearson("spx_return", "unemployment_rate").alias("corr_spx_unemp"),
        pearson("etf_return", "unemployment_rate").alias("corr_etf_unemp"),
    ]


def jobs_corr() -> Column:
    """Return an aggregate expression correlating ``monthly_return`` with sector ``growth``."""
    return pearson("monthly_return", "growth", MIN_JOBS_PAIRS).alias("jobs_corr")


def correlation_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    benchmark: str | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Correlate each fund's returns, and the benchmark's, with the unemployment rate.

    Both correlations use only the months common to the fund, benchmark and rate, so they are
    comparable. Each requires at least two pairs and is null if either series is constant.
    """
    window = resolve_window(spark, source, start, end, "month_starts")
    return _build_snapshot(Panel(spark, source, window, benchmark, funds)).drop(
        "n_rows"
    )


def feeds_to_snapshot(
    spark: SparkSession, source: Source, *, run_date: date | None = PINNED_RUN_DATE
) -> DataFrame:
    """Compute the correlation snapshot over all months directly from the raw feeds.

    Stored tables are bypassed, so the result is independent of earlier loads.
    """
    quotes = select_quotes(read_table(spark, source, DAILY_PRICES), run_date=run_date)
    responses = read_table(spark, source, SERIES_RESPONSES)
    observations = sift_responses(
        responses, end_year=LAST_LABOUR_YEAR, wanted=is_headline()
    )
    ingested = {
        EQUITIES.name: checkpoint_to_scratch(equity_rows(month_end_closes(quotes))),
        HEADLINE.name: headline_rows(observations),
        ETF_UNIVERSE.name: read_table(spark, source, ETF_UNIVERSE),
    }
    # Ingested series have one row per month, so the row count equals the month count.
    return _build_snapshot(Panel(spark, ingested)).withColumnRenamed(
        "n_rows", "n_months"
    )


def align_three_way(
    spark: SparkSession,
    source: Source,
    *,
    benchmark: str | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Return the full history of fund returns, benchmark returns and the unemployment rate.

    This exposes the rows underlying the correlation snapshot for ad hoc analysis.
    """
    panel = Panel(spark, source, benchmark=benchmark, funds=funds)
    return join_prices_benchmark_rate(
        panel, panel.of_funds(panel.rows(EQUITIES))
    ).select(
        "ticker",
        "etf_date",
        "spx_date",
        "ym",
        "etf_return",
        "spx_return",
        "unemployment_rate",
    )


def jobs_return_correlation(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    funds: SeriesList = None,
) -> DataFrame:
    """Correlate each fund's monthly return with its sector's employment growth.

    ``n_pairs`` counts the months in the window that have both values. A fund with fewer than three,
    for example because its sector has no data, is still returned with a null correlation.
    """
    panel = Panel(spark, source, resolve_window(spark, source, start, end), funds=funds)
    corr_df = (
        panel.jobs_pairs()
        .groupBy("ticker")
        .agg(count("*").alias("n_pairs"), jobs_corr())
    )
    funds_df = panel.with_sector_name(panel.funds())
    return funds_df.join(corr_df, "ticker", "left").fillna({"n_pairs": 0})


def _build_snapshot(panel: Panel) -> DataFrame:
    joined_df = join_prices_benchmark_rate(panel, panel.rows(EQUITIES))
    corr_df = joined_df.groupBy("ticker").agg(
        count("*").alias("n_rows"), *snapshot_aggregates()
    )
    return panel.funds().join(corr_df, "ticker", "left").fillna({"n_rows": 0})
