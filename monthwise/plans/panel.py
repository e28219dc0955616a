"""Monthly views of the stored tables, shared by all analyses.

Prices are shuffled once by ticker, or not at all if the table is bucketed. The unemployment rate
and the benchmark are broadcast, and each fund is joined to its sector's history as a single packed
value, so per-fund windows and aggregations need no further shuffle.
"""

from collections.abc import Iterable
from datetime import date
from functools import cache, cached_property, partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnotnull

from monthwise.defaults import BENCHMARK_SYMBOLS
from monthwise.functions.months import month_number, add_months_to_date
from monthwise.operators.align import pack_timeline, timeline_value_at
from monthwise.operators.filters import Bounds, SeriesList, filter_period, filter_series
from monthwise.operators.lookups import (
    filter_available_funds,
    map_ticker_to_sector,
    resolve_symbol,
)
from monthwise.operators.series import (
    repartition_by_series,
    aggregate_monthly,
    period_return,
)
from monthwise.operators.skew import salted_join
from monthwise.schemas import (
    EQUITIES,
    ETF_SECTORS,
    ETF_UNIVERSE,
    HEADLINE,
    MONTHLY_TABLES,
    SECTORS,
    MonthlyTable,
)
from monthwise.sources.coverage import date_ranges, stored_tickers
from monthwise.sources.tables import Source, read_table
from monthwise.sources.warehouse import Warehouse

SectorMetric = Literal["employment_thousands", "growth"]


class Period(NamedTuple):
    """An inclusive date range, which is empty if either bound is ``None``."""

    start: date | str | None
    end: date | str | None
    bounds: Bounds = "exact"

    def years(self) -> range:
        """Return the calendar years that overlap the period."""
        if self.start is None or self.end is None:
            return range(0)
        return range(int(str(self.start)[:4]), int(str(self.end)[:4]) + 1)


EMPTY_PERIOD = Period(None, None)


def coverage_bounds(
    spark: SparkSession, source: Source, tables: Iterable[MonthlyTable] = MONTHLY_TABLES
) -> dict[str, Period]:
    """Return the first and last month of each non-empty table, keyed by table name."""
    ranges = date_ranges(spark, source, tables)
    return {
        name: Period(*(day.replace(day=1) for day in bounds))
        for name, bounds in ranges.items()
    }


def common_window(spark: SparkSession, source: Source) -> Period:
    """Return the intersection of the tables' month ranges, with first-of-month bounds."""
    periods = coverage_bounds(spark, source).values()
    if len(periods) < len(MONTHLY_TABLES):
        return EMPTY_PERIOD
    start = max(period.start for period in periods)
    end = min(period.end for period in periods)
    return Period(start, end) if start <= end else EMPTY_PERIOD


def resolve_window(
    spark: SparkSession,
    source: Source,
    start: date | str | None,
    end: date | str | None,
    bounds: Bounds = "exact",
) -> Period:
    """Return the requested period, filling any missing bound from ``common_window``."""
    if start is None or end is None:
        default = common_window(spark, source)
        start = start or default.start
        end = end or default.end
    return Period(start, end, bounds)


def trailing_period(
    spark: SparkSession, source: Source, n_months: int, *tables: MonthlyTable
) -> Period:
    """Return ``n_months`` whole months, ending at the earliest end month among ``tables``."""
    periods = coverage_bounds(spark, source, tables).values()
    if len(periods) < len(tables):
        return EMPTY_PERIOD
    end_month = min(period.end for period in periods)
    return Period(
        add_months_to_date(end_month, 1 - n_months), end_month, "whole_months"
    )


def monthly_prices(equities: DataFrame) -> DataFrame:
    """Return the maximum ``adj_close`` and mean ``monthly_return`` per ``ticker`` and ``ym``.

    The table already has about one row per ticker and month, so rows per ticker are bounded.
    Repartitioning by ticker up front lets downstream steps reuse the partitioning.
    """
    return aggregate_monthly(
        repartition_by_series(equities, "ticker"),
        ["ticker"],
        adj_close=F.max("adj_close"),
        monthly_return=avg("monthly_return"),
    )


def monthly_returns(equities: DataFrame) -> DataFrame:
    """Return ``(ticker, ym, monthly_return)`` for months with a non-null return."""
    return monthly_prices(equities.filter(isnotnull("monthly_return"))).drop(
        "adj_close"
    )


def monthly_rate(headline: DataFrame) -> DataFrame:
    """Return the mean ``unemployment_rate`` per ``ym``."""
    return aggregate_monthly(headline, [], unemployment_rate=avg("unemployment_rate"))


def monthly_employment(sectors: DataFrame) -> DataFrame:
    """The mean ``employment_thousands`` per ``sector_code`` and ``ym``, partitioned by code."""
    by_code = repartition_by_series(sectors, "sector_code")
    return aggregate_monthly(
        by_code, ["sector_code"], employment_thousands=avg("employment_thousands")
    )


def monthly_sector_jobs(sectors: DataFrame) -> DataFrame:
    """Per ``sector_name`` and ``ym``, the mean ``employment_thousands`` and its ``growth``.

    It is a mean, never a sum, because the series mix totals with their parts. Any number of codes
    can share a name, so months are aggregated before a name's rows are brought together.
    """
    named_sectors = sectors.filter(isnotnull("sector_name"))
    monthly = aggregate_monthly(
        named_sectors, ["sector_name"], employment_thousands=avg("employment_thousands")
    )
    return period_return(
        monthly, ["sector_name"], "ym", "employment_thousands", "growth"
    )


class Panel:
    """Monthly series for one analysis, scoped to a period, a benchmark and a set of funds.

    The defaults are the full history, the benchmark symbol found in the data, and ``etf_universe``.
    The period filter is applied first, so growth and momentum never use data from before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        period: Period | None = None,
        benchmark: str | None = None,
        funds: SeriesList = None,
    ):
        self.period = period
        self._benchmark = benchmark
        self._funds = funds
        # Reading a table triggers a file listing, so memoise the reads.
        self._read = self._read_period = cache(partial(read_table, spark, source))
        if isinstance(source, Warehouse) and period is not None:
            self._read_period = cache(partial(source.read, partitions=period.years()))
        self._stored_tickers = cache(partial(stored_tickers, spark, source))

    @cached_property
    def benchmark(self) -> str:
        """The benchmark's ticker."""
        *preferred, fallback = BENCHMARK_SYMBOLS
        return (
            self._benchmark
            or resolve_symbol(self._stored_tickers(), preferred)
            or fallback
        )

    def rows(self, table: MonthlyTable) -> DataFrame:
        """Read a table, filtered to the period."""
        if self.period is None:
            return self._read(table)
        return filter_period(self._read_period(table), *self.period)

    def rate_months(self) -> DataFrame:
        """Return the monthly unemployment rate for the period."""
        return monthly_rate(self.rows(HEADLINE))

    def sector_months(self) -> DataFrame:
        """Return ``monthly_sector_jobs``, filtered to the funds' sectors if funds were given."""
        monthly = monthly_sector_jobs(self.rows(SECTORS))
        return filter_series(monthly, "sector_name", self._chosen_sectors)

    def benchmark_rows(self) -> DataFrame:
        """Return the benchmark's stored rows for the period."""
        return filter_series(self.rows(EQUITIES), "ticker", [self.benchmark])

    def benchmark_returns(self) -> DataFrame:
        """Return ``(ym, spx_return)`` for months with a non-null benchmark return."""
        with_return = self.benchmark_rows().filter(isnotnull("monthly_return"))
        return aggregate_monthly(with_return, [], spx_return=avg("monthly_return"))

    def funds(self) -> DataFrame:
        """Return the ``ticker`` of every fund with a stored price, regardless of the period."""
        if self._funds is not None:
            return self._listed
        return filter_available_funds(self._listed, self._stored_tickers())

    def of_funds(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ticker`` is one of the panel's funds."""
        return filter_series(
            df, "ticker", self._listed if self._funds is None else self._funds
        )

    def fund_returns(self) -> DataFrame:
        """Return ``monthly_returns`` for the panel's funds."""
        return self.of_funds(monthly_returns(self.rows(EQUITIES)))

    def with_sector_name(self, df: DataFrame) -> DataFrame:
        """Add the ``sector_name`` of each row's ticker."""
        return map_ticker_to_sector(df, self._read(ETF_SECTORS))

    def sector_timelines(self, tickers: DataFrame, metric: SectorMetric) -> DataFrame:
        """Return one row per ticker with ``sector_name`` and a packed ``timeline`` of ``metric``.

        Many tickers can map to the default sector, so the join is salted to mitigate skew.
        """
        timelines = pack_timeline(
            self.sector_months(),
            ["sector_name"],
            "employment_thousands",
            "timeline",
            as_changes=metric == "growth",
        )
        ticker_sectors = self.with_sector_name(tickers)
        return salted_join(
            ticker_sectors, timelines, ["sector_name"], spread_by=["ticker"], how="left"
        )

    def with_sector_timeline(self, df: DataFrame, metric: SectorMetric) -> DataFrame:
        """Filter to the panel's funds and join their ``sector_timelines`` on ``ticker``."""
        filtered = df if self._funds is None else self.of_funds(df)
        return filtered.join(self.sector_timelines(self._listed, metric), "ticker")

    def with_sector_figure(self, monthly: DataFrame, metric: SectorMetric) -> DataFrame:
        """Return fund rows with ``sector_name`` and the same month's sector metric, if any."""
        joined = self.with_sector_timeline(monthly, metric)
        return joined.withColumn(
            metric, timeline_value_at("timeline", month_number("ym"))
        ).drop("timeline")

    def jobs_pairs(self) -> DataFrame:
        """Return the fund-months that have both a ``monthly_return`` and sector ``growth``."""
        returns = monthly_returns(self.rows(EQUITIES))
        return self.with_sector_figure(returns, "growth").filter(isnotnull("growth"))

    @cached_property
    def _listed(self) -> DataFrame:
        if self._funds is None:
            return self._read(ETF_UNIVERSE).select("ticker")
        return filter_series(self._stored_tickers(), "ticker", self._funds).distinct()

    @cached_property
    def _chosen_sectors(self) -> SeriesList:
        if self._funds is None:
            return None
        sector_names = (
            self.with_sector_name(self._listed).select("sector_name").distinct()
        )
        if isinstance(self._funds, DataFrame):
            return sector_names
        # The caller's fund list bounds the collect size, and a list enables predicate pushdown.
        return [row.sector_name for row in sector_names.collect()]
