"""Profiling, coverage and consistency checks for the three monthly tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    sign,
    size,
    struct,
    upper,
    when,
)

from monthwise.functions.months import month_key, month_number
from monthwise.operators.align import timeline_value_at
from monthwise.operators.reshape import stack, union_all
from monthwise.operators.series import (
    head_per_series,
    series_window,
    month_gaps,
    period_return,
    tail_per_series,
)
from monthwise.operators.skew import repartition_by_size
from monthwise.plans.panel import Panel, coverage_bounds
from monthwise.schemas import (
    DAILY_PRICES,
    EQUITIES,
    ETF_SECTORS,
    ETF_UNIVERSE,
    SECTORS,
    MonthlyTable,
)
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source, read_monthly_tables, read_table

SERIES_KEY = ["table_name", "series_key"]


def profile_table(table: MonthlyTable, df: DataFrame) -> DataFrame:
    """Return one row with a table's row count, columns, series count, and first and last month."""
    n_series = (
        count_distinct(table.series) if table.series else sign(count("*")).cast("long")
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
        n_series.alias("n_series"),
        month_key(F.min("period_date")).alias("first_month"),
        month_key(F.max("period_date")).alias("last_month"),
    )


def table_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each monthly table and compute the date range common to all three.

    That range is the dashboard's default. It is null if a table is empty or they do not overlap.
    """
    tables = read_monthly_tables(spark, source)
    profiles = union_all(profile_table(table, df) for table, df in tables.items())
    start = F.max("first_month")
    end = F.min("last_month")
    has_overlap = (F.min("n_rows") > 0) & (start <= end)
    summary = profiles.agg(
        collect_list(struct(*profiles.columns)).alias("three_shapes"),
        when(has_overlap, start).alias("common_start"),
        when(has_overlap, end).alias("common_end"),
    )
    return summary.select(inline("three_shapes"), "common_start", "common_end")


def series_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the date range, row and month counts, and staleness of each stored series.

    ``months_behind`` is measured from the table's last month. A positive value means that the
    series has ended or is no longer being delivered.
    """
    tables = read_monthly_tables(spark, source)
    per_series = (
        repartition_by_size(stack(tables), *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            count("*").alias("n_rows"),
            count_distinct(month_key("period_date")).alias("n_months"),
        )
    )
    end_dates = (
        when(col("table_name") == name, bounds.end)
        for name, bounds in coverage_bounds(spark, source).items()
    )
    months_behind = month_number(coalesce(*end_dates, "last_date")) - month_number(
        "last_date"
    )
    return per_series.withColumn("months_behind", months_behind)


def missing_months(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in stored series, where a monthly change would silently span several months."""
    return month_gaps(
        stack(read_monthly_tables(spark, source)), SERIES_KEY, "period_date"
    )


def series_head_and_tail(
    spark: SparkSession, source: Source, *, n_head: int = 8, n_tail: int = 12
) -> DataFrame:
    """Return the earliest ``n_head`` and latest ``n_tail`` rows per ticker for inspection."""
    prices = read_table(spark, source, EQUITIES)
    samples = {
        "head": head_per_series(prices, ["ticker"], "period_date", n_head),
        "tail": tail_per_series(prices, ["ticker"], "period_date", n_tail),
    }
    combined = union_all(
        df.withColumn("side", lit(side)) for side, df in samples.items()
    )
    return combined.select(
        "ticker", "side", "place", "period_date", "adj_close", "monthly_return"
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null returns per ticker and overall.

    ``as_expected`` is true if a ticker's first return is its only null. In the row with scope
    ``all``, it is true if that holds for every ticker.
    """
    is_null_return = isnull("monthly_return")
    last_null_date = F.max(when(is_null_return, col("period_date")))
    per_ticker = (
        read_table(spark, source, EQUITIES)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_null_return).alias("null_returns"),
            last_null_date.eqNullSafe(F.min("period_date")).alias("as_expected"),
        )
    )
    overall = per_ticker.agg(
        lit("all").alias("scope"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        coalesce(F.sum("null_returns"), lit(0)).alias("null_returns"),
        (count_if(~col("as_expected")) == 0).alias("as_expected"),
    )
    return union_all([per_ticker.select(lit("ticker").alias("scope"), "*"), overall])


def stored_return_audit(
    spark: SparkSession, source: Source, *, tolerance: float = 0.0001
) -> DataFrame:
    """Find stored returns inconsistent with stored prices, e.g. after a partial load or a split.

    A return is ``missing`` if only the recomputed value exists, ``unexpected`` if only the stored
    value exists, and ``differs`` if their absolute difference exceeds ``tolerance``.
    """
    prices = read_table(spark, source, EQUITIES)
    audited = period_return(
        prices, ["ticker"], "period_date", "adj_close", "expected_return"
    )
    stored = col("monthly_return")
    expected = col("expected_return")
    problem = (
        when(stored.isNull() & expected.isNotNull(), "missing")
        .when(stored.isNotNull() & expected.isNull(), "unexpected")
        .when(F.abs(stored - expected) > tolerance, "differs")
    )
    findings = audited.select(
        "ticker", "period_date", stored, expected, problem.alias("problem")
    )
    return findings.filter(isnotnull("problem"))


def mapping_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each ticker appears in the ETF universe, sector mapping and price table.

    ``shared_months`` counts the months with both a price row and sector employment. A fund with
    none cannot be compared with employment.
    """
    flag_tables = {
        "is_listed": ETF_UNIVERSE,
        "is_mapped": ETF_SECTORS,
        "has_prices": EQUITIES,
    }
    occurrences = union_all(
        read_table(spark, source, table).withColumn(flag, lit(True))
        for flag, table in flag_tables.items()
    )
    tickers = occurrences.groupBy("ticker").agg(
        *((count(flag) > 0).alias(flag) for flag in flag_tables),
        collect_set(month_number("period_date")).alias("months"),
    )
    panel = Panel(spark, source)
    overlap = F.filter(
        "months", lambda month: timeline_value_at("timeline", month).isNotNull()
    )
    return panel.sector_timelines(tickers, "employment_thousands").select(
        "ticker",
        *flag_tables,
        "sector_name",
        size(overlap).cast("long").alias("shared_months"),
    )


def sector_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date ranges over which each employment series had the same sector name.

    The dashboard looks up sectors by name, so a second span means that a series was silently
    reassigned from one sector's aggregates to another's.
    """
    window = series_window(["sector_code"], "period_date")
    is_same_name = col("sector_name").eqNullSafe(lag("sector_name").over(window))
    is_span_start = (row_number().over(window) == 1) | ~is_same_name
    return (
        read_table(spark, source, SECTORS)
        .withColumn("opens_span", is_span_start)
        .withColumn("span", count_if("opens_span").over(window).cast("int"))
        .groupBy("sector_code", "span", "sector_name")
        .agg(
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            count("*").alias("n_rows"),
        )
    )


def ticker_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed or stored tickers that differ from another only in case, padding or a caret.

    Tickers are matched exactly, so each variant splits off part of a series' history.
    ``usual_ticker`` is the canonical spelling, defined as the one with the most rows.
    """
    occurrences = union_all(
        read_table(spark, source, table).select("ticker", lit(True).alias(name))
        for name, table in (("feed_rows", DAILY_PRICES), ("stored_rows", EQUITIES))
    )
    variants = checkpoint_to_scratch(
        occurrences.groupBy("ticker")
        .agg(*(count(name).alias(name) for name in ("feed_rows", "stored_rows")))
        .withColumn("symbol", upper(btrim("ticker", lit(" ^"))))
    )
    sort_key = struct(-(col("feed_rows") + col("stored_rows")), "ticker")
    canonical = variants.groupBy("symbol").agg(
        min_by("ticker", sort_key).alias("usual_ticker")
    )
    return (
        variants.join(canonical, "symbol")
        .filter(col("ticker") != col("usual_ticker"))
        .select("ticker", "usual_ticker", "feed_rows", "stored_rows")
    )
