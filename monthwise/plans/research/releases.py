"""Event study of fund returns on the days when employment figures are first published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)

from monthwise.defaults import BENCHMARK_SYMBOLS, MIN_JOBS_PAIRS
from monthwise.functions.months import shift_months
from monthwise.functions.statistics import pearson, relative_change
from monthwise.operators.filters import filter_series
from monthwise.operators.lookups import label_series, map_ticker_to_sector
from monthwise.operators.reshape import union_all
from monthwise.operators.series import collect_history, series_window
from monthwise.plans.etl.feeds import daily_returns
from monthwise.schemas import (
    DAILY_PRICES,
    ETF_SECTORS,
    ETF_UNIVERSE,
    SECTOR_LABELS,
    SERIES_ARCHIVE,
    SERIES_RESPONSES,
)
from monthwise.sources.responses import valid_observations
from monthwise.sources.tables import Source, read_table


def release_day_reaction(
    spark: SparkSession, source: Source, *, benchmark: str = BENCHMARK_SYMBOLS[0]
) -> DataFrame:
    """Summarize each listed fund's excess returns over the benchmark on its sector's release days.

    ``n_releases`` counts the days with both a sector release and an excess return for the fund.
    ``mean_abs_excess`` is the mean absolute excess return, and ``news_corr`` is the correlation of
    excess returns with the released growth. Fund and benchmark returns must have the same start and
    end dates.
    """
    feeds = (
        read_table(spark, source, table) for table in (SERIES_ARCHIVE, SERIES_RESPONSES)
    )
    news = (
        label_series(
            release_news(union_all(feeds)), read_table(spark, source, SECTOR_LABELS)
        )
        .groupBy("sector_name", col("day").alias("trade_date"))
        .agg(avg("news").alias("news"))
    )
    universe = read_table(spark, source, ETF_UNIVERSE).select("ticker")
    funds = map_ticker_to_sector(universe, read_table(spark, source, ETF_SECTORS))

    # All three broadcasts hold only dates or one ticker's daily rows, so their size is bounded by
    # the date range.
    join_keys = ["trade_date", "previous_date"]
    release_days = news.select("trade_date").distinct()
    market = (
        filter_series(daily_returns(spark, source), "ticker", [benchmark])
        .select(*join_keys, col("daily_return").alias("market"))
        .filter(isnotnull("market"))
        .join(broadcast(release_days), "trade_date", "left_semi")
    )
    quotes = read_table(spark, source, DAILY_PRICES).join(
        broadcast(_spanned_trade_dates(market)), "trade_date", "left_semi"
    )
    joined = daily_returns(spark, {DAILY_PRICES.name: quotes}).join(
        broadcast(market), join_keys
    )
    excess_returns = joined.select(
        "ticker", "trade_date", (col("daily_return") - col("market")).alias("excess")
    )
    reactions = (
        excess_returns.filter(isnotnull("excess"))
        .join(funds, "ticker")
        .join(news, ["sector_name", "trade_date"])
        .groupBy("ticker")
        .agg(
            count("*").alias("n_releases"),
            avg(F.abs("excess")).alias("mean_abs_excess"),
            pearson("excess", "news", MIN_JOBS_PAIRS).alias("news_corr"),
        )
    )
    return funds.join(reactions, "ticker", "left").fillna({"n_releases": 0})


def release_news(responses: DataFrame) -> DataFrame:
    """Return ``(sector_code, day, news)`` for each fetch date that advanced a series' latest month.

    ``news`` is that month's month-over-month growth, using both values as fetched on that date.
    """
    keys = [
        col("series_id").alias("sector_code"),
        col("fetched_at").cast("date").alias("day"),
    ]
    # Of two consecutive months, one is odd and one even, so only the latest odd and even month per
    # fetch date are needed. Map-side aggregation can then drop the other months before the shuffle.
    observation = struct(
        col("period_date").alias("ym"), col("obs_value").alias("level")
    )
    odd, even = (
        F.max(when(F.month("period_date") % 2 == n, observation)) for n in (1, 0)
    )
    snapshots = (
        valid_observations(responses, ["fetched_at"])
        .groupBy(*keys)
        .agg(odd.alias("odd"), even.alias("even"))
        .select("sector_code", "day", inline(array("odd", "even")))
        .groupBy("sector_code", "day")
        .agg(F.max("ym").alias("newest"), collect_history("level").alias("levels"))
    )
    max_ym = col("newest")
    levels = (
        try_element_at("levels", month) for month in (max_ym, shift_months(max_ym, -1))
    )
    prior_days = series_window(["sector_code"], "day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        snapshots.select(
            "sector_code", "day", max_ym, relative_change(*levels).alias("news")
        )
        .withColumn(
            "is_release", coalesce(max_ym > F.max(max_ym).over(prior_days), lit(True))
        )
        .filter(col("is_release") & isnotnull("news"))
        .select("sector_code", "day", "news")
    )


def _spanned_trade_dates(periods: DataFrame) -> DataFrame:
    """Explode each return period into all dates from ``previous_date`` to ``trade_date`` inclusive.

    Intermediate dates are needed because a ticker with a price on one has a shorter return period.
    """
    return periods.select(
        explode(sequence("previous_date", "trade_date")).alias("trade_date")
    )
