"""Correlation-based similarity search and clustering on recent fund returns and sector growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from monthwise.operators.components import connected_components
from monthwise.operators.filters import filter_period
from monthwise.operators.similarity import (
    correlated_pairs,
    build_profiles,
    spanning_links,
    top_matches,
)
from monthwise.operators.skew import salted_join
from monthwise.plans.panel import Panel, trailing_period
from monthwise.schemas import EQUITIES, SECTORS
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source

RECENT_MONTHS = 60
NEAR_DUPLICATE_CORRELATION = 0.95


def fund_profiles(spark: SparkSession, source: Source, n_months: int) -> DataFrame:
    """Build ``(ticker, profile)`` for funds with returns in all the table's last ``n_months``."""
    panel = Panel(spark, source, trailing_period(spark, source, n_months, EQUITIES))
    return build_profiles(panel.fund_returns(), "ticker", "monthly_return", n_months)


def best_matching_sectors(
    spark: SparkSession,
    source: Source,
    *,
    n_sectors: int = 3,
    n_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Find the ``n_sectors`` sectors whose growth correlates best with each fund's returns.

    This validates the manual sector mapping: a fund's mapped sector should be among the matches.
    """
    period = trailing_period(spark, source, n_months, EQUITIES, SECTORS)
    returns = Panel(spark, source, period).fund_returns()
    # Compute growth before filtering, as the first month's growth depends on the previous month.
    growth = filter_period(Panel(spark, source).sector_months(), *period, day="ym")
    matches = top_matches(
        build_profiles(returns, "ticker", "monthly_return", n_months),
        "ticker",
        build_profiles(growth, "sector_name", "growth", n_months),
        "sector_name",
        n_sectors,
    )
    return matches.select(
        "ticker", "place", "sector_name", col("corr").alias("jobs_corr")
    )


def approx_similar_funds(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = NEAR_DUPLICATE_CORRELATION,
    recall: float = 0.999,
    n_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Find fund pairs across the whole universe whose return correlation meets ``threshold``.

    There are no false positives. Each qualifying pair is found with probability ``recall`` or more.
    """
    pairs = correlated_pairs(
        fund_profiles(spark, source, n_months), "ticker", threshold, recall
    )
    return pairs.toDF("ticker_a", "ticker_b", "return_corr")


def comovement_groups(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = NEAR_DUPLICATE_CORRELATION,
    recall: float = 1.0,
    n_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Group each sector's funds into connected components of near-duplicates.

    A group is identified by its lowest ticker, and a fund with no near-duplicate is a singleton.
    Groups are exact by default. For sectors with many millions of funds, a ``recall`` such as
    0.9999 is far cheaper, and finds each edge with at least that probability.
    """
    profiles = fund_profiles(spark, source, n_months)
    funds = checkpoint_to_scratch(Panel(spark, source).with_sector_name(profiles))
    edges = spanning_links(funds, "ticker", "sector_name", threshold, recall)
    non_root_members = connected_components(edges, "a", "b").toDF(
        "ticker", "group_ticker"
    )
    sizes = non_root_members.groupBy("group_ticker").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = funds.join(non_root_members, "ticker", "left").select(
        "ticker",
        "sector_name",
        coalesce("group_ticker", "ticker").alias("group_ticker"),
    )
    with_sizes = salted_join(
        grouped, sizes, ["group_ticker"], spread_by=["ticker"], how="left"
    )
    return with_sizes.select(*grouped.columns, "group_size").fillna({"group_size": 1})
