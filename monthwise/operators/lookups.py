"""Joins against the label, fund and sector lookup tables.

These tables grow with the data, so none has a broadcast hint. Spark broadcasts a table when its
measured size allows, and falls back to a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from monthwise.defaults import DEFAULT_SECTOR


def label_series(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``sector_name`` for each ``sector_code``, falling back to the code itself."""
    labelled = df.join(
        labels.select("sector_code", "sector_name"), "sector_code", "left"
    )
    return labelled.withColumn("sector_name", coalesce("sector_name", "sector_code"))


def map_ticker_to_sector(
    df: DataFrame, mapping: DataFrame, default: str = DEFAULT_SECTOR
) -> DataFrame:
    """Add the benchmark ``sector_name`` for each ``ticker``, falling back to ``default``."""
    mapped = df.join(mapping.select("ticker", "sector_name"), "ticker", "left")
    return mapped.withColumn("sector_name", coalesce("sector_name", lit(default)))


def filter_available_funds(funds: DataFrame, prices: DataFrame) -> DataFrame:
    """Filter ``funds`` to those with price data."""
    return funds.join(prices.select("ticker").distinct(), "ticker")


def resolve_symbol(
    df: DataFrame, candidates: Sequence[str], key: str = "ticker"
) -> str | None:
    """Return the first candidate present in ``df``, or None. Each scan stops at its first match."""
    return next(
        (name for name in candidates if not df.filter(col(key) == name).isEmpty()), None
    )
