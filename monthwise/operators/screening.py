"""Data quality checks that flag non-positive prices and one-day spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, when

from monthwise.defaults import SPIKE_FACTOR

NOT_POSITIVE, SPIKE = "not_positive", "spike"


def with_quarantine_reason(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    price_col: str,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Add a ``reason`` column: ``not_positive``, ``spike`` or null.

    Expects one price per series and day. Each positive price is compared with the previous and next
    positive prices, regardless of the date gap or whether they are spikes themselves. It is a spike
    if it exceeds ``factor`` times both, or both exceed ``factor`` times it. Level shifts and the
    endpoints of a series are therefore never flagged as spikes.
    """
    if factor < 1:
        raise ValueError("the spike factor must be at least 1")
    curr = col(price_col)
    window = Window.partitionBy(*keys, curr > 0).orderBy(date_col)
    prev = lag(curr).over(window)
    nxt = lead(curr).over(window)

    def exceeds(high: Column, low: Column) -> Column:
        return high > factor * low

    is_spike = exceeds(curr, prev) & exceeds(curr, nxt) | exceeds(prev, curr) & exceeds(
        nxt, curr
    )
    return df.withColumn("reason", when(curr <= 0, NOT_POSITIVE).when(is_spike, SPIKE))
