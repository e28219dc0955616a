"""Exact quantiles for columns of any size, without sorting or collecting the values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

BINS = 4096


def exact_quantile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Return the threshold below which the given ``fraction`` of a column's finite values fall.

    The threshold is the midpoint between the largest of those values and the next, so ties are
    never split. Returns ``-inf`` if the fraction rounds to zero values, ``inf`` if it rounds to all
    of them, and ``None`` if there are no finite values.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("a share must lie between 0 and 1")
    value = col(column)
    finite_df = df.select(value).filter(F.abs(value) < math.inf)
    n_values, low, high = finite_df.agg(count("*"), F.min(value), F.max(value)).first()
    if not n_values:
        return None
    n_below = round(fraction * n_values)
    if n_below in (0, n_values):
        return math.inf if n_below else -math.inf

    # Each pass builds an equal-width histogram and narrows the range to the bin with the threshold.
    while low < high:
        bin_index = floor((value - low) / (high - low) * BINS)
        bins = finite_df.filter(value.between(low, high)).groupBy(
            bin_index.alias("bin")
        )
        prev_high = low
        for _, n, low, high in sorted(
            bins.agg(count("*"), F.min(value), F.max(value)).collect()
        ):
            if n_below == 0:
                return max((prev_high + low) / 2, math.nextafter(prev_high, low))
            if n_below < n:
                break
            n_below, prev_high = n_below - n, high
    return low
