"""A permutation test of every fund's jobs correlation."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
)

from monthwise.operators.skew import spread
from monthwise.plans.dashboard.correlations import jobs_corr
from monthwise.plans.panel import Panel, resolve_window
from monthwise.sources.tables import Source

MIN_PAIRS = 12
# A permutation that only swaps equal values must count as a tie despite floating-point error.
TIE_TOLERANCE = 1e-12


def correlation_significance(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    n_shuffles: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a two-sided permutation p-value for each fund's jobs correlation.

    Sector growth is permuted across the fund's months. With 2000 permutations, the standard error
    of ``p_value`` is at most 0.012. The permutations depend only on ``seed`` and the number of
    months, so results are deterministic across reruns and task retries.
    """

    @pandas_udf("double")
    def compute_p_values(returns: pd.Series, growths: pd.Series) -> pd.Series:
        p_values = pd.Series(np.nan, index=returns.index)
        for n_pairs, group in returns.groupby(returns.map(len)):
            indices = np.tile(np.arange(n_pairs), (n_shuffles, 1))
            permutations = np.random.default_rng([seed, n_pairs]).permuted(
                indices, axis=1
            )
            p_values[group.index] = [
                _permutation_p_value(x, y, permutations)
                for x, y in zip(group, growths[group.index])
            ]
        return p_values

    pairs = Panel(spark, source, resolve_window(spark, source, start, end)).jobs_pairs()
    history = sort_array(collect_list(struct("ym", "monthly_return", "growth")))
    eligible_funds = (
        pairs.groupBy("ticker")
        .agg(count("*").alias("n_pairs"), jobs_corr(), history.alias("months"))
        .where((col("n_pairs") >= MIN_PAIRS) & isnotnull("jobs_corr"))
    )
    # Repartition for parallelism: each fund is a few kilobytes but needs thousands of permutations.
    return spread(eligible_funds, "n_pairs", "ticker").select(
        "ticker",
        "n_pairs",
        "jobs_corr",
        compute_p_values("months.monthly_return", "months.growth").alias("p_value"),
    )


def _permutation_p_value(
    x: np.ndarray, y: np.ndarray, permutations: np.ndarray
) -> float:
    x, y = x - x.mean(), y - y.mean()
    tolerance = TIE_TOLERANCE * np.linalg.norm(x) * np.linalg.norm(y)
    return np.mean(np.abs(y[permutations] @ x) >= abs(y @ x) - tolerance)
