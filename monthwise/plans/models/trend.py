"""Compute the Hodrick-Prescott trend of every employment series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
)

from monthwise.plans.panel import monthly_employment
from monthwise.schemas import SECTORS
from monthwise.sources.tables import Source, read_table

# The standard smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def employment_trend(
    spark: SparkSession, source: Source, *, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Return each series' monthly level and long-run trend, treating its months as consecutive.

    The trend minimises the squared distance from the levels plus ``smoothing`` times its own
    squared second differences.
    """

    @pandas_udf("array<double>")
    def fit_trends(levels: pd.Series) -> pd.Series:
        # Batch series of similar length, so that padding at most doubles the work.
        length_bucket = levels.map(lambda values: len(values).bit_length())
        trends = (
            pd.Series(
                hodrick_prescott(list(batch), smoothing), batch.index, dtype=object
            )
            for _, batch in levels.groupby(length_bucket)
        )
        return pd.concat(trends).sort_index()

    history = sort_array(collect_list(struct("ym", "employment_thousands")))
    return (
        monthly_employment(read_table(spark, source, SECTORS))
        .groupBy("sector_code")
        .agg(history.alias("month"))
        .withColumn("trend", fit_trends("month.employment_thousands"))
        .select("sector_code", inline(arrays_zip("month", "trend")))
        .select("sector_code", "month.*", "trend")
    )


def hodrick_prescott(series: list[np.ndarray], smoothing: float) -> list[np.ndarray]:
    """Compute the Hodrick-Prescott trends of a batch of series, in time linear in their length.

    With ``D`` as the second-difference operator, the cyclical component is ``D' w``, where
    ``(D D' + I / smoothing) w = D y``. That matrix has the same five diagonals for any length, so
    all series share one banded Cholesky factor, and forward and back substitution are vectorised
    across them.
    """
    lengths = np.array([len(values) for values in series])
    if lengths.max() < 3:
        return series
    levels = np.zeros((lengths.max(), len(series)))
    for column, values in enumerate(series):
        levels[: len(values), column] = values

    # Pad each end with two rows to avoid boundary cases in forward and back substitution.
    w = np.pad(np.diff(levels, 2, axis=0), ((2, 2), (0, 0)))
    diag = np.ones(len(w))
    subdiag1 = np.zeros(len(w))
    subdiag2 = np.zeros(len(w))
    steps = range(2, len(w) - 2)
    for t in steps:
        subdiag2[t] = 1 / diag[t - 2] if t > 3 else 0
        subdiag1[t] = (-4 - subdiag2[t] * subdiag1[t - 1]) / diag[t - 1] if t > 2 else 0
        diag[t] = np.sqrt(6 + 1 / smoothing - subdiag1[t] ** 2 - subdiag2[t] ** 2)
        w[t] = (
            (w[t] - subdiag1[t] * w[t - 1] - subdiag2[t] * w[t - 2])
            / diag[t]
            * (t < lengths)
        )
    for t in reversed(steps):
        w[t] = (w[t] - subdiag1[t + 1] * w[t + 1] - subdiag2[t + 2] * w[t + 2]) / diag[
            t
        ]

    trends = levels - np.diff(w, 2, axis=0)
    return [trends[:length, column] for column, length in enumerate(lengths)]
