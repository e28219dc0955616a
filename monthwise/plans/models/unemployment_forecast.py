"""Forecast the headline unemployment rate from its history, sector employment and market returns."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, sequence, sign, when

from monthwise.functions.months import month_number, shift_months
from monthwise.functions.statistics import share
from monthwise.operators.align import align_monthly
from monthwise.operators.series import series_window, aggregate_monthly, period_return
from monthwise.plans.panel import Panel, Period, monthly_employment
from monthwise.schemas import EQUITIES, SECTORS
from monthwise.sources.tables import Source

PREDICTORS = [
    "rate_gap_3m",
    "rate_gap_12m",
    "jobs_growth_3m",
    "jobs_breadth_3m",
    "market_6m",
]
RIDGE_PENALTY = 10.0
MIN_TRAINING_MONTHS = 36
INTERVAL = 0.8


def unemployment_forecast(
    spark: SparkSession,
    source: Source,
    *,
    n_months: int = 12,
    as_of: date | None = None,
    max_jobs_growth: float = 0.05,
    max_return: float = 0.5,
) -> DataFrame:
    """Forecast the rate for the next ``n_months``, with an 80% interval and backtest metrics.

    Each horizon has its own ridge regression of the future rate change on ``PREDICTORS``. The
    backtest refits it at every earlier month with three years of training data, using only data
    available at that time. ``backtest_error`` is the mean absolute error of those forecasts, and
    ``naive_error`` is that of a no-change baseline. With under three years of training data in
    total, ``method`` is ``no_change`` instead of ``ridge``.

    Data after ``as_of`` is ignored. To limit outliers, each series' monthly change is clipped to
    +/- ``max_jobs_growth`` or ``max_return`` before averaging. Pass infinity to disable clipping.
    """
    panel = Panel(spark, source, as_of and Period("0001-01-01", as_of))
    horizons = explode(sequence(lit(1), lit(n_months)))
    signals = labour_market_signals(panel, max_jobs_growth, max_return)
    examples = _with_predictors(signals.withColumn("horizon", horizons))
    # Each horizon group has one row per calendar month, regardless of the input table sizes.
    forecasts = examples.groupBy("horizon").applyInPandas(
        _walk_forward,
        "origin date, horizon int, method string, forecast double, margin double, "
        "n_backtests long, backtest_error double, naive_error double",
    )

    def clip_rate(value: Column) -> Column:
        return when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)

    return forecasts.select(
        "origin",
        shift_months("origin", col("horizon")).alias("ym"),
        "horizon",
        "method",
        clip_rate(col("forecast")).alias("forecast"),
        clip_rate(col("forecast") - col("margin")).alias("low"),
        clip_rate(col("forecast") + col("margin")).alias("high"),
        "n_backtests",
        "backtest_error",
        "naive_error",
    )


def labour_market_signals(
    panel: Panel, max_jobs_growth: float, max_return: float
) -> DataFrame:
    """Join mean sector growth, sector breadth and mean market return to the monthly rate."""

    def clipped_mean(col_name: str, limit: float) -> Column:
        return avg(
            when(F.abs(col_name) > limit, sign(col_name) * limit).otherwise(
                col(col_name)
            )
        )

    employment = monthly_employment(panel.rows(SECTORS))
    jobs = (
        period_return(
            employment, ["sector_code"], "ym", "employment_thousands", "growth"
        )
        .groupBy("ym")
        .agg(
            clipped_mean("growth", max_jobs_growth).alias("jobs_growth"),
            share(col("growth") > 0).alias("jobs_breadth"),
        )
    )
    market = aggregate_monthly(
        panel.rows(EQUITIES), [], market=clipped_mean("monthly_return", max_return)
    )
    return align_monthly(
        align_monthly(panel.rate_months(), jobs, "left"), market, "left"
    )


def _with_predictors(signals: DataFrame) -> DataFrame:
    def trailing_mean(col_name: str, n_months: int) -> Column:
        return avg(col_name).over(
            series_window(["horizon"], "month").rangeBetween(1 - n_months, 0)
        )

    rate = col("unemployment_rate")
    return signals.withColumn("month", month_number("ym")).withColumns(
        {
            "rate_gap_3m": rate - trailing_mean("unemployment_rate", 3),
            "rate_gap_12m": rate - trailing_mean("unemployment_rate", 12),
            "jobs_growth_3m": trailing_mean("jobs_growth", 3),
            "jobs_breadth_3m": trailing_mean("jobs_breadth", 3),
            "market_6m": trailing_mean("market", 6),
        }
    )


def _walk_forward(examples: pd.DataFrame) -> pd.DataFrame:
    """Forecast one horizon from the latest month and compute its walk-forward backtest errors."""
    examples = examples.set_index("month").sort_index()
    horizon = examples.horizon.iloc[0]
    months = examples.index
    rate = examples.unemployment_rate
    predictors = examples[PREDICTORS].ffill().fillna(0.0).to_numpy()
    rate_change = rate.reindex(months + horizon).to_numpy() - rate.to_numpy()
    has_label = ~np.isnan(rate_change)
    n_train = np.searchsorted(months[has_label] + horizon, months, side="right")
    can_fit = n_train >= MIN_TRAINING_MONTHS

    def predict_change(origin_idx: int) -> float:
        train_idx = np.flatnonzero(has_label)[: n_train[origin_idx]]
        return _predict_ridge(
            predictors[train_idx], rate_change[train_idx], predictors[origin_idx]
        )

    test_idx = np.flatnonzero(has_label & can_fit)
    errors = pd.Series(
        [abs(predict_change(i) - rate_change[i]) for i in test_idx], dtype=float
    )
    result = {
        "origin": examples.ym.iloc[-1],
        "horizon": horizon,
        "method": "ridge" if can_fit[-1] else "no_change",
        "forecast": rate.iloc[-1] + (predict_change(-1) if can_fit[-1] else 0.0),
        "margin": errors.quantile(INTERVAL),
        "n_backtests": len(test_idx),
        "backtest_error": errors.mean(),
        "naive_error": pd.Series(rate_change[test_idx]).abs().mean(),
    }
    return pd.DataFrame([result])


def _predict_ridge(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> float:
    """Fit a ridge regression on standardised predictors and return the prediction for ``x_new``.

    There is no intercept: the rate has no long-term drift, so average inputs predict no change.
    """
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 1e-12, x.std(axis=0), np.inf)
    z = (x - mean) / scale
    weights = np.linalg.solve(z.T @ z + RIDGE_PENALTY * np.eye(z.shape[1]), z.T @ y)
    return (x_new - mean) / scale @ weights
