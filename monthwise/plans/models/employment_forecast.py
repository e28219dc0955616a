"""Twelve-month forecasts for every employment series, backtested on the last twelve months.

Monthly log growth is modelled per series as a drift, plus a seasonal effect for each calendar
month, plus an AR(1) deviation that decays at the series' first-order autocorrelation. All three are
window aggregates, so the whole job is a single shuffle by series.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    month,
    percentile_approx,
    regr_slope,
    sequence,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from monthwise.functions.months import month_number, shift_months
from monthwise.operators.series import collect_history, series_window
from monthwise.plans.panel import trailing_period, monthly_employment
from monthwise.schemas import SECTORS
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source, read_table

log = logging.getLogger(__name__)

HORIZON = 12
MIN_HISTORY = 36
# Half-life, in months, of an observation's weight in the drift estimate.
DRIFT_HALF_LIFE = 120
# Seasonal shrinkage is capped at the equivalent of this many extra years with zero effect.
SEASONAL_PRIOR_YEARS = 3
# A change this many median absolute deviations from its seasonal median is more likely a structural
# break than growth. Beyond this threshold, its weight falls with the square of the distance.
OUTLIER_DEVIATIONS = 6
ROUNDING_NOISE = 1e-9


def employment_forecast(
    spark: SparkSession,
    source: Source,
    *,
    held_out_months: int = HORIZON,
    max_persistence: float = 0.9,
) -> DataFrame:
    """Forecast each series twelve months ahead, from ``held_out_months`` before the latest month.

    ``actual`` is the observed value, where available. With no holdout, the forecast covers future
    months. The AR(1) coefficient is clamped between 0 and ``max_persistence``, because a
    coefficient of 1 or more would make the forecast diverge.
    """
    origin = trailing_period(spark, source, held_out_months + 1, SECTORS).start
    employment = monthly_employment(read_table(spark, source, SECTORS))
    forecasts = checkpoint_to_scratch(
        forecast_from(employment, origin, max_persistence)
    )
    errors = forecast_errors(forecasts).first()
    log.info(
        "employment forecast: median error %s, against %s for repeating the last value",
        errors.model_error,
        errors.naive_error,
    )
    return forecasts.drop("naive")


def forecast_from(
    employment: DataFrame, origin: date | None, max_persistence: float
) -> DataFrame:
    """Fit on data up to ``origin`` and return ``(sector_code, ym, actual, forecast, naive)``."""
    origin_month = lit(origin).cast("date")
    with_age = employment.withColumn(
        "age", month_number(origin_month) - month_number("ym")
    )
    level = col("employment_thousands")
    at_origin = col("age") == 0
    models = (
        _decompose_growth(with_age)
        .withColumn("held_out", when(col("age") < 0, level))
        .groupBy("sector_code")
        .agg(
            count_if(col("age") >= 0).alias("n_known"),
            F.max(when(at_origin, level)).alias("naive"),
            zeroifnull(F.max("drift")).alias("drift"),
            array(
                *(F.max(when(month("ym") == n, col("seasonal"))) for n in range(1, 13))
            ).alias("seasons"),
            zeroifnull(F.max(when(at_origin, col("deviation")))).alias("deviation"),
            regr_slope("deviation", "previous_deviation").alias("persistence"),
            collect_history("held_out").alias("actuals"),
        )
        .filter(isnotnull("naive") & (col("n_known") >= MIN_HISTORY))
    )

    persistence = least(greatest("persistence", lit(0.0)), lit(max_persistence))

    def accumulate_growth(acc: Column, months_ahead: Column) -> Column:
        seasonal = try_element_at(
            "seasons", month(shift_months(origin_month, months_ahead))
        )
        ar_term = col("deviation") * persistence**months_ahead
        return acc + col("drift") + zeroifnull(seasonal) + ar_term

    ym = shift_months(origin_month, col("ahead"))
    log_growth = aggregate(sequence(lit(1), "ahead"), lit(0.0), accumulate_growth)
    return models.withColumn("ahead", explode(sequence(lit(1), lit(HORIZON)))).select(
        "sector_code",
        ym.alias("ym"),
        try_element_at("actuals", ym).alias("actual"),
        (col("naive") * exp(log_growth)).alias("forecast"),
        "naive",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the model and the last-value baseline."""

    def median_error(forecast_col: str) -> Column:
        return percentile_approx(F.abs(col(forecast_col) / col("actual") - 1), 0.5)

    return forecasts.filter(col("actual") > 0).agg(
        median_error("forecast").alias("model_error"),
        median_error("naive").alias("naive_error"),
    )


def _decompose_growth(employment: DataFrame) -> DataFrame:
    """Decompose monthly log growth up to the origin into drift, seasonal effect and deviation."""
    ordered_window = series_window(["sector_code"], "ym")
    sector_window = Window.partitionBy("sector_code")
    season_window = Window.partitionBy("sector_code", month("ym"))

    def weighted_mean(
        value: Column, window: WindowSpec, decay: Column | float = 1.0
    ) -> Column:
        weight = col("weight") * decay
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    log_level = F.log("employment_thousands")
    log_growth = col("step")
    distance = col("distance")
    is_training_step = (col("age") >= 0) & (
        lag("age").over(ordered_window) == col("age") + 1
    )
    outlier_threshold = (
        OUTLIER_DEVIATIONS * median(distance).over(sector_window) + ROUNDING_NOISE
    )
    detrended = log_growth - col("drift")
    effect = col("effect")
    # Strong seasonal effects are shrunk only by the share of their variance attributable to noise.
    noise_var = weighted_mean((detrended - effect) ** 2, sector_window) / greatest(
        col("n_years") - 1, lit(1)
    )
    min_signal_share = col("n_years") / (col("n_years") + SEASONAL_PRIOR_YEARS)
    signal_share = greatest(
        1 - try_divide(noise_var, weighted_mean(effect**2, sector_window)),
        min_signal_share,
    )
    return (
        employment.withColumn(
            "step",
            when(is_training_step, log_level - lag(log_level).over(ordered_window)),
        )
        .withColumn(
            "distance", F.abs(log_growth - median(log_growth).over(season_window))
        )
        .withColumn("usual", outlier_threshold)
        .withColumn("weight", _outlier_weight(distance, col("usual")))
        .withColumn(
            "drift",
            weighted_mean(
                log_growth, sector_window, F.pow(0.5, col("age") / DRIFT_HALF_LIFE)
            ),
        )
        .withColumn("effect", weighted_mean(detrended, season_window))
        .withColumn("n_years", count(log_growth).over(season_window))
        .withColumn("seasonal", effect * signal_share)
        .withColumn("deviation", (detrended - col("seasonal")) * col("weight"))
        .withColumn("previous_deviation", lag("deviation").over(ordered_window))
    )


def _outlier_weight(distance: Column, threshold: Column) -> Column:
    return when(distance <= threshold, 1.0).otherwise(
        try_divide(threshold, distance) ** 2
    )
