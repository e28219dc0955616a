"""Predict from jobs growth and momentum whether a fund outperforms the benchmark next month."""

import logging
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    tanh,
    zeroifnull,
)

from monthwise.defaults import MOMENTUM_HORIZONS
from monthwise.functions.months import shift_months
from monthwise.operators.align import align_monthly
from monthwise.operators.series import series_window
from monthwise.plans.panel import Panel, monthly_returns
from monthwise.schemas import EQUITIES
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.tables import Source

log = logging.getLogger(__name__)

TRAINING_END = date(2020, 1, 1)
FEATURES = ["growth", *(f"lead_{n}m" for n in MOMENTUM_HORIZONS)]
# Features saturate at this multiple of their typical magnitude. A single zero level means -100%
# growth and would otherwise outweigh thousands of normal months.
SATURATION = 5
# The feature columns and L2 penalty of each candidate model, simplest first.
CANDIDATE_MODELS = ((FEATURES[:1], 1e-4), (FEATURES, 1.0), (FEATURES, 1e-4))
VALIDATION_SHARE = 1 / 3
# A more complex model must reduce validation error by this many standard errors. These are computed
# across months, because all funds are exposed to the same market events.
REQUIRED_LEAD = 2
SCORES = {"model_roc_area": "probability", "growth_roc_area": "growth"}


def outperformance_model(
    spark: SparkSession, source: Source, *, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict next-month outperformance probability per fund and month from ``training_end`` on.

    A logistic regression is trained on earlier months only. The last third of those is the
    validation set for selecting among ``CANDIDATE_MODELS``, and the selected model is refitted on
    the full training set. Holdout metrics are logged alongside two baselines: ranking by jobs
    growth alone, and always predicting the training base rate.
    """
    examples = checkpoint_to_scratch(build_labelled_examples(Panel(spark, source)))
    is_training = col("ym") < lit(training_end)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)

    probability = _fitted_probability(training, *_select_model(training))
    scored = holdout.withColumn("probability", probability)

    (base_rate,) = training.agg(coalesce(avg("label"), lit(0.5))).first()
    log.info("outperformance model: %s", evaluate_holdout(scored, base_rate))
    return scored.select(
        "ticker", "ym", (col("label") == 1).alias("outperformed"), "probability"
    )


def build_labelled_examples(panel: Panel) -> DataFrame:
    """Return point-in-time ``FEATURES`` and next month's ``label`` per fund and month ``ym``.

    ``lead_<n>m`` is the fund's mean excess return over the benchmark in its last ``n`` months up to
    ``ym``.
    """
    returns = align_monthly(
        monthly_returns(panel.rows(EQUITIES)), panel.benchmark_returns()
    )
    fund = col("monthly_return")
    market = col("spx_return")
    window = series_window(["ticker"], "ym")
    momentum_features = (
        zeroifnull(avg(fund - market).over(window.rowsBetween(-n, -1))).alias(
            f"lead_{n}m"
        )
        for n in MOMENTUM_HORIZONS
    )
    label = (fund > market).cast("double").alias("label")
    labelled = returns.select("ticker", "ym", label, *momentum_features)
    shifted = labelled.withColumn("ym", shift_months("ym", -1))
    examples = panel.with_sector_figure(shifted, "growth").filter(isnotnull("growth"))
    return examples.select("ticker", "ym", "label", *FEATURES)


def evaluate_holdout(scored: DataFrame, base_rate: float) -> dict[str, float]:
    """Compute ROC AUC and mean squared error for the model and its baselines."""
    label = col("label")
    errors = scored.agg(
        avg((col("probability") - label) ** 2).alias("model_squared_error"),
        avg((base_rate - label) ** 2).alias("training_share_squared_error"),
    ).first()
    if errors.model_squared_error is None:
        return {}
    # Round the scores so that they can be combined map-side before the sort.
    rounded = scored.select(
        "label", *(F.round(name, 5).alias(name) for name in SCORES.values())
    )
    auc_metrics = {
        name: BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            rounded
        )
        for name, score_col in SCORES.items()
    }
    return auc_metrics | errors.asDict()


def _select_model(training: DataFrame) -> tuple[list[str], float]:
    """Select the best candidate model using a chronological train/validation split.

    Falls back to the simplest candidate if there are fewer than two validation months.
    """
    months = sorted(row.ym for row in training.select("ym").distinct().collect())
    n_validation = int(len(months) * VALIDATION_SHARE)
    if n_validation < 2:
        log.warning("%d training months are too few to choose a model by", len(months))
        return CANDIDATE_MODELS[0]
    in_train_split = col("ym") < lit(months[-n_validation])
    predictions = (
        _fitted_probability(training.filter(in_train_split), *candidate)
        for candidate in CANDIDATE_MODELS
    )
    squared_errors = array(*(avg((pred - col("label")) ** 2) for pred in predictions))
    monthly_errors = training.filter(~in_train_split).groupBy("ym").agg(squared_errors)
    errors = np.array([mse for _, mse in sorted(monthly_errors.collect())])
    best_idx = 0
    for candidate_idx in range(1, len(CANDIDATE_MODELS)):
        improvement = errors[:, best_idx] - errors[:, candidate_idx]
        if improvement.mean() > REQUIRED_LEAD * improvement.std(ddof=1) / np.sqrt(
            n_validation
        ):
            best_idx = candidate_idx
    return CANDIDATE_MODELS[best_idx]


def _fitted_probability(
    training: DataFrame, feature_cols: list[str], penalty: float
) -> Column:
    # Scale by the geometric mean, which is robust to outliers and needs no sort.
    scales = (exp(avg(F.log(F.abs(name)))).alias(name) for name in feature_cols)
    summary = training.agg(avg("label").alias("share"), *scales).first()
    if summary.share in (None, 0, 1):
        return lit(0.5 if summary.share is None else summary.share)

    features = [
        tanh(col(name) / SATURATION / (summary[name] or 1)) for name in feature_cols
    ]
    vectors = training.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=penalty, tol=1e-5).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(weight * feature for weight, feature in zip(weights, features))
        + model.intercept
    )
    return 1 / (1 + exp(-log_odds))
