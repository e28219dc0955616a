"""Data quality checks and revision history for the labour statistics feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from monthwise.functions.binding import with_pushdown_barrier
from monthwise.functions.months import month_key, month_number, shift_months
from monthwise.functions.parsing import coerce_numeric, period_to_date
from monthwise.operators.deliveries import greatest_per_key
from monthwise.operators.series import series_window
from monthwise.operators.skew import crowded_keys, with_lag_and_lead
from monthwise.schemas import SERIES_RESPONSES
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources.responses import (
    classify_responses,
    parse_responses,
    rejected_responses,
    require_success,
    valid_observations,
)
from monthwise.sources.tables import Source, read_table

OBSERVATION_ERRORS = ("no_series", "bad_period", "bad_value")


def response_status(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return malformed or unsuccessful responses. With ``strict``, raise if there are any.

    ``problem`` is ``unreadable`` (not a single complete JSON object), ``no_status`` or ``failed``.
    For ``failed``, ``status_text`` holds the status reported by the service.
    """
    rejected = rejected_responses(
        classify_responses(read_table(spark, source, SERIES_RESPONSES))
    )
    if strict:
        require_success(rejected)
    return rejected


def observation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the observations read, dropped, duplicated and kept for each successful response.

    Counts are computed within each response's row, so no shuffle is needed.
    """

    def classify(series_id: Column, obs: Column) -> Column:
        """Return the observation's first validation error, or its deduplication key if valid."""
        month = period_to_date(obs["year"], obs["period"])
        dedup_key = concat(
            month, coerce_numeric(obs["value"]) + 0.0, lit(" "), series_id
        )
        return (
            when(series_id.isNull(), "no_series")
            .when(month.isNull(), "bad_period")
            .otherwise(coalesce(dedup_key, lit("bad_value")))
        )

    def count_errors(error: str) -> Column:
        return size(F.filter("verdicts", lambda label: label == error))

    series_labels = transform(
        "series",
        lambda series: transform(
            series["data"], lambda obs: classify(series["seriesID"], obs)
        ),
    )
    labels = coalesce(flatten(array_compact(series_labels)), array())
    valid_keys = F.filter("verdicts", lambda label: ~label.isin(*OBSERVATION_ERRORS))
    counts = {
        "read": size("verdicts"),
        **{error: count_errors(error) for error in OBSERVATION_ERRORS},
        "repeated": size(valid_keys) - size(array_distinct(valid_keys)),
        "kept": size(array_distinct(valid_keys)),
    }
    return (
        parse_responses(read_table(spark, source, SERIES_RESPONSES))
        .filter(isnull("problem"))
        .select("response_id", with_pushdown_barrier(labels).alias("verdicts"))
        .select(
            "response_id",
            *(n.cast("long").alias(f"n_{name}") for name, n in counts.items()),
        )
    )


def series_vintages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revision history per series and month, including values overwritten by upserts.

    A vintage is valid from the response that introduced its value to the next one that changed it.
    """
    key_cols = ["series_id", "period_date"]
    observations = checkpoint_to_scratch(
        valid_observations(read_table(spark, source, SERIES_RESPONSES))
        .groupBy(*key_cols, "response_id")
        .agg(F.max("obs_value").alias("obs_value"))
    )
    skewed_keys = crowded_keys(observations, key_cols)
    changes = (
        with_lag_and_lead(
            observations, key_cols, "response_id", "obs_value", skewed_keys
        )
        .filter(~col("obs_value").eqNullSafe(col("previous.obs_value")))
        .select(observations.columns)
    )
    return with_lag_and_lead(
        changes, key_cols, "response_id", "obs_value", skewed_keys
    ).select(
        *key_cols,
        col("place").cast("int").alias("vintage"),
        "obs_value",
        col("response_id").alias("from_response_id"),
        col("next.response_id").alias("to_response_id"),
        (col("obs_value") - col("previous.obs_value")).alias("revision"),
    )


def revision_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise revisions per series, comparing each month's first release to its current value.

    A ``mean_revision`` far from zero means that first releases are biased. A large
    ``mean_abs_revision`` means that they are too noisy to act on.
    """
    first_value = min_by("obs_value", struct("response_id", -col("obs_value")))
    current_value = max_by("obs_value", struct("response_id", "obs_value"))
    return (
        valid_observations(read_table(spark, source, SERIES_RESPONSES))
        .groupBy("series_id", "period_date")
        .agg((current_value - first_value).alias("revision"))
        .groupBy("series_id")
        .agg(
            count("*").alias("n_months"),
            count_if(col("revision") != 0).alias("n_revised"),
            avg("revision").alias("mean_revision"),
            avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def point_in_time_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each series' latest value as of each month end, excluding later revisions.

    Observations are reduced to one row per series and fetch month. A running maximum then gives the
    state after each fetch month, which is forward-filled until the next one.
    """
    responses = read_table(spark, source, SERIES_RESPONSES)
    (last_fetch_month,) = responses.agg(month_number(F.max("fetched_at"))).first()

    order_cols = ["period_date", "response_id", "obs_value"]
    latest_per_fetch_month = greatest_per_key(
        valid_observations(responses, carry=["fetched_at"]),
        ["series_id", month_key("fetched_at").alias("fetch_month")],
        order_cols,
    )
    window = series_window(["series_id"], "fetch_month")
    feed_end_exclusive = lit(last_fetch_month).cast("int") + 1
    valid_until = coalesce(
        month_number(lead("fetch_month").over(window)), feed_end_exclusive
    )
    snapshots = latest_per_fetch_month.select(
        "series_id",
        "fetch_month",
        (valid_until - month_number("fetch_month")).alias("months_held"),
        F.max(struct(*order_cols))
        .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("latest"),
    )
    filled = snapshots.withColumn(
        "step", explode(sequence(lit(0), col("months_held") - 1))
    )
    return filled.select(
        last_day(shift_months("fetch_month", col("step"))).alias("as_of"),
        "series_id",
        col("latest.period_date").alias("latest_month"),
        col("latest.obs_value").alias("latest_value"),
    )
