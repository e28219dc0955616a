"""Parse labour statistics API responses: JSON bodies with observations nested within series."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from monthwise.defaults import FIRST_LABOUR_YEAR
from monthwise.errors import FailedResponsesError
from monthwise.functions.binding import with_pushdown_barrier, let
from monthwise.functions.parsing import coerce_numeric, period_to_date

SUCCESS_STATUS = "REQUEST_SUCCEEDED"

# Expected schema of a response body. Undeclared fields are ignored.
OBSERVATION_SCHEMA = "struct<year: string, period: string, value: string>"
SERIES_SCHEMA = f"struct<seriesID: string, data: array<{OBSERVATION_SCHEMA}>>"
RESPONSE_SCHEMA = (
    f"struct<status: string, Results: struct<series: array<{SERIES_SCHEMA}>>>"
)

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_END_SENTINEL = f"seal_{uuid.uuid4().hex}"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem`` and ``status_text``, without materialising observations.

    ``problem`` is ``unreadable``, ``no_status``, ``failed``, or null for a successful response.
    """
    envelope = _parse_strict_json(col("body"), "struct<status: string>")
    return _with_classification(responses, envelope).drop("document")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Classify as ``classify_responses`` does and add each successful response's ``series`` array."""
    body = col("body")
    document = coalesce(
        _parse_strict_json(body, RESPONSE_SCHEMA), _parse_by_level(body)
    )
    series = when(isnull("problem"), col("document.Results.series"))
    return (
        _with_classification(responses, document)
        .withColumn("series", series)
        .drop("document")
    )


def flatten_series(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed responses into one row per observation, with raw text and typed values.

    With ``keep_empty``, a response or series without observations keeps one row of nulls.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough = [name for name in parsed.columns if name != "series"]
    series_df = parsed.select(
        *passthrough, explode("series").alias("series_index", "one")
    )
    observations_df = series_df.select(
        *passthrough,
        "series_index",
        "one.seriesID",
        explode("one.data").alias("index", "item"),
    )
    year = col("item.year")
    period = col("item.period")
    value = col("item.value")
    return observations_df.select(
        *passthrough,
        (col("series_index") + 1).alias("series_pos"),
        (col("index") + 1).alias("obs_pos"),
        col("seriesID").alias("series_id"),
        year.alias("year_text"),
        period.alias("period_text"),
        value.alias("value_text"),
        with_pushdown_barrier(period_to_date(year, period)).alias("period_date"),
        with_pushdown_barrier(coerce_numeric(value)).alias("obs_value"),
    )


def is_valid_observation() -> Column:
    """Return whether a flattened observation has a series ID, a period date and a numeric value."""
    return isnotnull("series_id") & isnotnull("period_date") & isnotnull("obs_value")


def in_year_range(
    start_year: int = FIRST_LABOUR_YEAR, end_year: int | None = None
) -> Column:
    """Return whether the year is in an inclusive range. The end defaults to the current year."""
    max_year = date.today().year if end_year is None else end_year
    return col("year_text").try_cast("int").between(start_year, max_year)


def valid_observations(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``(response_id, series_id, period_date, obs_value)`` for each valid observation."""
    observations = flatten_series(parse_responses(responses)).filter(
        is_valid_observation()
    )
    return observations.select(
        "response_id", *carry, "series_id", "period_date", "obs_value"
    )


def rejected_responses(classified: DataFrame) -> DataFrame:
    """Return ``(response_id, problem, status_text)`` for responses that must not be ingested."""
    return classified.filter(isnotnull("problem")).select(
        "response_id", "problem", "status_text"
    )


def require_success(rejected: DataFrame) -> None:
    """Raise ``FailedResponsesError`` if any response was rejected."""
    n_rejected, first_id = rejected.agg(count("*"), F.min("response_id")).first()
    if n_rejected:
        raise FailedResponsesError(
            f"{n_rejected} responses are unreadable or did not succeed; the first is {first_id}"
        )


def _with_classification(responses: DataFrame, document: Column) -> DataFrame:
    parsed = responses.withColumn("document", with_pushdown_barrier(document)).drop(
        "body"
    )
    status = col("document.status")
    problem = (
        when(isnull("document"), "unreadable")
        .when(status.isNull(), "no_status")
        .when(status != SUCCESS_STATUS, "failed")
    )
    return parsed.withColumns(
        {"problem": problem, "status_text": when(status != SUCCESS_STATUS, status)}
    )


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON object matching ``schema``, or return null.

    By itself, ``from_json`` returns partial results for truncated input and ignores anything after
    the first value. To detect both, the text is wrapped in an array and followed by a sentinel,
    which must parse as the second element. The array and sentinel use a random key, so a body that
    closes the array early cannot spoof the sentinel.
    """
    body_schema = StructType.fromDDL(schema)
    element_schema = StructType(
        [*body_schema, StructField(_END_SENTINEL, BooleanType())]
    )
    envelope = from_json(
        concat(
            lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
        ),
        StructType()
        .add(_END_SENTINEL, ArrayType(element_schema))
        .add("malformed", "string"),
        STRICT_JSON,
    )

    def unwrap_body(parsed: Column) -> Column:
        body = get(parsed[_END_SENTINEL], 0)
        sentinel = get(parsed[_END_SENTINEL], 1)
        is_valid = (
            parsed["malformed"].isNull() & body.isNotNull() & sentinel[_END_SENTINEL]
        )
        return when(
            is_valid, struct(*(body[name].alias(name) for name in body_schema.names))
        )

    return let(envelope, unwrap_body)


def _parse_by_level(body: Column) -> Column:
    """Parse valid JSON that does not match the schema, such as an array in place of ``Results``.

    Each nesting level is extracted as a string and parsed separately, so a mismatch affects only
    that element. This is slower, so it is only a fallback for when the expected schema fails.
    """

    def parse_series(text: Column) -> Column:
        return let(
            from_json(text, "seriesID string, data array<string>"),
            lambda series: struct(
                series["seriesID"].alias("seriesID"),
                transform(
                    series["data"], lambda item: from_json(item, OBSERVATION_SCHEMA)
                ).alias("data"),
            ),
        )

    def parse_response(root: Column) -> Column:
        raw_series = from_json(root["Results"], "series array<string>")["series"]
        results = struct(transform(raw_series, parse_series).alias("series"))
        return when(
            root.isNotNull(),
            struct(root["status"].alias("status"), results.alias("Results")),
        )

    return let(
        _parse_strict_json(body, "struct<status: string, Results: string>"),
        parse_response,
    )
