from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from monthwise.functions.formatting import format_kpi
from monthwise.functions.months import (
    month_key,
    month_number,
    add_months_to_date,
    shift_months,
)
from monthwise.functions.parsing import (
    coerce_date,
    coerce_numeric,
    is_finite,
    period_to_date,
)
from monthwise.functions.statistics import compound_returns, pearson
from tests.builders import make_df, sorted_tuples


def apply_column_function(spark, function, data_type, inputs):
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("given"))).collect()]


def test_coerce_numeric_parses_decimal_strings(spark):
    cases = {
        "4.5": 4.5,
        " +4 ": 4.0,
        "-.5": -0.5,
        "7.": 7.0,
        "1.5E+2": 150.0,
        "1e-999": 0.0,
    }
    assert apply_column_function(spark, coerce_numeric, "string", cases) == list(
        cases.values()
    )


def test_coerce_numeric_returns_null_for_invalid_strings(spark):
    # Deliberately malformed synthetic values.
    texts = ["", "-", ".", "NaN", "inf", "1e999", "4.1d", "2f"]
    texts += ["1,204.5", "٤", "0x1p3", "4\n", None]
    assert apply_column_function(spark, coerce_numeric, "string", texts) == [
        None
    ] * len(texts)


def test_coerce_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-29",
        "2020-02",
        "2020-02-29 ",
        "2020-02-29T00",
    ]
    assert (
        apply_column_function(spark, coerce_date, "string", texts)
        == [date(2020, 2, 29)] + [None] * 5
    )


def test_is_finite(spark):
    numbers = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, is_finite, "double", numbers) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_period_to_date_accepts_only_monthly_codes(spark):
    periods = ["M02", "M13", "M00", "Q02", "M2", "m02", None]
    result = apply_column_function(
        spark, lambda period: period_to_date(lit("2020"), period), "string", periods
    )
    assert result == [date(2020, 2, 1)] + [None] * 6


def test_month_arithmetic(spark):
    df = make_df(spark, "day date", [("2020-03-31",)])
    shifted_month = shift_months("day", -13)
    month_diff = month_number("day") - month_number(shifted_month)
    assert sorted_tuples(df.select(month_key("day"), shifted_month, month_diff)) == [
        ("2020-03-01", "2019-02-01", 13)
    ]
    assert add_months_to_date(date(2020, 3, 31), -13) == date(2019, 2, 1)


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        ("level", {3.6: "3.6%", 5.25: "5.3%", None: None}),
        (
            "change",
            {0.25: "+0.3 pp", -0.25: "-0.3 pp", -0.04: "-0.0 pp", -0.0: "+0.0 pp"},
        ),
        ("return", {0.012: "+1.2%", -45.678: "-4567.8%"}),
        ("correlation", {0.445: "+0.45", -1.0: "-1.00"}),
    ],
)
def test_format_kpi(spark, kind, texts):
    result = apply_column_function(
        spark, lambda value: format_kpi(value, kind), "double", texts
    )
    assert result == list(texts.values())


@pytest.mark.parametrize(
    ("pairs", "min_pairs", "expected"),
    [
        ([(1, 2), (2, None), (3, 5), (None, 9), (7, 6)], 3, 0.891042),
        ([(1, 2), (3, 5)], 2, 1.0),
        ([(1, 2), (3, 5)], 3, None),
        ([(1, 2), (1, 3), (1, 5), (2, None)], 2, None),
        ([(0.1, n) for n in range(23)], 2, None),
        ([], 2, None),
    ],
)
def test_pearson(spark, pairs, min_pairs, expected):
    df = make_df(spark, "x double, y double", pairs).repartition(7)
    assert sorted_tuples(df.agg(pearson("x", "y", min_pairs))) == [(expected,)]


def test_compound_returns_handles_losses_over_100_percent(spark):
    df = make_df(spark, "r double", [(-1.5,), (-3.0,), (None,)])
    agg_exprs = (compound_returns(col("r"), periods) for periods in (None, 2, 3))
    assert sorted_tuples(df.agg(*agg_exprs)) == [(0.0, 0.0, None)]
