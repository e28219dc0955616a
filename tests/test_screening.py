"""Test price spike detection and seasonal adjustment of employment against hand-computed results."""

from datetime import date, timedelta

import pytest

from monthwise.functions.months import add_months_to_date
from monthwise.plans.quality.price_feed import screen_price_feed
from monthwise.plans.quality.sql import QUARANTINED_CLOSES
from monthwise.plans.research.employment import seasonal_adjustment
from monthwise.schemas import DAILY_PRICES, SECTORS
from tests.builders import NOON, make_source, sorted_tuples
from tests.compare import assert_same_rows, run_sql

SEASONAL_FACTORS = [0.9, 0.9, 1.0, 1.0, 1.1, 1.2, 1.2, 1.1, 1.0, 0.9, 0.9, 0.8]


def test_screening_distinguishes_spikes_from_level_shifts(spark, tmp_path):
    closes_by_ticker = {
        "STEP": [10, 10, 20, 20],
        "EDGE": [8, 10, 8, 100],
        "ZIGZAG": [10, 20, 10, 20],
        "OVER_ZERO": [10, 0, 5, 10],
        "NONE_LEFT": [0, 0, -1, 3],
    }
    quotes = [
        (2, NOON, date(2020, 1, 29) + timedelta(n), ticker, None, float(close), None)
        for ticker, closes in closes_by_ticker.items()
        for n, close in enumerate(closes)
    ]
    superseded_quote = (1, NOON, "2020-01-31", "OVER_ZERO", None, 11.0, None)
    source = make_source(spark, {DAILY_PRICES: [*quotes, *quotes, superseded_quote]})
    january_df = screen_price_feed(spark, source, out_dir=tmp_path).filter(
        "month(period_date) = 1"
    )
    assert sorted_tuples(january_df.drop("period_date")) == [
        ("EDGE", 3, 0, 0, 8, 8),
        ("NONE_LEFT", 3, 3, 0, -1, None),
        ("OVER_ZERO", 3, 1, 1, 5, 10),
        ("STEP", 3, 0, 0, 20, 20),
        ("ZIGZAG", 3, 0, 2, 10, 10),
    ]
    report_df = spark.read.parquet(f"{tmp_path}/reports/quarantined_closes/*")
    assert sorted_tuples(report_df.filter("ticker = 'OVER_ZERO'").drop("ticker")) == [
        ("2020-01-30", 2, 0, "not_positive"),
        ("2020-01-31", 2, 5, "spike"),
    ]


def test_quarantine_report_matches_reference_sql(spark, sample_dir, tmp_path):
    screen_price_feed(spark, sample_dir, out_dir=tmp_path)
    report_df = spark.read.parquet(f"{tmp_path}/reports/quarantined_closes/*")
    assert_same_rows(report_df, run_sql(sample_dir, QUARANTINED_CLOSES))


def test_seasonal_adjustment_recovers_known_factors_despite_outlier(spark):
    def make_seasonal_rows(code, level, n_months):
        days = (add_months_to_date(date(2000, 1, 1), n) for n in range(n_months))
        return [
            (day, code, None, level * SEASONAL_FACTORS[day.month - 1]) for day in days
        ]

    rows_with_outlier = make_seasonal_rows("STRUCK", 1000, 96)
    rows_with_outlier[40] = (*rows_with_outlier[40][:3], 1.0)
    rows = [
        *rows_with_outlier,
        *make_seasonal_rows("ENOUGH", 7, 24),
        *make_seasonal_rows("SHORT", 7, 23),
    ]
    result = seasonal_adjustment(spark, make_source(spark, {SECTORS: rows})).collect()
    assert len(result) == len(rows)
    for row in result:
        factor = (
            None if row.sector_code == "SHORT" else SEASONAL_FACTORS[row.ym.month - 1]
        )
        assert row.seasonal_factor == pytest.approx(factor)
        assert row.adjusted_thousands == pytest.approx(
            factor and row.employment_thousands / factor
        )
