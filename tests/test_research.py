"""Tests for splicing, release-day reactions, backtesting and factor regression on synthetic data."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median

from monthwise import schemas
from monthwise.functions.months import add_months_to_date
from monthwise.plans.etl.splicing import spliced_price_history
from monthwise.plans.models.regression import fund_factor_regression
from monthwise.plans.research.jobs_and_markets import jobs_rotation_backtest
from monthwise.plans.research.releases import release_day_reaction, release_news
from monthwise.session import clone_session
from tests.builders import NOON, body, make_df, land_file, make_source, sorted_tuples
from tests.compare import (
    assert_same_rows,
    assert_scalable,
    get_physical_plan,
    shuffle_row_counts,
)


def quote_rows(quotes):
    return [
        (download_id, NOON, day, ticker, None, close, None)
        for download_id, day, ticker, close in quotes
    ]


def reference_splice(quotes):
    downloads = defaultdict(dict)
    spliced = {}
    last_factor = {}
    for download_id, day, ticker, close in quotes:
        if close is not None and 0 < close < float("inf"):
            closes = downloads[download_id, ticker]
            closes[day] = max(close, closes.get(day, 0))
    for (download_id, ticker), closes in sorted(downloads.items(), reverse=True):
        ratios = [
            spliced[ticker, day][2] / closes[day]
            for day in closes
            if (ticker, day) in spliced
        ]
        factor = last_factor[ticker] = (
            median(ratios) if ratios else last_factor.get(ticker, 1.0)
        )
        for day, close in closes.items():
            spliced.setdefault((ticker, day), (download_id, factor, close * factor))
    return [(*key, *value) for key, value in spliced.items()]


def test_splicing_matches_reference_implementation(spark):
    rng = random.Random(2)
    closes = [None, float("nan"), 0.0, -1.0, *range(5, 25)]
    quotes = [
        (
            download_id,
            date(2020, 1, 1) + timedelta(start_offset + rng.randrange(4)),
            ticker,
            rng.choice(closes),
        )
        for ticker, n_days in (("A", 20), ("a", 150), ("A ", 900))
        for download_id, start_offset in enumerate(rng.choices(range(n_days), k=80))
        for _ in range(rng.randint(1, 5))
    ]
    result_df = spliced_price_history(
        spark, make_source(spark, {schemas.DAILY_PRICES: quote_rows(quotes)})
    )
    assert_scalable(result_df)
    assert_same_rows(
        result_df, make_df(spark, result_df.schema.toDDL(), reference_splice(quotes))
    )


def test_release_reaction_counts_only_initial_releases_with_aligned_returns(spark):
    def make_release(day, code, **levels):
        data = [("2020", period, str(level)) for period, level in levels.items()]
        return datetime(2020, 9, day, 23, 59, 59), body((code, data))

    releases = [
        make_release(2, "K1", M01=100, M02=110),
        make_release(2, "K1", M02=120),
        make_release(2, "K2", M01=50, M02=50),
        make_release(3, "K1", M01=100, M02=900),
        make_release(4, "K1", M02=100, M03=120),
        make_release(5, "K1", M04=100),
        make_release(6, "K1", M03=100, M04=900),
        make_release(7, "K1", M04=100, M05=130),
        make_release(9, "K1", M05=100, M06=900),
    ]
    # Reported growth is 10%, 20% and 30% on days 2, 4 and 7. Day 9 is excluded because the
    # fund and benchmark returns cover different date ranges.
    closes = {1: 100, 2: 90, 3: 100, 4: 80, 5: 900, 6: 100, 7: 70, 9: 900}
    quotes = [(1, date(2020, 9, day), "AAA", close) for day, close in closes.items()]
    quotes += [(1, date(2020, 9, day), "^GSPC", 5) for day in range(1, 10)]
    responses = [(n, *release) for n, release in enumerate(releases)]
    tables = {
        schemas.SERIES_ARCHIVE: responses[:4],
        schemas.SERIES_RESPONSES: responses[4:],
        schemas.DAILY_PRICES: quote_rows(quotes),
        schemas.SECTOR_LABELS: [("K1", "Manufacturing"), ("K2", "Manufacturing")],
        schemas.ETF_UNIVERSE: [("AAA", 1), ("ZZZ", 2)],
        schemas.ETF_SECTORS: [("ZZZ", "Tools")],
    }
    result_df = release_day_reaction(spark, make_source(spark, tables))
    assert_scalable(result_df)
    assert sorted_tuples(result_df) == [
        ("AAA", "Manufacturing", 3, 0.2, -1),
        ("ZZZ", "Tools", 0, None, None),
    ]


def test_release_news_requires_previous_month_in_any_same_day_response(spark):
    november = ("2019", "M11")
    december = ("2019", "M12")
    january = ("2020", "M01")
    fetches = [
        (NOON, "new year", {january: "110", november: "1"}),
        (NOON, "new year", {december: "100", january: "105"}),
        (NOON, "new year", {december: "90", ("2020", "M02"): "-"}),
        (NOON, "gap", {january: "110", november: "100", ("2019", "M10"): "100"}),
        (NOON, "zero", {january: "110", december: "0"}),
        (NOON, "alone", {january: "110"}),
        (NOON, None, {january: "110", december: "100"}),
        (None, "undated", {january: "120", december: "100"}),
        (NOON, "undated", {january: "130", december: "100"}),
    ]
    rows = [
        (
            7,
            fetched_at,
            body((code, [(*month, value) for month, value in levels.items()])),
        )
        for fetched_at, code, levels in fetches
    ]
    responses_df = make_df(
        spark, schemas.SERIES_RESPONSES, [*rows, *rows, (8, NOON, None)]
    )
    assert sorted_tuples(release_news(responses_df)) == [
        ("new year", "2024-07-01", 0.1),
        ("undated", None, 0.2),
    ]


def test_fund_and_benchmark_returns_must_cover_same_date_range(spark):
    closes_by_ticker = {
        "^GSPC": {None: 1, 1: 5, 3: 5, 7: 5, 8: 5},
        "SAME": {None: 1, 1: 1, 3: 100, 5: None, 7: 110},
        "SHORTER": {3: 100, 5: 100, 7: 110},
        "LONGER": {1: 100, 7: 110},
        "UNDATED": {None: 100, 7: 110},
        None: {3: 100, 7: 110},
    }
    quotes = [
        (1, day and date(2020, 9, day), ticker, close)
        for ticker, closes in closes_by_ticker.items()
        for day, close in closes.items()
    ]
    response_body = body(
        ("Manufacturing", [("2020", "M07", "100"), ("2020", "M08", "110")])
    )
    tables = {
        schemas.SERIES_RESPONSES: [(1, datetime(2020, 9, 7), response_body)],
        schemas.DAILY_PRICES: quote_rows(quotes * 2),
        schemas.ETF_UNIVERSE: [(ticker, 1) for ticker in closes_by_ticker],
    }
    result_df = release_day_reaction(spark, make_source(spark, tables))
    assert sorted_tuples(result_df, "ticker", "n_releases", "mean_abs_excess") == [
        (None, 0, None),
        ("LONGER", 0, None),
        ("SAME", 1, 0.1),
        ("SHORTER", 0, None),
        ("UNDATED", 0, None),
        ("^GSPC", 1, 0),
    ]


def test_release_reaction_filters_unneeded_months_and_quotes_before_shuffle(
    spark, tmp_path
):
    months = [
        (str(year), f"M{n:02d}", "100")
        for year in range(2000, 2020)
        for n in range(1, 13)
    ]
    days = [date(2020, 1, 1) + timedelta(n) for n in range(30)]
    funds = list("ABCDEFGHIJ")
    tables = {
        schemas.SERIES_ARCHIVE: [],
        schemas.SERIES_RESPONSES: [(1, datetime(2020, 1, 10), body(("K", months)))],
        schemas.DAILY_PRICES: quote_rows(
            (1, d, t, 5) for d in days for t in [*funds, "^GSPC"]
        ),
        schemas.SECTOR_LABELS: [("K", "Manufacturing")],
        schemas.ETF_UNIVERSE: [(ticker, 1) for ticker in funds],
        schemas.ETF_SECTORS: [],
    }
    for table, rows in tables.items():
        land_file(tmp_path, table, rows)
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    result_df = release_day_reaction(session, tmp_path)
    assert [row.n_releases for row in result_df.collect()] == [1] * len(funds)
    assert max(shuffle_row_counts(result_df)) <= len(days)
    scans = [
        line for line in get_physical_plan(result_df).splitlines() if "FileScan" in line
    ]
    assert [
        sum(name in scan for scan in scans) for name in ("body#", "trade_date#")
    ] == [2, 2]


def test_backtest_forward_fills_missing_growth(spark):
    levels_by_sector = {"Up": {1: 100, 2: 110, 6: 1}, "Down": {1: 100, 2: 90}}
    returns = {"U": 0.3, "D": 0.1, "N": 9}
    tables = {
        schemas.SECTORS: [
            (date(2020, month, 1), sector, sector, level)
            for sector, levels in levels_by_sector.items()
            for month, level in levels.items()
        ],
        schemas.EQUITIES: [
            ("2020-07-31", ticker, 1, returns[ticker]) for ticker in returns
        ],
        schemas.ETF_UNIVERSE: [("U", 1), ("D", 2), ("N", 3)],
        schemas.ETF_SECTORS: [("U", "Up"), ("D", "Down")],
    }
    result_df = jobs_rotation_backtest(spark, make_source(spark, tables))
    assert sorted_tuples(result_df) == [("2020-07-01", 1, 0.3, 1, 0.1, 1, 0.2)]


def test_factor_regression_recovers_known_coefficients(spark):
    level, sectors, equities = 100.0, [], []
    for n in range(14):
        ym = add_months_to_date(date(2020, 1, 1), n)
        market_return = n % 3 / 100
        growth = n % 4 / 100
        level *= 1 + growth
        sectors.append((ym, "K1", "Manufacturing", level))
        equities += [
            (ym, "^GSPC", 1, market_return),
            (ym, "AAA", 1, 0.01 + 2 * market_return - 3 * growth),
        ]
    tables = {
        schemas.SECTORS: sectors,
        schemas.EQUITIES: equities,
        schemas.ETF_UNIVERSE: [("AAA", 1)],
    }
    assert sorted_tuples(fund_factor_regression(spark, make_source(spark, tables))) == [
        ("AAA", 13, 0.01, 2, -3, 1)
    ]
