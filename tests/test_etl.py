"""Arguments, reports and reruns of the ingest, load and refresh jobs."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from monthwise.errors import FailedResponsesError
from monthwise.plans.dashboard.charts import sector_vs_etf
from monthwise.plans.etl import sql
from monthwise.plans.etl.ingest import (
    export_equities,
    export_headline,
    export_sectors,
    ingest_equities_wide,
    ingest_headline,
    ingest_sectors,
)
from monthwise.plans.etl.refresh import nightly_refresh
from monthwise.plans.quality.files import profile_equity_files
from monthwise.plans.quality.folders import profile_csv_folder
from monthwise.plans.quality.labour_feed import response_status
from monthwise.schemas import (
    CSV_FILES,
    DAILY_PRICES,
    EQUITIES,
    HEADLINE,
    PRICE_PANELS,
    SECTOR_LABELS,
    SECTORS,
    SERIES_RESPONSES,
)
from tests.builders import NOON, body, make_df, make_source, sorted_tuples, unreadable

THIS_YEAR = date.today().year


@pytest.fixture
def responses(spark):
    years = (THIS_YEAR + 1, THIS_YEAR, 2020, 1999)
    rate = ("LNS14000000", [(str(year), "M01", "4") for year in years])
    employment = [
        ("2020", "M02", "101.5"),
        ("2020", "M01", "100"),
        ("2020", "M13", "1"),
    ]
    bodies = [
        body(rate, ("K1", employment), ("A9", [("2020", "M01", "7")])),
        body(rate, status="FAILED"),
    ]
    return make_df(
        spark, SERIES_RESPONSES, [(n, NOON, text) for n, text in enumerate(bodies)]
    )


@pytest.fixture
def quotes(spark):
    closes = [
        ("2020-01-31", "AAA", 10.0),
        ("2020-02-03", "AAA", 15.0),
        ("2020-02-04", "AAA", None),
        ("2020-02-05", "AAA", float("nan")),
        (date.today() - timedelta(days=1), "BBB", 1.0),
        (date.today(), "BBB", 2.0),
    ]
    rows = [(1, NOON, day, ticker, None, close, None) for day, ticker, close in closes]
    return make_df(spark, DAILY_PRICES, rows)


def read_export_lines(export):
    (part_file,) = Path(export.path).glob("part-*")
    return part_file.read_text().splitlines()


def test_headline_export_excludes_future_years_and_reports_failures(
    responses, tmp_path
):
    report = export_headline(responses, tmp_path)
    assert read_export_lines(report.export) == [
        "period_date,unemployment_rate",
        "2020-01-01,4.0",
        f"{THIS_YEAR}-01-01,4.0",
    ]
    assert (report.export.first_date.year, report.export.last_date.year) == (
        2020,
        THIS_YEAR,
    )
    assert sorted_tuples(report.rejected_responses) == [(1, "failed", "FAILED")]


def test_sectors_are_labelled_and_ordered_by_name(spark, responses, tmp_path):
    report = export_sectors(
        responses, make_df(spark, SECTOR_LABELS, [("K1", "A, B")]), tmp_path
    )
    assert read_export_lines(report.export)[1:] == [
        '2020-01-01,K1,"A, B",100.0',
        '2020-02-01,K1,"A, B",101.5',
        "2020-01-01,A9,A9,7.0",
    ]


def test_strict_mode_fails_before_writing_export(spark, responses, tmp_path):
    with pytest.raises(FailedResponsesError):
        export_headline(responses, tmp_path, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]
    with pytest.raises(FailedResponsesError, match="first is 1"):
        response_status(spark, {SERIES_RESPONSES.name: responses}, strict=True)
    response_status(
        spark, {SERIES_RESPONSES.name: responses.filter("response_id = 0")}, strict=True
    )


def test_equities_export_reports_unpriced_rows_and_leaves_null_returns_empty(
    quotes, tmp_path
):
    report = export_equities(quotes, tmp_path, tickers=["AAA"])
    assert read_export_lines(report.export)[1:] == [
        "2020-01-31,AAA,10.0,",
        "2020-02-29,AAA,15.0,0.5",
    ]
    assert report.unpriced_rows == 2


def test_equities_export_is_empty_without_valid_prices(quotes, tmp_path):
    report = export_equities(quotes, tmp_path, date(2020, 2, 4), date(2020, 3, 1))
    assert (report.export.n_rows, report.export.first_date, report.unpriced_rows) == (
        0,
        None,
        2,
    )


def test_ingests_single_ticker_panel(spark):
    panel = make_df(
        spark, "trade_date date, Close double, Open double", [("2020-01-02", 5, 6)]
    )
    result = ingest_equities_wide(spark, {PRICE_PANELS.name: panel}, ticker="^ONE")
    assert sorted_tuples(result) == [("2020-01-31", "^ONE", 5.0, None)]


def price_file(file_id, *lines):
    return (
        file_id,
        EQUITIES.file_name,
        NOON,
        "\n".join([",".join(EQUITIES.schema.names), *lines]),
    )


def test_profile_writes_ticker_and_benchmark_reports(spark, tmp_path):
    lines = [f"2020-{month:02d}-01,^GSPC,{month}," for month in range(12, 0, -1)] + [
        "x,AAA,1,0.5"
    ]
    text = "\n".join([",".join(EQUITIES.schema.names), *lines])
    files = make_df(spark, CSV_FILES, [(1, EQUITIES.file_name, NOON, text)])
    profile_equity_files(spark, {CSV_FILES.name: files}, out_dir=tmp_path)

    tickers, sample = (
        spark.read.parquet(f"{tmp_path}/reports/{name}/*")
        for name in ("file_tickers", "benchmark_lines")
    )
    assert sorted_tuples(tickers) == [
        (1, "AAA", None, None, 0, 0),
        (1, "^GSPC", "2020-01-01", "2020-12-01", 12, 12),
    ]
    assert sorted_tuples(sample, "line_no", "adj_close") == [
        (n + 2, 12 - n) for n in range(8)
    ]


def test_response_body_cannot_escape_json_wrapper(spark):
    valid_body = '{"status":"REQUEST_SUCCEEDED"}'
    # Deliberately corrupted bodies.
    suffixes = [
        '],"x":[',
        '],"x":[1',
        '],"closed":true}',
        "]}",
        f",{valid_body}",
        f'],"content":[{valid_body}',
        "",
    ]
    rows = [(n, NOON, valid_body + suffix) for n, suffix in enumerate(suffixes)]
    result = response_status(spark, make_source(spark, {SERIES_RESPONSES: rows}))
    assert sorted_tuples(result, "response_id", "problem") == [
        (n, "unreadable") for n in range(6)
    ]


def test_nightly_refresh_rerun_commits_only_changed_rows(spark, responses, tmp_path):
    def run_refresh(closes):
        quotes = [
            (n, NOON, day, "AAA", None, close, None)
            for n, (day, close) in enumerate(closes)
        ]
        source = make_source(spark, {DAILY_PRICES: quotes}) | {
            SERIES_RESPONSES.name: responses
        }
        nightly_refresh(
            spark, source, warehouse_dir=tmp_path, run_date=date(2020, 5, 1)
        )
        return {marker.parent for marker in tmp_path.glob("*/*/_SUCCESS")}

    closes = [(f"2020-0{month}-15", 10.0) for month in range(1, 6)]
    initial_commits = run_refresh(closes)
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/reports/row_counts/*")) == [
        ("employment_sector", 3),
        ("equities_monthly", 4),
        ("quotes_not_due", 1),
        ("unemployment_headline", 3),
    ]
    assert run_refresh(closes) == initial_commits
    (new_commit,) = run_refresh([*closes, ("2020-02-15", 20.0)]) - initial_commits
    committed_df = spark.read.parquet(str(new_commit))
    assert sorted_tuples(
        committed_df, "period_date", "adj_close", "monthly_return"
    ) == [
        ("2020-02-29", 20, 1),
        ("2020-03-31", 10, -0.5),
    ]


def test_ingests_only_selected_series_and_tickers(spark, responses, quotes, tmp_path):
    source = make_source(spark, {}) | {
        SERIES_RESPONSES.name: responses,
        DAILY_PRICES.name: quotes,
    }
    assert sorted_tuples(ingest_headline(spark, source, series_id="A9")) == [
        ("2020-01-01", 7)
    ]
    assert sorted_tuples(ingest_sectors(spark, source, series=["A9"])) == [
        ("2020-01-01", "A9", "A9", 7)
    ]
    report = export_equities(
        quotes, tmp_path, tickers=make_df(spark, "ticker string", [("BBB",)])
    )
    assert (report.export.n_rows, report.rows_not_due) == (1, 1)

    options = {
        "headline_series": "A9",
        "series": ["K1"],
        "tickers": ["BBB"],
        "run_date": None,
    }
    result = nightly_refresh(spark, source, **options)
    assert sorted_tuples(result, "measure") == [(1,), (7,), (100,), (101.5,)]


def test_profiles_mixed_schema_files_as_one_dataset(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    monthly_lines = "".join(
        f"2020-{month:02d}-01,^GSPC,0.1\r\n" for month in range(1, 11)
    )
    (folder / "1.csv").write_text(
        f"period_date,ticker,monthly_return\r\n{monthly_lines}2020-02-01,A,\n\n,,"
    )
    (folder / "2.csv").write_text(
        'ticker,period_date\n"A",2020-01-01\n^GSPC,2020-10-01\n^GSPC,x\n,'
    )
    (folder / "3.csv").write_text("")
    assert sorted_tuples(profile_csv_folder(spark, folder, out_dir=tmp_path)) == [
        (None, 2, 2, 0, None, None, 1, 2, True),
        ("A", 2, 2, 2, "2020-01-01", "2020-02-01", 0, 2, False),
        ("^GSPC", 2, 12, 11, "2020-01-01", "2020-10-01", 1, 2, True),
    ]
    shape, sample = (
        spark.read.parquet(f"{tmp_path}/reports/{name}/*")
        for name in ("shape", "benchmark_lines")
    )
    assert sorted_tuples(shape) == [(16, ["period_date", "ticker", "monthly_return"])]
    assert sorted_tuples(sample, "period_date") == [
        (f"2020-0{month}-01",) for month in range(1, 9)
    ]


def test_export_can_be_profiled(spark, quotes, tmp_path):
    export_equities(quotes, tmp_path, tickers=["AAA"])
    result = profile_csv_folder(spark, tmp_path / EQUITIES.file_name)
    assert sorted_tuples(result) == [
        ("AAA", 1, 2, 2, "2020-01-31", "2020-02-29", 0, 1, True)
    ]
