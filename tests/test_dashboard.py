"""Arguments and failure modes of the dashboard jobs."""

from datetime import date, timedelta

import pytest

from monthwise.errors import MissingDataError
from monthwise.plans.dashboard import sql
from monthwise.plans.dashboard.controls import dashboard_controls
from monthwise.plans.dashboard.correlations import (
    correlation_snapshot,
    jobs_return_correlation,
)
from monthwise.plans.dashboard.kpis import (
    FUND_METRICS,
    MARKET_METRICS,
    kpi_summary,
    format_kpi_tiles,
)
from monthwise.plans.dashboard.monthly import parameterized_query
from monthwise.plans.dashboard.selections import selection_kpis, window_availability
from monthwise.schemas import (
    ALL_TABLES,
    EQUITIES,
    ETF_UNIVERSE,
    HEADLINE,
    SECTORS,
    SELECTIONS,
)
from monthwise.sources.tables import read_table
from tests.builders import make_df, sorted_tuples
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    shuffle_row_counts,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return {table.name: read_table(spark, awkward_dir, table) for table in ALL_TABLES}


def filter_table(tables, table, condition):
    return tables | {table.name: tables[table.name].filter(condition)}


@pytest.mark.parametrize(
    ("table", "condition", "message"),
    [
        (EQUITIES, "false", "no prices"),
        (EQUITIES, "ticker <> 'GSPC'", "no benchmark"),
        (ETF_UNIVERSE, "ticker = 'NO_PRICES'", "no fund"),
    ],
)
def test_controls_error_identifies_missing_data(
    spark, tables, table, condition, message
):
    with pytest.raises(MissingDataError, match=message):
        dashboard_controls(spark, filter_table(tables, table, condition))


def test_non_overlapping_tables_have_no_common_window(spark, tables):
    source = tables | {HEADLINE.name: make_df(spark, HEADLINE, [("1990-01-01", 5.0)])}
    controls = dashboard_controls(spark, source)
    correlations = jobs_return_correlation(spark, source)
    assert set(sorted_tuples(controls, "window_start", "window_end")) == {(None, None)}
    assert set(sorted_tuples(correlations, "n_pairs", "jobs_corr")) == {(0, None)}
    assert kpi_summary(spark, source).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (kpi_summary, sql.SELECTION_KPIS),
        (correlation_snapshot, sql.SELECTION_CORRELATIONS),
    ],
    ids=["kpis", "snapshot"],
)
def test_job_arguments_match_equivalent_dashboard_selection(
    spark, awkward_dir, job, statement
):
    selection_sql = f"""
        SELECT * EXCLUDE (selection_id) FROM ({statement})
        WHERE selection_id IN (SELECT selection_id FROM dashboard_selections
                               WHERE ticker IN ('A', 'GAPS') AND start_date = '2018-03-12')"""
    result = job(
        spark,
        awkward_dir,
        start=date(2018, 3, 12),
        end=date(2020, 3, 10),
        funds=["A", "GAPS", "?"],
    )
    assert_same_rows(result, run_sql(awkward_dir, selection_sql))


def test_without_benchmark_prices_only_priced_funds_have_kpis(spark, awkward_dir):
    summary = kpi_summary(
        spark, awkward_dir, benchmark="ANCIENT", funds=["A", "ANCIENT"]
    )
    assert sorted_tuples(summary, "ticker", "spx_1m") == [("A", None)]


def test_date_filter_is_pushed_down_and_funds_outside_window_are_retained(
    spark, awkward_dir
):
    summary = kpi_summary(
        spark, awkward_dir, start=date(2019, 1, 1), end=date(2019, 12, 31)
    )
    scans = [
        line
        for line in get_physical_plan(summary).splitlines()
        if f"{EQUITIES.name}.parquet" in line
    ]
    (metrics_scan,) = (
        scan for scan in scans if not scan.endswith("struct<ticker:string>")
    )
    assert "GreaterThanOrEqual(period_date,2019-01-01)" in metrics_scan
    assert "LessThanOrEqual(period_date,2019-12-31)" in metrics_scan
    out_of_window_df = kpi_summary(spark, awkward_dir, funds=["ANCIENT", "NO_PRICES"])
    assert sorted_tuples(out_of_window_df, "ticker", "etf_1m", "jobs_corr") == [
        ("ANCIENT", None, None)
    ]


def test_kpi_tile_formatting(spark):
    schema = ", ".join(f"{name} double" for name in [*MARKET_METRICS, *FUND_METRICS])
    metrics = [
        (5.2, 0.1, -0.4, 0.012, 0.02, -0.045, 0.0, 0.1, 0.2, 0.45),
        (4.0, None, None, None, 0.02, None, -0.5, 0.1, 0.2, None),
    ]
    assert [
        tuple(row)
        for row in make_df(spark, schema, metrics).select(format_kpi_tiles()).collect()
    ] == [
        ("rate", "5.2%", "+0.1 pp MoM · -0.4 pp YoY"),
        ("benchmark", "+1.2%", "3m +2.0% · 12m -4.5%"),
        ("fund", "+0.0%", "3m +10.0% · 12m +20.0% · corr +0.45"),
        ("rate", "4.0%", "—"),
        ("benchmark", "—", "—"),
        ("fund", "-50.0%", "3m +10.0% · 12m +20.0% · corr —"),
    ]


def test_query_binds_parameters_as_literals_and_ignores_unused_ones(spark, awkward_dir):
    def count_tickers(ticker):
        statement = (
            "SELECT count(DISTINCT ticker) FROM equities_monthly WHERE ticker = :ticker"
        )
        parameters = {"ticker": ticker, "unused": 1}
        return parameterized_query(
            spark, awkward_dir, statement=statement, parameters=parameters
        )

    assert sorted_tuples(count_tickers("A")) == [(1,)]
    # Simulated SQL injection attempt.
    assert sorted_tuples(count_tickers("A' OR '1' = '1")) == [(0,)]


def test_date_filter_is_pushed_down_and_prices_are_shuffled_once(
    spark, sample_dir, unmerged_partitions
):
    plan = get_physical_plan(
        jobs_return_correlation(spark, sample_dir, start=date(2020, 1, 1))
    )
    assert "GreaterThanOrEqual(period_date,2020-01-01)" in plan
    ticker_shuffles = [
        line for line in plan.splitlines() if "hashpartitioning(ticker" in line
    ]
    assert ticker_shuffles and not any("ym" in line for line in ticker_shuffles)


@pytest.mark.parametrize("job", [kpi_summary, correlation_snapshot])
def test_single_fund_filter_is_pushed_down_to_large_scans(spark, awkward_dir, job):
    scans = get_physical_plan(job(spark, awkward_dir, funds=["GAPS"])).splitlines()
    for table, pushed_filter in (
        (EQUITIES, "EqualTo(ticker,"),
        (SECTORS, "EqualTo(sector_name,Shared)"),
    ):
        assert all(
            pushed_filter in scan for scan in scans if f"{table.name}.parquet" in scan
        )


@pytest.mark.parametrize("job", [selection_kpis, window_availability])
def test_shuffle_size_is_bounded_by_request_count(spark, awkward_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests = [
        (n, "COPY0", date(2010, 1, 1) + timedelta(n), date(2030, 1, 1))
        for n in range(2000)
    ]
    source = {
        table.name: read_table(session, awkward_dir, table) for table in ALL_TABLES
    }
    result = job(
        session, source | {SELECTIONS.name: make_df(session, SELECTIONS, requests)}
    )
    assert len(result.collect()) == max(shuffle_row_counts(result)) == len(requests)
