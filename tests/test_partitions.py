"""Test that upserts read and rewrite only affected year partitions and update the ticker directory."""

import random
import re
from pathlib import Path

import pytest

from monthwise.plans.dashboard.controls import dashboard_controls
from monthwise.plans.dashboard.kpis import kpi_summary
from monthwise.plans.panel import Panel
from monthwise.schemas import EQUITIES
from monthwise.sources import warehouse as warehouse_module
from monthwise.sources.warehouse import Warehouse, get_pruning_filters
from tests.builders import make_df, sorted_tuples, unreadable
from tests.compare import assert_same_rows, get_physical_plan

YEARS = range(2018, 2022)


@pytest.fixture
def prices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "CHANGES_PER_PARTITION", 2)
    warehouse = Warehouse(spark, tmp_path)
    set_close(warehouse, 0.0, *YEARS)
    return warehouse


def set_close(warehouse, close, *years, ticker="AAA"):
    rows = [(f"{year}-06-30", ticker, close, None) for year in years]
    warehouse.upsert(EQUITIES, make_df(warehouse.spark, EQUITIES, rows))


def price_files(warehouse, but_of=()):
    files = Path(warehouse.root, EQUITIES.name).glob("*/year=*/*.parquet")
    return [file for file in files if int(file.parent.name[5:]) not in but_of]


def layout(warehouse):
    """Return each commit's type and the year partitions it wrote."""
    commits = sorted(Path(warehouse.root, EQUITIES.name).iterdir())
    return [
        (c.name[9:], sorted(int(y.name[5:]) for y in c.glob("year=*"))) for c in commits
    ]


def closes(warehouse):
    return [
        close
        for _, close in sorted_tuples(
            warehouse.read(EQUITIES), "period_date", "adj_close"
        )
    ]


def test_upsert_and_compaction_access_only_affected_partitions(prices):
    with unreadable(price_files(prices, but_of=[2020])) as n_files:
        for close in (1.0, 2.0, 3.0):
            set_close(prices, close, 2020)
    assert n_files == 3
    assert layout(prices)[1:] == [
        ("changes", [2020]),
        ("changes", [2020]),
        ("compaction", [2020]),
    ]
    assert closes(prices) == [0, 0, 3, 0]


def test_sparse_ticker_batch_reads_only_matching_parquet_pages(spark, tmp_path):
    def make_prices_df(ids_df, close):
        key_exprs = [
            "format_string('T%06d', id) AS ticker",
            "date'2020-06-30' AS period_date",
        ]
        return ids_df.selectExpr(
            *key_exprs, f"{close}D AS adj_close", "0D AS monthly_return"
        )

    warehouse = Warehouse(spark, tmp_path)
    warehouse.upsert(EQUITIES, make_prices_df(spark.range(400_000), 1), prepared=True)
    batch_df = make_prices_df(spark.range(12).union(spark.range(399_999, 400_001)), 2)
    years, key_filter = get_pruning_filters(batch_df, EQUITIES)
    matched_df = warehouse.read(EQUITIES, years).filter(key_filter)
    assert len(matched_df.collect()) == 13
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
    warehouse.upsert(EQUITIES, batch_df)
    assert sorted_tuples(warehouse.read(EQUITIES).groupBy("adj_close").count()) == [
        (1, 399_987),
        (2, 14),
    ]


@pytest.mark.parametrize(
    ("max_named", "pushed"), [(2, "In(ticker"), (1, "LessThanOrEqual(ticker")]
)
def test_ticker_filter_is_pushed_down_to_every_commit_scan(
    prices, monkeypatch, max_named, pushed
):
    monkeypatch.setattr(warehouse_module, "MAX_NAMED_KEYS", max_named)
    set_close(prices, 1.0, 2020, ticker="MMM")
    set_close(prices, 2.0, 2020, ticker="ZZZ")
    batch_df = make_df(
        prices.spark, EQUITIES, [("2020-06-30", t, 3.0, None) for t in ("AAA", "ZZZ")]
    )
    years, key_filter = get_pruning_filters(batch_df, EQUITIES)
    scans = re.findall(
        "PushedFilters: .*",
        get_physical_plan(prices.read(EQUITIES, years).filter(key_filter)),
    )
    assert len(scans) == 3 and all(pushed in scan for scan in scans)
    prices.upsert(EQUITIES, batch_df)
    stored_rows = sorted_tuples(prices.read(EQUITIES, years), "ticker", "adj_close")
    assert stored_rows == [("AAA", 3), ("MMM", 1), ("ZZZ", 3)]


def test_compaction_threshold_applies_per_partition(prices):
    set_close(prices, 1.0, 2021)
    set_close(prices, 2.0, 2021)
    set_close(prices, 3.0, 2019, 2021)
    assert layout(prices)[3:] == [("changes", [2019, 2021]), ("compaction", [2021])]
    superseded = [Path(path) for path in prices.superseded_folders(EQUITIES)]
    assert [
        str(path.relative_to(Path(prices.root, EQUITIES.name))) for path in superseded
    ] == [
        "00000001-snapshot/year=2021",
        "00000002-changes",
        "00000003-changes",
        "00000004-changes/year=2021",
    ]
    with unreadable(
        file for folder in superseded for file in folder.rglob("*.parquet")
    ):
        assert closes(prices) == [0, 3, 0, 3]
        for _ in range(2):
            prices.compact(EQUITIES)
        assert layout(prices)[5:] == [("compaction", [2019])]
        assert "Join" not in get_physical_plan(prices.read(EQUITIES))
        assert closes(Warehouse(prices.spark, prices.root)) == [0, 3, 0, 3]


def test_unpartitioned_table_is_partitioned_on_first_compaction(spark, tmp_path):
    rows = [(f"{year}-06-30", "AAA", 0.0, None) for year in YEARS]
    make_df(spark, EQUITIES, rows).write.parquet(
        f"{tmp_path}/{EQUITIES.name}/00000001-snapshot"
    )
    warehouse = Warehouse(spark, tmp_path)
    set_close(warehouse, 1.0, 2020)
    assert closes(warehouse) == [0, 0, 1, 0]
    warehouse.compact(EQUITIES)
    assert layout(warehouse)[-1] == ("snapshot", [*YEARS])
    assert closes(warehouse) == [0, 0, 1, 0]


def test_random_upserts_across_partitions_match_reference_dict(spark, prices):
    rng, expected = random.Random(3), {("AAA", f"{year}-06-30"): 0.0 for year in YEARS}
    for step in range(1, 8):
        keys = {
            (rng.choice("ABC") * 3, f"{rng.randint(2019, 2022)}-06-30")
            for _ in range(3)
        }
        batch = [(*key, float(step)) for key in keys]
        schema = "ticker string, period_date date, adj_close double"
        prices.upsert(EQUITIES, make_df(spark, schema, batch))
        expected |= dict.fromkeys(keys, step)
    assert {commit_type for commit_type, _ in layout(prices)} == {
        "snapshot",
        "changes",
        "compaction",
    }
    expected_rows = sorted((*key, close) for key, close in expected.items())
    assert (
        sorted_tuples(prices.read(EQUITIES), *EQUITIES.keys, "adj_close")
        == expected_rows
    )
    filtered_rows = sorted_tuples(
        prices.read(EQUITIES, {2019, 2022}), *EQUITIES.keys, "adj_close"
    )
    assert filtered_rows == [
        row for row in expected_rows if row[1][:4] in ("2019", "2022")
    ]
    dates_by_ticker = {
        name: [day for ticker, day in expected if ticker == name]
        for name, _ in expected
    }
    date_ranges = sorted(
        (ticker, min(dates), max(dates)) for ticker, dates in dates_by_ticker.items()
    )
    assert sorted_tuples(prices.directory(EQUITIES)) == date_ranges


def test_year_filter_is_pushed_down_to_seed_table_scan(spark, awkward_dir):
    warehouse = Warehouse(spark, seed=awkward_dir)
    df = warehouse.read(EQUITIES, {2018, 2020})
    assert "LessThanOrEqual(period_date,2020-12-31)" in get_physical_plan(df)
    assert {day[:4] for (day,) in sorted_tuples(df, "period_date")} == {"2018", "2020"}
    assert warehouse.read(EQUITIES, []).isEmpty()


def test_ticker_directory_reflects_each_commit_without_price_scan(prices):
    set_close(prices, 1.0, 2010, 2012, ticker="OLD")
    set_close(prices, 1.0, 2025)
    with unreadable(price_files(prices)):
        assert sorted_tuples(prices.directory(EQUITIES)) == [
            ("AAA", "2018-06-30", "2025-06-30"),
            ("OLD", "2010-06-30", "2012-06-30"),
        ]


def test_ticker_directory_stays_consistent_after_interrupted_upsert(
    prices, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "directory", raise_interrupted)
        set_close(prices, 1.0, 2020, ticker="NEW")
    assert sorted_tuples(prices.directory(EQUITIES), "ticker") == [("AAA",), ("NEW",)]
    set_close(prices, 2.0, 2018)
    with unreadable(price_files(prices)):
        assert sorted_tuples(prices.directory(EQUITIES), "ticker") == [
            ("AAA",),
            ("NEW",),
        ]


def test_dashboard_reads_funds_from_ticker_directory(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path, seed=awkward_dir)
    warehouse.upsert(EQUITIES, warehouse.read(EQUITIES))
    assert_same_rows(
        dashboard_controls(spark, warehouse), dashboard_controls(spark, awkward_dir)
    )
    with unreadable(price_files(warehouse)):
        assert_same_rows(
            Panel(spark, warehouse).funds(), Panel(spark, awkward_dir).funds()
        )
        assert Panel(spark, warehouse).benchmark == "GSPC"

    date_range = {"start": "2019-01-01", "end": "2019-12-31"}
    with unreadable(price_files(warehouse, but_of=[2019])):
        summary = kpi_summary(spark, warehouse, **date_range).toArrow()
    assert "ANCIENT" in summary["ticker"].to_pylist()
    assert_same_rows(summary, kpi_summary(spark, awkward_dir, **date_range))
