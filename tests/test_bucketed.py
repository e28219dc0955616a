"""Analyses on bucketed prices return the same results without shuffling price rows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from monthwise.plans.dashboard import sql
from monthwise.plans.dashboard.charts import sector_vs_etf
from monthwise.plans.dashboard.correlations import jobs_return_correlation
from monthwise.plans.dashboard.kpis import kpi_summary
from monthwise.plans.dashboard.monthly import monthly_equities
from monthwise.plans.etl.refresh import nightly_refresh
from monthwise.plans.etl.sql import NIGHTLY_REFRESH
from monthwise.plans.research.performance import latest_momentum
from monthwise.plans.research.sql import LATEST_MOMENTUM
from monthwise.schemas import EQUITIES
from monthwise.session import clone_session
from monthwise.sources.warehouse import Warehouse
from tests.builders import make_df, sorted_tuples
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    shuffle_row_counts,
)

PRICE_COLUMNS = {"adj_close", "monthly_return", "period_date", "ym"}


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("bucketed"), seed=awkward_dir)
    warehouse.bucket(EQUITIES, 3)
    return warehouse


def count_price_shuffles(df):
    """Count the Exchange nodes that shuffle rows at ticker-month grain."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    n_shuffles = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        columns = (
            set(node.schema().fieldNames()) if node.nodeName() == "Exchange" else set()
        )
        n_shuffles += "ticker" in columns and not PRICE_COLUMNS.isdisjoint(columns)
    return n_shuffles


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monthly_equities, sql.MONTHLY_EQUITIES),
        (latest_momentum, LATEST_MOMENTUM),
        (jobs_return_correlation, sql.JOBS_RETURN_CORRELATION),
        (kpi_summary, sql.KPI_SUMMARY),
        (sector_vs_etf, sql.SECTOR_VS_ETF),
    ],
    ids=["months", "momentum", "correlation", "kpis", "chart"],
)
def test_bucketing_eliminates_price_shuffle(
    spark, awkward_dir, bucketed, unmerged_partitions, job, statement
):
    result = job(spark, bucketed)
    assert (
        count_price_shuffles(job(spark, awkward_dir)),
        count_price_shuffles(result),
    ) == (1, 0)
    assert_same_rows(result, run_sql(awkward_dir, statement))


def test_ticker_filter_prunes_buckets_and_year_filter_prunes_partitions(
    spark, bucketed
):
    assert "1 out of 3" in get_physical_plan(
        monthly_equities(spark, bucketed, tickers=["A"])
    )
    assert all(
        "year=2019" in file for file in bucketed.read(EQUITIES, [2019]).inputFiles()
    )


def test_bucketed_copy_survives_drop_table_and_does_not_mask_upserts(
    spark, awkward_dir, tmp_path
):
    root = tmp_path / "it's a warehouse"
    tables = nightly_refresh(spark, awkward_dir, warehouse_dir=root, price_buckets=2)
    assert_same_rows(tables, run_sql(awkward_dir, NIGHTLY_REFRESH))
    for table in spark.catalog.listTables(pattern=f"{EQUITIES.name}_*"):
        spark.sql(f"DROP TABLE {table.name}")
    warehouse = Warehouse(spark, root)
    warehouse.bucket(EQUITIES, 2)
    assert count_price_shuffles(latest_momentum(spark, warehouse)) == 0
    assert_same_rows(warehouse.read_stacked(), run_sql(awkward_dir, NIGHTLY_REFRESH))
    assert len(list(root.glob("*/_buckets/*/*/*.parquet"))) == 2

    warehouse.upsert(
        EQUITIES, make_df(spark, EQUITIES, [("2020-01-31", "NEW", 7.0, None)])
    )
    assert ("NEW", 7) in sorted_tuples(
        latest_momentum(spark, warehouse), "ticker", "latest_close"
    )


def make_ten_year_seed(spark):
    """Build seed data with 120 month-end prices for each of 20 tickers."""
    prices = spark.range(2400).selectExpr(
        "last_day(add_months(DATE '2010-01-01', int(id % 120))) AS period_date",
        "concat('T', id DIV 120) AS ticker",
        "double(id + 1) AS adj_close",
        "double(NULL) AS monthly_return",
    )
    return {EQUITIES.name: prices}


def upsert_prices(warehouse, *rows):
    warehouse.upsert(EQUITIES, make_df(warehouse.spark, EQUITIES, rows))


def list_bucketed_copies(root):
    return sorted(str(path) for path in Path(root).glob("*/_buckets/*/*"))


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory):
    """Return two warehouses with identical upserts; only the first is bucketed beforehand."""
    warehouses = [
        Warehouse(spark, tmp_path_factory.mktemp("twin"), make_ten_year_seed(spark))
        for _ in range(2)
    ]
    warehouses[0].bucket(EQUITIES, 3)
    for warehouse in warehouses:
        upsert_prices(warehouse, ("2018-12-31", "T1", 5.0, 0.5))
        warehouse.compact(EQUITIES)
        upsert_prices(
            warehouse, ("2019-12-31", "T1", 9.0, 0.5), ("2020-01-31", "NEW", 7.0, None)
        )
        upsert_prices(
            warehouse, ("2019-12-31", "T1", 8.0, None), ("2018-12-31", "T2", 6.0, None)
        )
    return warehouses


@pytest.mark.parametrize("keeps_partitions", ["true", "false"])
def test_read_merges_newer_commits_with_bucketed_copy(spark, revised, keeps_partitions):
    session = clone_session(
        spark, {"spark.sql.unionOutputPartitioning": keeps_partitions}
    )
    stale_bucketed = Warehouse(session, revised[0].root)
    unbucketed = revised[1]
    for years in (None, range(2012, 2019)):
        df = stale_bucketed.read(EQUITIES, years)
        assert any("_buckets" in file for file in df.inputFiles())
        assert_same_rows(df, unbucketed.read(EQUITIES, years))
    assert_same_rows(
        latest_momentum(session, stale_bucketed), latest_momentum(spark, unbucketed)
    )
    for predicate in (col("ticker") == ticker for ticker in ("T1", "T7", "NEW")):
        assert_same_rows(
            *(
                warehouse.read(EQUITIES).filter(predicate)
                for warehouse in (stale_bucketed, unbucketed)
            )
        )


def test_shuffles_only_rows_from_newer_commits(spark, revised):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    result = latest_momentum(session, Warehouse(session, revised[0].root))
    assert len(result.collect()) == 21
    assert shuffle_row_counts(result) == [240 + 4]


def test_bucketed_copy_is_rebuilt_only_past_staleness_threshold(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, make_ten_year_seed(spark))
    warehouse.bucket(EQUITIES, 2)
    (first_copy,) = list_bucketed_copies(tmp_path)
    upsert_prices(warehouse, ("2019-12-31", "T1", 9.0, None))
    warehouse.bucket(EQUITIES, 2)
    assert (
        list_bucketed_copies(tmp_path) == [first_copy]
        and warehouse.superseded_folders(EQUITIES) == []
    )

    warehouse.upsert(
        EQUITIES, warehouse.read(EQUITIES).withColumn("adj_close", lit(1.0))
    )
    warehouse.compact(EQUITIES)
    assert not any("_buckets" in file for file in warehouse.read(EQUITIES).inputFiles())
    warehouse.bucket(EQUITIES, 2)
    assert count_price_shuffles(latest_momentum(spark, warehouse)) == 0
    assert sorted_tuples(warehouse.read(EQUITIES).groupBy("adj_close").count()) == [
        (1, 2400)
    ]
    expired = [
        path for path in warehouse.superseded_folders(EQUITIES) if "_buckets" in path
    ]
    assert expired == [str(Path(first_copy).parent)]


def test_incomplete_bucketed_copy_is_not_read_or_listed_as_superseded(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, make_ten_year_seed(spark))
    warehouse.bucket(EQUITIES, 2)
    upsert_prices(warehouse, ("2020-01-31", "T1", 9.0, None))
    (tmp_path / EQUITIES.name / "_buckets/00000002-changes/00000001-buckets2").mkdir(
        parents=True
    )
    assert warehouse.read(EQUITIES).count() == 2401
    assert warehouse.superseded_folders(EQUITIES) == []
