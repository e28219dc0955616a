"""High-cardinality aggregations scale their task count with input size without changing results."""

import math
from functools import partial

import pytest

from monthwise.operators import skew
from monthwise.plans.etl.splicing import spliced_price_history
from monthwise.plans.quality import price_feed
from monthwise.plans.quality import sql as quality_sql
from monthwise.plans.quality.stored import series_coverage
from monthwise.plans.research.jobs_and_markets import market_and_jobs_breadth
from monthwise.plans.research.sql import MARKET_AND_JOBS_BREADTH
from monthwise.schemas import DAILY_PRICES, EQUITIES, MONTHLY_TABLES, SECTORS
from monthwise.scratch import checkpoint_to_scratch
from monthwise.sources import prices
from monthwise.sources.tables import read_table
from tests.awkward import write_edge_case_tables
from tests.builders import NOON, land_file
from tests.compare import assert_same_rows, run_sql

BYTES_PER_TASK = 512


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "FILE_BYTES_PER_TASK", BYTES_PER_TASK, raising=False)


def expected_task_count(data_dir, *tables):
    files = (
        file
        for table in tables
        for file in (data_dir / f"{table.name}.parquet").iterdir()
    )
    return math.ceil(sum(file.stat().st_size for file in files) / BYTES_PER_TASK)


def run_counting_tasks(spark, job, data_dir):
    """Run a job and return its rows and the number of completed tasks in each stage."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        rows = job(spark, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.__name__))
    stages = map(
        tracker.getStageInfo,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    return rows, [stage.numCompletedTasks for stage in stages if stage]


def test_partition_count_uses_file_sizes_and_ignores_join_estimates(
    spark, folder, small_tasks
):
    prices_df = read_table(spark, folder, DAILY_PRICES)
    assert skew.estimate_partition_count(prices_df) == expected_task_count(
        folder, DAILY_PRICES
    )
    joined_df = prices_df.join(
        prices_df.select("ticker", "trade_date"), ["ticker", "trade_date"]
    )
    assert skew.estimate_partition_count(checkpoint_to_scratch(joined_df)) == 0


def test_skewed_ticker_day_is_spread_across_partitions(
    spark, tmp_path, small_tasks, monkeypatch
):
    land_file(
        tmp_path,
        DAILY_PRICES,
        [(n, NOON, "2024-06-28", "A", 1.0, 1.0, 1) for n in range(600)],
    )
    monkeypatch.setattr(
        prices, "crowded_keys", partial(skew.crowded_keys, rows_per_task=10)
    )
    repartitioned_df = prices.repartition_by_ticker_day(
        read_table(spark, tmp_path, DAILY_PRICES)
    )
    partition_sizes = repartitioned_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 200


def test_splicing_task_count_scales_with_feed_size(spark, folder, request):
    expected = spliced_price_history(spark, folder).toArrow()
    request.getfixturevalue("small_tasks")
    rows, task_counts = run_counting_tasks(spark, spliced_price_history, folder)
    # Three stages: select each day's download, find each download's closing prices, and chain them.
    assert task_counts.count(expected_task_count(folder, DAILY_PRICES)) == 3
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "name", ["download_audit", "duplicate_keys", "price_restatements"]
)
def test_audit_task_count_scales_with_feed_size(spark, folder, small_tasks, name):
    rows, task_counts = run_counting_tasks(spark, getattr(price_feed, name), folder)
    assert expected_task_count(folder, DAILY_PRICES) in task_counts
    assert_same_rows(rows, run_sql(folder, getattr(quality_sql, name.upper())))


def test_breadth_task_count_scales_with_price_and_employment_table_sizes(
    spark, folder, small_tasks
):
    rows, task_counts = run_counting_tasks(spark, market_and_jobs_breadth, folder)
    assert (
        expected_task_count(folder, EQUITIES) + expected_task_count(folder, SECTORS)
        in task_counts
    )
    assert_same_rows(rows, run_sql(folder, MARKET_AND_JOBS_BREADTH))


def test_coverage_task_count_scales_with_monthly_table_sizes(
    spark, folder, small_tasks
):
    rows, task_counts = run_counting_tasks(spark, series_coverage, folder)
    assert expected_task_count(folder, *MONTHLY_TABLES) in task_counts
    assert_same_rows(rows, run_sql(folder, quality_sql.SERIES_COVERAGE))
