"""Tests for recovery after executors lose all shuffle output and cached blocks."""

import pytest

from monthwise.plans.dashboard.controls import dashboard_controls
from monthwise.plans.etl.patches import refresh_prices_only
from monthwise.plans.etl.sql import REFRESH_PRICES_ONLY
from monthwise.plans.models.clusters import fund_clusters
from monthwise.plans.quality.labour_feed import series_vintages
from monthwise.plans.research.lookalikes import comovement_groups
from monthwise.sources import warehouse
from tests.compare import assert_same_rows, run_sql


def lose_executor_data(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [dashboard_controls, series_vintages, comovement_groups, fund_clusters]
)
def test_result_with_truncated_lineage_can_be_recomputed(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    expected = result_df.toArrow()
    lose_executor_data(spark)
    assert_same_rows(result_df, expected)


def test_upsert_recovers_from_executor_loss_between_validation_and_write(
    spark, awkward_dir, monkeypatch
):
    original_check_keys = warehouse.check_keys

    def check_keys_then_lose_executor_data(batch_df, keys):
        n_rows = original_check_keys(batch_df, keys)
        lose_executor_data(spark)
        return n_rows

    monkeypatch.setattr(warehouse, "check_keys", check_keys_then_lose_executor_data)
    result_df = refresh_prices_only(spark, awkward_dir)
    assert_same_rows(result_df, run_sql(awkward_dir, REFRESH_PRICES_ONLY))
