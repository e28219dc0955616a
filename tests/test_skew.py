"""Compare skew-aware operators with their standard equivalents, using low thresholds to force splits."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from monthwise.operators import skew
from monthwise.operators.ordering import add_row_number
from monthwise.operators.skew import (
    crowded_keys,
    find_hot_keys,
    salted_join,
    with_lag_and_lead,
)
from monthwise.plans.dashboard import sql
from monthwise.plans.dashboard.correlations import jobs_return_correlation
from monthwise.plans.dashboard.selections import selection_kpis
from tests.builders import make_df, sorted_tuples
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def skewed(spark):
    rows = [("hot", n * 3 - 40, float(n % 4)) for n in range(200)]
    rows += [
        ("cold", 5, 1.0),
        ("cold", 10**12, 2.0),
        ("alone", 1, None),
        (None, 1, 1.0),
    ]
    return make_df(spark, "key string, id long, value double", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key string, tag int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("other", 4)],
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], how, rows_per_salt=10)
    assert sorted_tuples(salted_df) == sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, unmerged_partitions
):
    lookup_df = make_df(spark, "key string, tag int", [("hot", 1)])
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], rows_per_salt=5)
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 80


def test_only_hot_keys_are_salted(skewed):
    assert sorted_tuples(find_hot_keys(skewed, ["key"], 30)) == [("hot", 7)]


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], ["id"], "full")


def test_detects_skewed_keys_above_row_threshold(skewed):
    assert crowded_keys(skewed, ["key"]) is None
    assert sorted_tuples(crowded_keys(skewed, ["key"], rows_per_task=50)) == [("hot",)]


@pytest.mark.parametrize("block_size", [1, 7, 10**15])
def test_lag_and_lead_across_block_boundaries(skewed, block_size):
    skewed_keys_df = crowded_keys(skewed, ["key"], rows_per_task=50)
    result_df = with_lag_and_lead(
        skewed, ["key"], "id", "value", skewed_keys_df, block_size
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        with_lag_and_lead(skewed, ["key"], "id", "value", None)
    )


def test_rows_are_numbered_across_partitions(spark, unmerged_partitions):
    numbered_df = add_row_number(spark.range(500), [desc("id")], "position")
    assert sorted_tuples(numbered_df, "id", "position") == [
        (n, 500 - n) for n in range(500)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs_return_correlation, sql.JOBS_RETURN_CORRELATION),
        (selection_kpis, sql.SELECTION_KPIS),
    ],
    ids=["funds", "selections"],
)
def test_jobs_match_reference_sql_with_salting_and_shuffle_joins(
    spark, awkward_dir, unmerged_partitions, monkeypatch, job, statement
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, statement))
