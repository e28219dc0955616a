"""Test the Bloom filter anti join against a set difference and check that it shuffles few rows."""

import pytest

from monthwise.llm.bloom import BloomFilter, anti_join_ids
from tests.builders import make_df
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns


@pytest.mark.parametrize("max_broadcast_rows", [1, 20, 1000])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, max_broadcast_rows):
    ids = [*range(-300, 600), 1, 3, None]
    excluded_ids = set(range(-600, 600, 3))
    df = with_colliding_columns(make_df(spark, "page_id long", zip(ids)))
    result_df = anti_join_ids(
        df, make_df(spark, "page_id int", zip(excluded_ids)), max_broadcast_rows
    )
    actual = [row.page_id for row in result_df.collect()]
    assert sorted(actual, key=str) == sorted(
        (page_id for page_id in ids if page_id not in excluded_ids), key=str
    )
    assert_colliding_columns_preserved(result_df)


def test_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, unmerged_partitions
):
    members = spark.range(0, 60_000, 3)
    non_members = spark.range(1, 60_000, 3)
    bloom = BloomFilter(members)
    assert bloom.refused(members).isEmpty()
    assert bloom.passed(non_members).count() < 0.01 * non_members.count()
    plan = bloom.refused(non_members)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_empty_filter_rejects_all_rows(spark):
    assert BloomFilter(spark.range(0)).refused(spark.range(5)).count() == 5
