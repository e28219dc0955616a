"""Check that queries recover from losing all shuffle output and cached blocks between steps."""

from threading import Barrier

import pytest

from monthwise.llm import queries, tables
from monthwise.scratch import staged
from monthwise.session import run_concurrently
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import documents, prose
from tests.test_recovery import lose_executor_data


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.repeated_passages, "removed_words", [0, 0, 60, 60]),
        (queries.near_duplicate_groups, "component_id", [0, 0, 1, 1]),
        (queries.source_mixture, "taken", [61, 61, 61, 61]),
    ],
)
def test_each_step_recovers_from_shared_storage(
    spark, monkeypatch, query, column, expected
):
    def stage_and_simulate_executor_loss(session, df):
        staged_df = staged(session, df)
        lose_executor_data(spark)
        return staged_df

    monkeypatch.setattr(tables, "staged", stage_and_simulate_executor_loss)
    rows = [(n, f"{prose(n % 2, 60)} own{n}", "a") for n in range(4)]
    docs = make_df(spark, "doc_id long, text string, source string", rows).repartition(
        2
    )
    result = query(spark, {"documents": docs})
    for _ in range(2):
        assert [value for (value,) in sorted_tuples(result, column)] == expected
        lose_executor_data(spark)


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.token_alignments, queries.spelling_groups]
)
def test_executor_loss_after_each_step_does_not_change_results(
    spark, monkeypatch, query
):
    def stage_and_simulate_executor_loss(session, df):
        staged_df = staged(session, df)
        lose_executor_data(spark)
        return staged_df

    labels = make_df(spark, "doc_id long, quality int", [(n, n % 2) for n in range(12)])
    docs = documents(spark, [prose(n % 2, 60) for n in range(12)])
    source = {"documents": docs, "labels": labels}
    expected = sorted_tuples(query(spark, source))
    monkeypatch.setattr(tables, "staged", stage_and_simulate_executor_loss)
    assert expected and sorted_tuples(query(spark, source)) == expected


def test_concurrent_writes_restore_session_config(spark, monkeypatch):
    original_value = spark.conf.get(tables.RELEASE_SHUFFLES)
    write_barrier = Barrier(2, timeout=60)
    monkeypatch.setattr(tables, "staged", lambda *_: write_barrier.wait())
    run_concurrently(
        spark, dict.fromkeys("ab", lambda: tables.materialize(spark.range(1)))
    )
    assert spark.conf.get(tables.RELEASE_SHUFFLES) == original_value
