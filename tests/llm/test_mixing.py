"""Test mixture targets against a reference budget allocation, and positions against schedules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from monthwise.llm.mixing import (
    cyclic_schedule,
    mix_sources,
    named_schedule,
    plan_mixture,
)
from monthwise.llm.queries import CURRICULUM, source_mixture
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    index_by_id,
    with_colliding_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def assert_meets_targets(plan_by_id, docs, cut_last=False):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    n_truncated = Counter()
    for doc_id, text, source in docs:
        size = len(split_words(text))
        assert plan_by_id[doc_id].size == size
        assert 0 <= plan_by_id[doc_id].taken <= 3 * size
        n_truncated[source] += plan_by_id[doc_id].taken not in (
            0,
            size,
            2 * size,
            3 * size,
        )
        assert n_truncated[source] <= (1 if cut_last else 0)
        source_sizes[source] += size
        sampled_words[source] += plan_by_id[doc_id].taken
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(scale * weights.pop(source), 3 * source_sizes[source])

    assert len(plan_by_id) == len(docs)
    for doc_id, _, source in docs:
        assert plan_by_id[doc_id].source_size == source_sizes[source]
        assert plan_by_id[doc_id].target == pytest.approx(targets[source])
        granularity = 1 if cut_last else max_doc_sizes[source]
        assert abs(sampled_words[source] - targets[source]) <= granularity / 2 + 1e-6


@pytest.mark.parametrize("cut_last", [False, True])
def test_meets_targets_with_cascading_caps_and_edge_case_sources(
    spark, unmerged_partitions, cut_last
):
    counts = {"B": 1, "a": 300, "": 9, "é": 40, "😀": 30, "￮": 2, None: 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [(n, "w\t" * (n % 7 + 1), source) for n, source in enumerate(sources)]
    docs += [(-1, None, "a"), (-2, " ", "wordless"), (-3, "w " * 900, "a")]
    plan = plan_mixture(
        make_df(spark, DOCUMENTS_SCHEMA, docs), CURRICULUM, cut_last=cut_last
    )
    assert_meets_targets(index_by_id(plan), docs, cut_last)


def test_sample_corpus_plan_is_independent_of_partitioning(spark, sample_dir):
    path = f"{sample_dir}/documents.parquet"
    table = pq.read_table(path, columns=["doc_id", "text", "source"])
    plan_by_id = index_by_id(source_mixture(spark, sample_dir))
    assert_meets_targets(
        plan_by_id, [tuple(row.values()) for row in table.to_pylist()], cut_last=True
    )
    repartitioned = {"documents": spark.read.parquet(path).repartition(5)}
    assert index_by_id(source_mixture(spark, repartitioned)) == plan_by_id


def test_each_quarter_of_training_follows_schedule(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, "w", "abc"[n % 3]) for n in range(1200)]
    )
    schedule = named_schedule({"a": (1, 1, 0), "b": (0, 0, 1)})
    mixed = mix_sources(docs, schedule, position="at").collect()
    assert [row.at for row in mixed] == sorted(row.at for row in mixed)
    quarters = [
        Counter(row.source for row in mixed if int(row.at * 4) == n) for n in range(4)
    ]
    assert quarters == [
        {"a": 300},
        {"a": 300},
        {"a": 225, "b": 75},
        {"a": 75, "b": 225},
    ]


def test_mixing_preserves_columns_and_respects_max_epochs(spark):
    rows = [
        (1, "w w", "a"),
        (1, "w w", "a"),
        (None, "w", "a"),
        (2, "w", None),
        (3, None, "a"),
    ]
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    mixed = mix_sources(docs, cyclic_schedule((1, 1)), budget_share=100, max_epochs=2)
    assert mixed.columns == docs.columns
    assert sorted_tuples(mixed, "doc_id") == [(1,), (1,), (2,), (2,)]
    assert_colliding_columns_preserved(mixed)


def test_truncates_only_last_copy_per_source(spark):
    short_text = " é\t" * 30_000
    long_text = "b\n" * 70_000
    docs = with_colliding_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, short_text, "a"), (2, long_text, "b")])
    )
    mixed = mix_sources(docs, cyclic_schedule((1, 1)), cut_last=True)
    assert [row.text for row in mixed.collect()] == [
        short_text,
        long_text[:99_999],
        short_text[:59_999],
    ]
    assert_colliding_columns_preserved(mixed)


def test_handles_empty_texts_and_empty_table(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, None, "a"), (2, "", None)])
    assert sorted_tuples(plan_mixture(docs, CURRICULUM), "target", "taken") == [
        (0.0, 0),
        (0.0, 0),
    ]
    assert plan_mixture(docs.limit(0), CURRICULUM).collect() == []
