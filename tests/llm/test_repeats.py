"""Check sparse suffix array deduplication against a brute-force n-gram index."""

import random
from collections import defaultdict

import pytest

from monthwise.llm.queries import repeated_passages
from monthwise.llm.repeats import remove_repeats
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    index_by_id,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)


def assert_matches_brute_force(actual, texts, width):
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            ngram_index[hash(tuple(words[start : start + width]))].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in ngram_index.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + width))
            removed[doc_id].update(range(start, start + width) if rank else [])

    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        words = split_words(texts[doc_id])
        assert {
            i for start, end in row.passages for i in range(start, end)
        } == repeated[doc_id]
        assert split_words(row.text) == [
            w for i, w in enumerate(words) if i not in removed[doc_id]
        ]
        counts = (
            len(words),
            len(repeated[doc_id]),
            len(removed[doc_id]),
            bool(repeated[doc_id]),
        )
        assert (
            row.n_words,
            row.repeated_words,
            row.removed_words,
            row.has_repeats,
        ) == counts


@pytest.mark.parametrize(("width", "crowd"), [(1, 500), (12, 10**6), (12, 3)])
def test_handles_ties_and_near_matches_in_small_vocabulary(spark, width, crowd):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "a\x01"], k=rng.randrange(70))) for _ in range(60)
    ]
    actual = index_by_id(remove_repeats(documents(spark, texts), width, crowd))
    assert_matches_brute_force(actual, dict(enumerate(texts)), width)


@pytest.mark.parametrize(("width", "crowd"), [(50, 500), (50, 5), (120, 500)])
def test_removes_injected_duplicates_and_handles_edge_cases(spark, width, crowd):
    shared_passage = prose(1, width + 9)
    long_text = prose(2, 40_000)
    texts = [
        f"{prose(n, n)} {shared_passage}\n\t{prose(-n - 500, 30)}"
        for n in range(10, 40)
    ]
    for seed, length in ((3, width), (4, width - 1)):
        texts += [f"x{n} {prose(seed, length)} y{n}" for n in range(2)]
    texts += [
        None,
        "",
        " \n",
        "same " * 400,
        long_text,
        long_text,
        shared_passage.replace(" ", "\r\n "),
    ]
    actual = index_by_id(
        remove_repeats(with_colliding_columns(documents(spark, texts)), width, crowd)
    )
    assert_matches_brute_force(actual, dict(enumerate(texts)), width)
    assert [actual[n].text for n in range(31, 38)] == ["x1 y1", *texts[32:37], "same "]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b"), (2, "z b c")]
    docs = make_df(spark, "doc_id int, text string", rows)
    assert sorted_tuples(remove_repeats(docs, 2), "doc_id", "text") == [
        (1, "a b c"),
        (2, "z "),
    ]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert_matches_brute_force(
        index_by_id(repeated_passages(spark, sample_dir)), sample_texts, 50
    )
