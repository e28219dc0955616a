"""Check the k-d tree against a full scan and spelling variants against brute-force edits."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import kdtree, letters
from monthwise.llm.kdtree import KdTree
from monthwise.llm.letters import Spellings
from monthwise.llm.queries import spelling_groups
from monthwise.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    spelling_variants,
)
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import documents, with_colliding_columns

COUNTS_SCHEMA = "word string, n long"


def reference_variants(counts, ratio=5):
    alphabet = {"", *"".join(counts)}

    def find_neighbours(word):
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        candidates = {
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        }
        return (candidates - {word}) & counts.keys()

    neighbours = {word: find_neighbours(word) for word in counts}
    most_frequent = {
        w: min(matches, key=lambda n: (-counts[n], n))
        for w, matches in neighbours.items()
        if matches
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def extract_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


@pytest.mark.parametrize(("fewer", "more"), [(1, 1), (1, 0), (0, 0)])
@pytest.mark.parametrize("extent", [1, 3])
def test_kdtree_range_query_matches_full_scan(monkeypatch, fewer, more, extent):
    monkeypatch.setattr(kdtree, "CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    lows, points = rng.integers(0, 4, (2, 300, 5))
    highs = lows + rng.integers(0, extent, lows.shape)
    lows[:20], highs[:20] = lows[0], highs[0]
    excess = np.maximum(points[:, None] - highs, 0).sum(axis=2)
    deficit = np.maximum(lows - points[:, None], 0).sum(axis=2)
    actual = np.hstack([*KdTree(lows, highs).within(points, fewer, more)]).T.tolist()
    assert sorted(actual) == np.argwhere((excess <= fewer) & (deficit <= more)).tolist()


def test_hash_collisions_do_not_affect_matches(monkeypatch):
    monkeypatch.setattr(letters, "scramble", lambda values: values & np.uint64(7))
    alphabet = np.array([*map(ord, "abc")])
    indexed_words = Spellings(pa.array(["cba", "abc", "bac", "acb"]), alphabet)
    query_words = Spellings(pa.array(["abcb"]), alphabet)
    assert sorted(
        np.hstack([indices for _, indices in indexed_words.near(query_words)])
    ) == [1, 3]


@pytest.mark.parametrize("words_per_block", [400, 100_000])
def test_dense_vocabulary_with_many_anagrams_matches_reference(spark, words_per_block):
    rng = random.Random(words_per_block)
    words = {"".join(rng.choices("abcÿ😀", k=rng.randint(3, 7))) for _ in range(2000)}
    words |= {
        "".join(anagram)
        for base_word in ("abcdef", "abcdeg")
        for anagram in permutations(base_word)
    }
    counts = {word: rng.choice([1, 2, 5, 10, 25, 125, 3125]) for word in sorted(words)}
    actual_df = group_variants(
        make_df(spark, COUNTS_SCHEMA, counts.items()), words_per_block=words_per_block
    )
    assert sorted_tuples(actual_df) == reference_variants(counts)


def test_one_edit_pairs_have_no_duplicates(spark):
    counts = make_df(
        spark, COUNTS_SCHEMA, [("aab", 1), ("ab", 2), ("ba", 3), ("bb", 4), ("b", 5)]
    )
    pairs = [
        tuple(sorted(pair))
        for pair in sorted_tuples(find_one_edit_pairs(counts), "word", "other")
    ]
    expected = [
        ("aab", "ab"),
        ("ab", "b"),
        ("ab", "bb"),
        ("b", "ba"),
        ("b", "bb"),
        ("ba", "bb"),
    ]
    assert sorted(pairs) == expected


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"a" * (6 + step): 5**step for step in range(9)}
    assert sorted_tuples(
        group_variants(make_df(spark, COUNTS_SCHEMA, counts.items()))
    ) == reference_variants(counts)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 100_000
    # Deliberate misspellings.
    rows = [(1, "Banana BANANA,banana9" * 5)] * 2 + [
        (None, "bananas " * 6),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, "ÉCLAIR éclair short " * 5),
        (5, f"{long_word} " * 25 + f"{long_word[1:]} " * 5),
    ]
    docs = with_colliding_columns(
        make_df(spark, "doc_id long, text string", rows)
    ).selectExpr("*", "0 AS word")
    assert sorted_tuples(spelling_variants(docs)) == [
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
        ("banana", None, "banana", 30, 1, None),
        ("bananas", "banana", "banana", 6, 1, 30),
        ("Éclair", None, "Éclair", 5, 1, None),
        ("éclair", None, "éclair", 5, 1, None),
    ]


@pytest.mark.parametrize("texts", [[], [None, "seldom"]])
def test_returns_no_rows_without_frequent_words(spark, texts):
    assert spelling_variants(documents(spark, texts)).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    counts = count_frequent_words(
        word for text in sample_texts.values() for word in extract_words(text)
    )
    assert sorted_tuples(spelling_groups(spark, sample_dir)) == reference_variants(
        counts
    )
