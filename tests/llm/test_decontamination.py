"""Test the q-gram filter and banded alignment against the full edit-distance matrix."""

import random
from itertools import product

import numpy as np
import pytest

from monthwise.llm import alignment
from monthwise.llm.alignment import NO_CHARACTER, PatternIndex
from monthwise.llm.decontamination import (
    MatchRule,
    contamination_report,
    decontaminate,
    find_leaks,
)
from monthwise.llm.queries import benchmark_leaks
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    index_by_id,
    documents,
    prose,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern, text):
    row = np.zeros(len(text) + 1, int)
    columns = np.arange(len(text) + 1)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (text != char), row[1:] + 1))
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


@pytest.mark.parametrize("hits_at_once", [40, 1 << 20])
@pytest.mark.parametrize(("q", "error_rate"), [(8, 0.1), (3, 0.2), (4, 0.0)])
def test_finds_all_matches_within_edit_budget(monkeypatch, hits_at_once, q, error_rate):
    monkeypatch.setattr(alignment, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    patterns = [rng.choices(range(4), k=rng.randrange(24, 100)) for _ in range(5)]
    lengths = np.array([len(pattern) for pattern in patterns])
    budgets = MatchRule(q=q, error_rate=error_rate).budgets(lengths)
    index = PatternIndex(
        np.concatenate(patterns).astype(np.uint32), lengths, budgets, q
    )
    for _ in range(40):
        edited = list(rng.choice(patterns))
        for _ in range(rng.randrange(budgets.max() * 2 + 2)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choices(
                range(4), k=rng.randrange(2)
            )
        prefix, suffix = (
            rng.choices(range(4), k=rng.choice([0, 70])) for _ in range(2)
        )
        text = np.array(
            prefix + edited + suffix + [NO_CHARACTER] * index.reach, np.uint32
        )
        matches = index.search(text)
        for pattern_id, pattern in enumerate(patterns):
            min_edits = matches.edits[matches.pattern == pattern_id].min(
                initial=budgets[pattern_id] + 1
            )
            assert min_edits == min(
                min_edit_distance(pattern, text), budgets[pattern_id] + 1
            )


@pytest.mark.parametrize(("removed", "added"), [(1, []), (1, [999]), (0, [999])])
def test_finds_match_with_worst_case_edits_to_short_qgrams(removed, added):
    pattern, lengths = list(range(80)), np.array([80])
    index = PatternIndex(
        np.array(pattern, np.uint32), lengths, MatchRule().budgets(lengths), 8
    )
    for first_edit in range(2, 46):
        edited = list(pattern)
        for pos in range(first_edit + 28, first_edit - 1, -4):
            edited[pos : pos + removed] = added
        text = np.array(
            [500] * (first_edit - 2) + edited + [NO_CHARACTER] * index.reach, np.uint32
        )
        assert index.search(text).edits.min() == min_edit_distance(pattern, text) == 8


def test_shared_phrase_alone_does_not_trigger_alignment(monkeypatch):
    pattern = np.arange(80, dtype=np.uint32)
    lengths = np.array([80])
    index = PatternIndex(pattern, lengths, MatchRule().budgets(lengths), 8)
    monkeypatch.setattr(
        index, "_align", lambda *_: pytest.fail("the filter let the phrase pass")
    )
    text = np.array(
        [*range(100, 200), *pattern[30:55]] + [NO_CHARACTER] * index.reach, np.uint32
    )
    assert len(index.search(text).pattern) == 0


@pytest.mark.parametrize("block_chars", [300, 1 << 20])
def test_detects_edited_reformatted_and_partial_leaks(spark, block_chars):
    short_item, long_item = prose(1, 14), prose(2, 80)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, "Yes."),
        (5, "?!" * 30),
    ]
    # Synthetic leaks, some deliberately corrupted.
    texts = [
        f"😀 {short_item} end",
        short_item.upper().replace(" ", " -\n"),
        f"{short_item[:30]}xx{short_item[31:60]}{short_item[61:]}",
        f"{prose(3, 100_000)} {long_item[100:340]}",
        short_item[:45],
        short_item[45:],
        "Yes.",
        "",
        None,
    ]
    docs = documents(spark, texts).orderBy("doc_id").coalesce(1)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    report = index_by_id(contamination_report(docs, benchmark, block_chars=block_chars))
    assert [report[n].n_items for n in range(len(texts))] == [1, 1, 1, 1, 0, 0, 1, 0, 0]
    assert report[0].leaks == [(1, 0, 2, 2 + len(short_item), 0)]
    assert report[1].leaks == [(1, 0, 0, len(texts[1]), 0)]
    assert [leak.edits for leak in report[2].leaks] == [3]
    assert {leak.item_id for leak in report[3].leaks} == {2}


def test_detects_excerpt_from_any_offset_in_item(spark):
    item, padding = prose(1, 45), prose(2, 5)
    starts = range(len(item) - 79)
    texts = [
        f"{padding} {item[start : start + size]} {padding}"
        for size in (80, 55)
        for start in starts
    ]
    leaks = find_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    ).collect()
    assert {leak.doc_id for leak in leaks} == set(starts)
    assert len({(leak.doc_id, leak.passage) for leak in leaks}) == len(leaks)
    assert all(abs(leak.start - len(padding)) <= 16 for leak in leaks)


def test_matches_short_items_including_punctuation_and_symbols(spark):
    # Synthetic benchmark questions.
    items = [
        "f(x) = (x + 1)^2 - 3*x, f(f(2)) = ?",
        "Who wrote Middlemarch?",
        "中国最长的河流是哪一条",
    ]
    items += ["?!" * 60, "7+5", "∎", " \n", ""]
    texts = [f"{prose(n, 30)} {item} {prose(n, 9)}" for n, item in enumerate(items)]
    texts += ["WHO  wrote Midlemarch?", "f x x 1 2 3 x f f 2", "7 5"]
    leaks = find_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, enumerate(items))
    ).collect()
    actual = {
        doc_id: (item_id, texts[doc_id][start:end])
        for doc_id, item_id, _, start, end, _ in leaks
    }
    assert actual == {n: (n, items[n]) for n in range(6)} | {8: (1, texts[8])}


def test_query_flags_exactly_the_documents_within_edit_budget(spark):
    rng, alphabet = random.Random(0), "abcdefgh"
    items = [
        "".join(rng.choices(alphabet, k=n)) for n in (5, 12, 23, 24, 50, 100, 160, 240)
    ]

    def corrupt(item):
        chars = list(item[rng.randrange(len(item) // 3) * rng.randrange(2) :][:110])
        for _ in range(rng.randrange(len(chars) // 4 + 1)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        return "".join(
            [*rng.choices(alphabet, k=20), *chars, *rng.choices(alphabet, k=20)]
        )

    def is_leak(item, text):
        size = len(item) // max(len(item) // 80, 1)
        passages = [item[start : start + size] for start in range(0, len(item), size)]
        passages += [
            item[start:][:80] for start in [*range(0, len(item) - 80, 16), -80]
        ]
        return any(
            min_edit_distance(passage, np.array([*text])) <= len(passage) // 10
            for passage in passages
        )

    texts = [corrupt(item) for item in items * 12]
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    source = {"documents": documents(spark, texts), "benchmark": benchmark}
    leaks_df = (
        benchmark_leaks(spark, source)
        .selectExpr("doc_id", "explode(leaks.item_id)")
        .distinct()
    )
    pairs = product(range(len(texts)), range(len(items)))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if is_leak(items[item_id], texts[doc_id])
    ]
    assert 20 < len(expected) < 80 and sorted_tuples(leaks_df) == expected


def test_handles_nulls_duplicates_and_empty_tables(spark):
    item = prose(1, 14)
    rows = [(1, item), (1, item), (None, item), (2, None), (2, None), (3, "fine")]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    benchmark = make_df(spark, ITEMS_SCHEMA, [(None, item)])
    assert sorted_tuples(find_leaks(docs, benchmark), "doc_id", "item_id") == [
        (1, None)
    ]
    clean_df = decontaminate(docs, benchmark)
    assert sorted_tuples(clean_df, "doc_id") == [(2,), (3,)]
    assert_colliding_columns_preserved(clean_df)
    assert sorted_tuples(decontaminate(docs, benchmark.limit(0)), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert contamination_report(docs.limit(0), benchmark).collect() == []


def test_flags_contaminated_documents_in_sample_corpus(spark, sample_dir, sample_texts):
    items = [
        row.text.lower()
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    expected = [
        (doc_id,)
        for doc_id, text in sample_texts.items()
        if any(item in text.lower() for item in items)
    ]
    assert expected
    flagged_df = benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert sorted_tuples(flagged_df, "doc_id") == sorted(expected)


def test_aligns_duplicate_bands_in_periodic_text_once(monkeypatch):
    pattern = [1, 2, 3, 4, 5] * 16
    lengths = np.full(30, 80)
    index = PatternIndex(
        np.array(pattern * 30, "u4"), lengths, MatchRule().budgets(lengths), 8
    )
    align, alignment_counts = index._align, []

    def align_spy(text, patterns, diagonals):
        alignment_counts.append(len(patterns))
        return align(text, patterns, diagonals)

    monkeypatch.setattr(index, "_align", align_spy)
    text = np.array([9] * 7 + pattern * 100 + [NO_CHARACTER] * index.reach, np.uint32)
    matches = index.search(text)
    assert len(matches.pattern) > 10_000 and sum(alignment_counts) < 50
    assert set(matches.pattern[(matches.start == 7) & (matches.edits == 0)]) == set(
        range(30)
    )
    for start, end in set(
        zip(matches.start[matches.edits == 0], matches.end[matches.edits == 0])
    ):
        assert text[start:end].tolist() == pattern


@pytest.mark.parametrize(("removed", "added"), [(1, []), (1, [999]), (0, [999])])
def test_finds_overlapping_patterns_with_only_two_intact_long_qgrams(removed, added):
    code_points = np.arange(200, dtype="u4")
    starts = np.arange(0, 120, 5)
    lengths = np.full(24, 80)
    index = PatternIndex(code_points, lengths, np.full(24, 8), 8, starts)
    rng = random.Random(1)
    for pattern_id, start in enumerate(starts):
        edited = code_points[start : start + 80].tolist()
        for gram_idx in sorted(rng.sample(range(10), 8), reverse=True):
            edited[8 * gram_idx + 4 : 8 * gram_idx + 4 + removed] = added
        matches = index.search(
            np.array([500] * pattern_id + edited + [NO_CHARACTER] * index.reach, "u4")
        )
        assert matches.edits[matches.pattern == pattern_id].min() == 8
