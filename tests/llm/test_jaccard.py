"""Test the prefix-filtered Jaccard join against a brute-force pairwise comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from monthwise.llm.grouping import find_connected_components
from monthwise.llm.jaccard import JaccardJoin, choose_match_count
from monthwise.llm.queries import near_duplicate_groups
from monthwise.llm.shingles import CorpusProfile, shingle_sets
from monthwise.session import clone_session
from tests.builders import make_df, sorted_tuples
from tests.compare import shuffle_row_counts
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, width, threshold):
    """Compare all document pairs and return the expected ``groups`` rows and similarity edges."""
    shingles_by_id = {}
    for doc_id, text in sorted(texts.items()):
        words = split_words((text or "").translate(LOWER))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles_by_id[doc_id] = frozenset(
            hash(tuple(words[start : start + width])) for start in starts
        )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles_by_id.items(), 2)
        if 0
        < numerator * max(len(set_a), len(set_b))
        <= denominator * min(len(set_a), len(set_b))
        and denominator * (overlap := len(set_a & set_b))
        >= numerator * (len(set_a) + len(set_b) - overlap)
    ]
    component_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    representatives = {}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    rows = [
        (
            doc_id,
            len(shingles),
            component_ids[doc_id],
            representatives.setdefault(shingles or doc_id, doc_id),
        )
        for doc_id, shingles in shingles_by_id.items()
    ]
    return rows, edges


def make_near_duplicates(seed):
    """Generate near duplicates by repeatedly editing a few texts, most of which share a passage."""
    rng = random.Random(seed)
    texts = [
        f"{prose(0, 12 * (n % 3))} {prose(n, rng.randrange(8, 90))}"
        for n in range(1, 9)
    ]
    for _ in range(220):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "pqr", k=rng.randint(1, 2)
            )
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "max_matches", "crowd"),
    [(4, 0.85, 16, 2000), (5, 0.8, 1, 4), (1, 0.5, 100, 2000)],
)
def test_groups_and_links_match_brute_force(
    spark, width, threshold, max_matches, crowd
):
    texts = make_near_duplicates(width)
    expected, edges = brute_force(dict(enumerate(texts)), width, threshold)
    join = JaccardJoin(
        documents(spark, texts), width, threshold, max_matches, tokens_per_shard=900
    )
    assert sorted_tuples(join.groups(crowd)) == expected
    representatives = {row[3] for row in expected}
    assert sorted_tuples(join.links(), "left", "right") == [
        edge for edge in edges if set(edge) <= representatives
    ]


def test_handles_edge_case_texts_and_pair_at_threshold(spark):
    long_text = prose(1, 60_000)
    words = prose(2, 23).split()
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "É",
        "é",
        "x x x x x x",
        "x x x x",
        "x x x",
    ]
    texts += [
        long_text,
        f"{long_text} more",
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
    ]
    actual = sorted_tuples(JaccardJoin(documents(spark, texts), 4, 0.85).groups())
    assert actual == brute_force(dict(enumerate(texts)), 4, 0.85)[0]
    assert [row[2] for row in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
        13,
        13,
        15,
    ]


def test_hash_collisions_do_not_merge_or_drop_shingles(spark):
    word_a, word_b = "678420", "40261754"
    assert len(set(shingle_sets(pa.array([word_a, word_b]), 1)[2])) == 1
    combined = f"{word_a} {word_b} {word_a}"
    texts = [
        word_a,
        word_b,
        f"{word_a} x",
        f"{word_b} x",
        f"{combined} a b",
        f"{combined} a b c",
    ]
    expected, _ = brute_force(dict(enumerate(texts)), 1, 0.8)
    assert (
        sorted_tuples(JaccardJoin(documents(spark, texts), 1, 0.8).groups()) == expected
    )
    assert [row[2] for row in expected] == [0, 1, 2, 3, 4, 4]


def test_deduplication_preserves_columns_with_edge_case_ids(spark):
    rows = [
        (None, "lost"),
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "A B"),
        (7, None),
        (8, None),
    ]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    deduplicated_df = JaccardJoin(docs).survivors()
    assert sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (-5, "a b"),
        (7, None),
        (8, None),
    ]
    assert_colliding_columns_preserved(deduplicated_df)


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    verify, pair_counts = JaccardJoin._verified, []

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    text = prose(1, 80)
    groups = JaccardJoin(
        documents(spark, [f"{text} own{n}" for n in range(3000)])
    ).groups()
    assert sorted_tuples(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) == 2999


@pytest.mark.parametrize(("n_docs", "tokens_per_shard"), [(720, 40), (90_000, 8192)])
def test_hot_token_does_not_cause_shard_skew(spark, n_docs, tokens_per_shard):
    docs = spark.range(n_docs, numPartitions=24).selectExpr(
        "id AS doc_id", "concat('own', id, IF(id % 3 = 0, ' common', '')) AS text"
    )
    token_batches = CorpusProfile(docs, 1, tokens_per_shard).parcels()
    shard_sizes_df = (
        token_batches.select("shard", explode("lengths").alias("n"))
        .groupBy("shard")
        .sum("n")
    )
    sizes = [size for _, size in shard_sizes_df.collect()]
    assert sum(sizes) == n_docs + n_docs // 3
    assert max(sizes) <= 2 * tokens_per_shard


def test_multi_stage_shuffle_returns_same_tokens_with_fewer_shuffle_rows(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    docs = session.range(3000, numPartitions=12).selectExpr(
        "id - 1000 AS doc_id",
        "concat('own', id, ' pair', id DIV 2, ' few', id % 499, ' all') text",
    )

    def run_shuffle(fan_out):
        profile = CorpusProfile(docs, 1, tokens_per_shard=200, fan_out=fan_out)
        # Treat only the word in every document as hot, so the rest are shuffled to their shards.
        profile.hot = profile.hot[:1]
        requested_df = profile.sets.select("doc_id", "size", lit(1).alias("min_shared"))
        shared_df = profile.shared_tokens(requested_df)
        rows, (n_requested, *batch_counts) = sorted(
            shared_df.collect()
        ), shuffle_row_counts(shared_df)
        assert n_requested == 3000
        return profile.districts, rows, batch_counts

    (direct_stages, direct_rows, direct_counts), (
        stages,
        staged_rows,
        staged_counts,
    ) = run_shuffle(100), run_shuffle(4)
    assert (direct_stages, stages) == ([1], [16, 4, 1])
    assert (
        staged_rows == direct_rows
        and [len(row.tokens) for row in direct_rows] == [3] * 3000
    )
    assert (len(direct_counts), len(staged_counts)) == (2, 6)
    assert max(staged_counts) <= 4 * 64 < max(direct_counts) / 10


def test_prefix_extends_until_next_token_is_too_frequent(spark):
    frequencies = ([5, 5, 5, 5, 5, 5], [5, 5, 5, 5, 900, 900], [2, 2, 2, 900])
    match_counts = (
        choose_match_count(lit(freqs), basic=lit(3), size=lit(100))
        for freqs in frequencies
    )
    assert spark.range(1).select(*match_counts).first() == (4, 2, 1)


def test_connected_components_span_edge_blocks(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = make_df(spark, "left long, right long", zip(nodes, nodes[1:])).repartition(
        4
    )
    assert sorted_tuples(find_connected_components(edges, links_per_block=10)) == [
        (n, 0) for n in range(1, 60)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected, _ = brute_force(sample_texts, 4, 0.85)
    assert sorted_tuples(near_duplicate_groups(spark, sample_dir)) == [
        row[:3] for row in expected
    ]
