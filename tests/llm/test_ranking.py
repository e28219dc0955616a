"""Evaluate the ranker on held-out labels and pairs, and check its threshold against a full sort."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from monthwise.llm import quantiles
from monthwise.llm.logistic import sigmoid
from monthwise.llm.quantiles import exact_quantile
from monthwise.llm.queries import quality_scores
from monthwise.llm.ranking import (
    PRIOR_STRENGTH,
    Ranker,
    classify_quality,
    fit_ranker,
    keep_top_ranked,
    preference_pairs,
)
from monthwise.llm.tables import hashed_sample
from monthwise.llm.text_features import FEATURES, text_features
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    index_by_id,
    documents,
    prose,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
PAIRS_SCHEMA = "better long, worse long"


def test_text_features_match_hand_computed_values():
    ratios = (
        text_features(pa.array([None, "Go on | 42!\nGo on | 42!\nend", " \n"])) ** 2
    )
    assert {
        name: ratio for name, ratio in zip(FEATURES, ratios[1]) if ratio
    } == pytest.approx(
        {
            **dict.fromkeys(
                ["capital_share", "shouting_share", "markup_share"], 2 / 19
            ),
            "digit_share": 4 / 19,
            **dict.fromkeys(["lone_sign_share", "capitalised_share"], 2 / 9),
            "short_word_share": 7 / 9,
            **dict.fromkeys(["top_word_share", "brevity"], 1 / 9),
            "repeated_word_share": 4 / 9,
            "repeated_phrase_share": 2 / 9,
            **dict.fromkeys(["repeated_line_share", "lines_per_word"], 1 / 3),
        }
    )
    assert ratios[:, FEATURES.index("is_blank")].tolist() == [1, 0, 1]


def test_exact_quantile_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS", 8)
    rng = random.Random(0)
    values = sorted([*(rng.gauss(0, 1) ** 5 for _ in range(130)), *[0.25] * 70])
    df = make_df(spark, "x double", [(x,) for x in [*values, None, math.nan, math.inf]])
    for fraction in (0.005, 0.3, 0.6, 0.995):
        lower, upper = values[round(200 * fraction) - 1 :][:2]
        assert exact_quantile(df, "x", fraction) == (lower + upper) / 2
    assert [exact_quantile(df, "x", fraction) for fraction in (0, 1)] == [
        -math.inf,
        math.inf,
    ]
    assert exact_quantile(df.limit(0), "x", 0.5) is None


def test_hashed_sample_selects_lowest_hashes(spark):
    df = spark.range(20_000)
    expected_df = df.orderBy(xxhash64("id")).limit(50)
    assert sorted_tuples(hashed_sample(df, ["id"], 50)) == sorted_tuples(expected_df)


def test_preference_pairs_respect_grades_and_scale_linearly(spark):
    grades = {n: 0 if n < 5 else 1 + n % 2 for n in range(1000)}
    pairs = sorted_tuples(
        preference_pairs(make_df(spark, "doc_id long, grade int", grades.items()))
    )
    assert all(grades[better] > grades[worse] for better, worse in pairs)
    assert 1000 < len(pairs) <= 2008
    assert set(range(5)) <= {worse for _, worse in pairs}


def test_ranker_learns_new_ordering_from_noisy_preferences(spark):
    rng = random.Random(0)
    numeric_counts = [rng.randrange(60) for _ in range(300)]
    numeric_tokens = [str(1000 + n) for n in range(60)]
    texts = [
        " ".join([prose(n, 60), *numeric_tokens[:size]])
        for n, size in enumerate(numeric_counts)
    ]
    pairs = [
        sorted(rng.sample(range(200), 2), key=numeric_counts.__getitem__)
        for _ in range(800)
    ]
    noisy_pairs = [pair[::-1] if rng.random() < 0.1 else pair for pair in pairs]
    invalid_pairs = [(None, 1), (1, 999)]
    ranker = fit_ranker(
        documents(spark, texts),
        make_df(spark, PAIRS_SCHEMA, noisy_pairs + invalid_pairs),
    )

    features = text_features(pa.array(texts))
    weights = np.array(ranker.weights)
    diffs = np.array(
        [features[better] - features[worse] for better, worse in noisy_pairs]
    )
    gradient = (
        PRIOR_STRENGTH * (weights - Ranker().weights)
        - sigmoid(-diffs @ weights) @ diffs
    )
    assert np.abs(gradient).max() < 1e-6
    scores = features @ weights
    held_out_ids = range(200, 300)
    correct = [
        scores[a] > scores[b]
        for a in held_out_ids
        for b in held_out_ids
        if numeric_counts[a] < numeric_counts[b]
    ]
    assert np.mean(correct) > 0.9


def test_rejects_requested_fraction_without_splitting_ties(spark):
    docs = documents(spark, [f"{prose(0, 50)} {'#' * n}" for n in [*range(1, 9), 9, 9]])
    for fraction, n_kept in ((0.3, 7), (0.1, 10)):
        scored_df = classify_quality(
            docs, make_df(spark, LABELS_SCHEMA, []), reject_share=fraction
        )
        assert sorted_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
            (n,) for n in range(n_kept)
        ]
    top_ranked_df = keep_top_ranked(with_colliding_columns(docs), Ranker(), 0.7)
    assert sorted_tuples(top_ranked_df, "doc_id") == [(n,) for n in range(7)]
    assert_colliding_columns_preserved(top_ranked_df)


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents.
    low_quality = {n: prose(n, 80).replace(" ", "!! ").upper() for n in range(20, 30)}
    texts = {n: prose(n, 80) for n in range(20)} | low_quality
    rows = [*texts.items(), (0, texts[0]), (None, texts[0]), (30, None), (31, "")]
    rows += [(32, f"{prose(0, 80)} {low_quality[20] * 3000}")]
    labels = [(n, int(n not in low_quality)) for n in texts]
    labels += [(None, 0), (1, None), (2, 0), (3, 7), (99, 1)]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    actual = classify_quality(docs, make_df(spark, LABELS_SCHEMA, labels)).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if row.predicted} == {*range(20), None}
    assert scores[None] == scores[0] and scores[30] == scores[31]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_single_class_or_empty_labels_give_constant_predictions(
    spark, labels, predicted
):
    scored_df = classify_quality(
        documents(spark, ["one", "two"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert (
        sorted_tuples(scored_df, "score", "predicted") == [(predicted, predicted)] * 2
    )


def test_handles_empty_input(spark):
    source = {
        "documents": documents(spark, []),
        "labels": make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)]),
    }
    assert quality_scores(spark, source).collect() == []
    assert keep_top_ranked(source["documents"], Ranker(), 0.5).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, large_sample_dir):
    docs, labels = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = index_by_id(quality_scores(spark, large_sample_dir))
    assert len(scored) == docs.count()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    true_labels = dict(sorted_tuples(labels, "doc_id", "quality"))
    for label in (0, 1):
        class_rows = [
            scored[n]
            for n in true_labels
            if true_labels[n] == label and scored[n].held_out
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.97

    flipped_labels = [
        (n, label ^ scored[n].held_out) for n, label in true_labels.items()
    ]
    text_only_df = docs.select("doc_id", "text").repartition(3)
    source = {
        "documents": text_only_df,
        "labels": make_df(spark, LABELS_SCHEMA, flipped_labels),
    }
    assert index_by_id(quality_scores(spark, source)) == scored
