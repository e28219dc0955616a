"""Check quality metrics against a Python reference and the CRF against brute-force enumeration."""

import random
import re
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from monthwise.llm.crf import LineChain
from monthwise.llm.quality import (
    PRIOR_MODEL,
    fit_line_chain,
    filter_and_strip_boilerplate,
    assess_quality,
)
from monthwise.llm.queries import quality_report
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    index_by_id,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def path_score(model, features, labels):
    transitions = np.diff(labels)
    transition_cost = model.leave * np.sum(transitions < 0) + model.enter * np.sum(
        transitions > 0
    )
    return np.dot(labels, features @ model.weights) - transition_cost


def test_quality_metrics_match_reference(spark, sample_dir, sample_texts):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é😀",
        "<#>",
        "\x00",
        "\xa0",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        None,
        "",
        "\n\n",
        "w" * 2_000_000,
        "a b\n" * 100_000,
        *sample_texts.values(),
    ]
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    source = {
        "documents": with_colliding_columns(documents(spark, texts)),
        "labels": labels,
    }
    actual = index_by_id(quality_report(spark, source))
    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in actual.values())


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = LineChain(tuple(rng.normal(size=3)), *rng.normal(1, 2, 2))
    lengths = np.array([7, 0, 1, 5])
    features = rng.normal(size=(lengths.sum(), 3))
    best_paths = [
        max(
            product((0, 1), repeat=len(doc_features)),
            key=lambda path: path_score(model, doc_features, np.array(path)),
        )
        for doc_features in np.split(features, np.cumsum(lengths)[:-1])
    ]
    assert model.decode(features, lengths).tolist() == [
        label for path in best_paths for label in path
    ]


def test_fit_maximizes_log_posterior():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2))
    labels = rng.integers(0, 2, 60)

    def log_posterior(params):
        model = LineChain(tuple(params[:2]), *params[2:])
        total = -np.sum(params**2) / 2
        for doc_features, doc_labels in zip(
            np.split(features, 15), np.split(labels, 15)
        ):
            path_scores = [
                path_score(model, doc_features, np.array(path))
                for path in product((0, 1), repeat=4)
            ]
            total += path_score(model, doc_features, doc_labels) - np.logaddexp.reduce(
                path_scores
            )
        return total

    fitted = LineChain((0.0, 0.0), 0.0, 0.0).fit(features, labels, np.full(15, 4))
    optimum = np.array([*fitted.weights, fitted.leave, fitted.enter])
    assert all(
        log_posterior(optimum + 0.01 * step) < log_posterior(optimum)
        for step in [*np.eye(4), *-np.eye(4)]
    )


def test_strips_boilerplate_and_filters_by_boilerplate_ratio(spark):
    body = f"{prose(1, 40)}.\n\n{prose(2, 40)}."
    menu = " | ".join(prose(3, 200).split())
    page = f"HOME | NEWS | LOG IN\n{body}\nCopyright 2020, all rights reserved"
    rows = [
        (1, page),
        (1, page),
        (None, body),
        (2, f"{menu}\n{body}"),
        (3, None),
        (4, "Too short."),
    ]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    assert sorted_tuples(filter_and_strip_boilerplate(docs), "doc_id", "text") == [
        (None, body),
        (1, body),
        (1, body),
    ]
    assert_colliding_columns_preserved(filter_and_strip_boilerplate(docs))
    assert filter_and_strip_boilerplate(docs.limit(0)).collect() == []


def test_fit_returns_prior_model_when_a_class_is_missing(spark):
    labels = make_df(spark, "doc_id long, quality int", [(0, 1), (1, 0), (2, None)])
    docs = documents(spark, ["Good.", None, "x"])
    assert (
        fit_line_chain(docs, labels)
        == fit_line_chain(docs.limit(0), labels)
        == PRIOR_MODEL
    )


def test_held_out_accuracy(spark, large_sample_dir):
    docs, labels = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_line_chain(docs, labels.where("doc_id % 2 = 0"))
    held_out_df = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assessed_df = held_out_df.select(
        "quality", assess_quality("text", model).alias("verdict")
    )
    predictions = (
        assessed_df.select("quality", "verdict.*").toPandas().query("not base_failed")
    )
    assert predictions.kept[predictions.quality == 1].mean() >= 0.98
    assert predictions.kept[predictions.quality == 0].mean() <= 0.02


def test_fitted_crf_detects_boilerplate_in_unseen_pages(spark, large_sample_dir):
    docs, labels = (
        spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_line_chain(docs, labels.where("doc_id % 2 = 0"))
    high_quality_df = docs.join(
        labels.where("doc_id % 2 = 1 AND quality = 1"), "doc_id"
    ).orderBy("doc_id")
    # Synthetic boilerplate that does not overlap with the training augmentation examples.
    menus = [
        "Start | Sport | Wetter | Impressum",
        "SHOP > SHOES > SALE",
        "Forum Gallery Downloads",
    ]
    footer = "© 2031 Some Publisher, licensed under CC BY 4.0."
    pages = [
        [menus[doc_id % 3], *row.text.split("\n"), footer]
        for doc_id, row in enumerate(high_quality_df.collect())
    ]
    boilerplate_col = assess_quality("text", model)["boilerplate_lines"].alias("lines")
    actual = index_by_id(
        documents(spark, map("\n".join, pages)).select("doc_id", boilerplate_col)
    )

    flags_by_category = {"menu": [], "notice": [], "duplicate": [], "prose": []}
    for doc_id, lines in enumerate(pages):
        for i, line in ((i, line) for i, line in enumerate(lines) if line.strip()):
            categories = {
                "menu": i == 0,
                "notice": re.search("(?i)licen[sc]e|rights reserved", line)
                and len(line) < 80,
                "duplicate": line in lines[:i],
                "prose": True,
            }
            flags_by_category[next(filter(categories.get, categories))].append(
                i in actual[doc_id].lines
            )
    flag_rates = {
        category: np.mean(flags) for category, flags in flags_by_category.items()
    }
    assert flag_rates.pop("prose") <= 0.05
    assert min(flag_rates.values()) >= 0.9, flag_rates


def test_quality_report_handles_empty_input(spark):
    labels = make_df(spark, "doc_id long, quality int", [(0, 1), (1, 0)])
    assert quality_report(
        spark, {"documents": documents(spark, []), "labels": labels}
    ).isEmpty()
