"""Check the lexicon automaton against edit distance and evaluate the model on held-out labels."""

import math
import random
import zlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from monthwise.llm.lexicon import LexiconAutomaton
from monthwise.llm.queries import is_held_out, toxicity_scores
from monthwise.llm.toxicity import (
    ToxicityModel,
    allowed_edits,
    drop_toxic,
    toxicity_features,
)
from monthwise.llm.toxicity_training import fit_toxicity
from tests.builders import make_df, sorted_tuples
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", max_size=7), max_size=20),
)
def test_automaton_matches_terms_within_max_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms | {"ab*": 0})
    for word in words:
        expected = {
            term: distance(word, term)
            for term in terms
            if distance(word, term) <= terms[term]
        }
        assert automaton.match(word) == expected | (
            {"ab*": 0} if word.startswith("ab") else {}
        )


def scores(spark, texts, model=ToxicityModel()):
    scored_df = documents(spark, texts).select(
        "doc_id", toxicity_features("text", model)["score"]
    )
    return [score for _, score in sorted_tuples(scored_df)]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    # Synthetic messages.
    abusive = [
        "You are an IDIOT!",
        "you stup1d m0ron",
        "you st*pid looser",
        'a 5" idiot, you are',
    ]
    harmless = [
        "The post said “you idiot” and was removed.",
        "> you idiot\nPlease do not write like that.",
        "The word moron was once a clinical term.",
        "Have a nice day.",
    ]
    actual = scores(spark, abusive + harmless)
    assert min(actual[:4]) >= 0.5 > max(actual[4:])


def test_flags_insults_without_valid_attribution(spark):
    # Synthetic messages.
    abusive = ["mark my words you idiot", '"you idiot"', "I said you idiot"]
    abusive += ["he said so and it's true that you're an idiot, isn't it"]
    harmless = [
        "The sign read 'you idiot'",
        "‘You are, if I may be quite frank, an idiot,’ she wrote.",
        'He shouted: "go away and do not ever come back here you moron"',
        'The term "imbecile" is dated, as you know.',
    ]
    actual = scores(spark, abusive + harmless)
    assert min(actual[:4]) >= 0.5 > max(actual[4:])


def reference_score(text, model):
    """Score a single line of whitespace-separated lowercase words and quotation marks."""
    words = []
    quote_positions = []
    evidence = 0
    context = model.context
    for token in text.split():
        (quote_positions if token == '"' else words).append(
            len(words) if token == '"' else token
        )

    def has_attribution(start, end):
        verb_positions = (
            i for i in range(max(start, 0), min(end, len(words))) if words[i] == "said"
        )
        return any(words[:i][-1:] != ["i"] for i in verb_positions)

    for i, word in enumerate(words):
        matches = [
            term for term in model.terms if distance(word, term) <= allowed_edits(term)
        ]
        spans = [
            (start, end)
            for start, end in zip(quote_positions[::2], quote_positions[1::2])
            if start <= i < end
        ]
        span_start = spans[0][0] if spans else i
        attributed = words[:span_start][-2:] == ["the", "word"] or has_attribution(
            span_start - 5, span_start
        )
        attributed |= any(has_attribution(end, end + 5) for _, end in spans)
        directed = not attributed and "you" in words[max(i - 5, 0) : i + 6]
        factor = context.quoted ** len(spans) * context.attributed**attributed
        weights = (
            model.terms[t] if t == word else model.misspelled_weight(t) for t in matches
        )
        evidence += max(weights, default=0) * factor * context.directed**directed
    features = (1, math.log1p(evidence), math.log1p(100 * evidence / (len(words) + 50)))
    return 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))


def test_toxicity_scores_match_reference(spark):
    # Synthetic texts that randomly combine insults and context cues.
    rng = random.Random(0)
    tokens = 'idiot idiott m0ron you said i the word " " a b c d e'.split()
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(500)]
    source = {
        "documents": documents(spark, texts),
        "labels": make_df(spark, LABELS_SCHEMA, []),
    }
    actual = [
        row.score for row in toxicity_scores(spark, source).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [reference_score(text, ToxicityModel()) for text in texts]
    )
    assert (
        toxicity_scores(spark, source | {"documents": documents(spark, [])}).collect()
        == []
    )


def test_scores_edge_case_texts_independently_of_adjacent_rows(spark):
    texts = [None, "", "\n", '"', prose(1, 100_000), "x" * 500_000, "a*", "idiot"]
    actual = scores(spark, texts)
    assert set(actual[:-1]) == {actual[0]} and 0 < actual[0] < 0.5
    assert scores(spark, ["idiot"]) == actual[-1:]
    assert scores(spark, [prose(1, 100_000) + " you idiot" * 10])[0] >= 0.5


def test_drop_toxic_preserves_duplicate_rows_and_all_columns(spark):
    rows = [(None, "fine"), (1, None), (1, None), (2, "you idiot")]
    docs = with_colliding_columns(make_df(spark, "doc_id long, text string", rows))
    filtered_df = drop_toxic(docs, ToxicityModel())
    assert sorted_tuples(filtered_df, "doc_id", "text") == rows[:3]
    assert_colliding_columns_preserved(filtered_df)


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    labels = make_df(
        spark, LABELS_SCHEMA, [(0, 0), (0, 0), (1, None), (None, 1), (9, 1)]
    )
    docs = documents(spark, ["fine", "idiot"])
    assert (
        fit_toxicity(docs, labels)
        == fit_toxicity(docs.limit(0), labels)
        == ToxicityModel()
    )


def test_learns_new_insult_without_flagging_similar_harmless_word(spark):
    texts = [
        f"{prose(n, 40)} {'grumbox grumbox' if n % 5 == 0 else 'grumbo'}"
        for n in range(300)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity(documents(spark, texts), labels)
    unseen_texts = [
        f"{prose(999, 40)} {word} {word}" for word in ("Grumbox", "grumb0x", "grumbo")
    ]
    assert [score >= 0.5 for score in scores(spark, unseen_texts, model)] == [
        True,
        True,
        False,
    ]


# Synthetic suffixes that the default context weights rank in the wrong order.
@pytest.mark.parametrize(
    ("harmless", "abusive"),
    [("he said idiot " * 5, "idiot"), ('"idiot"', "he said idiot")],
)
def test_learns_context_weights_from_labels(spark, harmless, abusive):
    suffixes = [""] * 18 + [harmless, abusive]
    texts = [f"he said {prose(n, 30)} {suffixes[n % 20]}" for n in range(800)]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 20 == 19)) for n in range(800)])
    model = fit_toxicity(documents(spark, texts), labels)
    unseen_texts = [f"{prose(999, 30)} {suffix}" for suffix in (harmless, abusive)]
    default_scores = scores(spark, unseen_texts)
    fitted_scores = scores(spark, unseen_texts, model)
    assert (
        default_scores[0] > default_scores[1]
        and fitted_scores[0] < 0.5 <= fitted_scores[1]
    )
    assert model.context.directed == ToxicityModel().context.directed


def test_held_out_accuracy(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    predictions = (
        toxicity_scores(spark, large_sample_dir).join(labels, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in predictions.doc_id
    ]
    assert (predictions.predicted == (predictions.score >= 0.5)).all()
    held_out = predictions[predictions.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    modified_source = {
        "documents": docs.select("doc_id", "text"),
        "labels": labels.withColumn("toxic", flipped_label),
    }
    assert sorted_tuples(toxicity_scores(spark, modified_source)) == sorted_tuples(
        toxicity_scores(spark, sample_dir)
    )
