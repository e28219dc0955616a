"""Language-agnostic training of a toxicity lexicon from document-level labels."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    when,
)

from monthwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from monthwise.llm.lexicon import STEM_WILDCARD, LexiconAutomaton
from monthwise.llm.logistic import fit_logistic
from monthwise.llm.tables import labelled_sample, materialize
from monthwise.llm.toxicity import (
    CONTEXT_FLAGS,
    N_CONTEXTS,
    ContextWindow,
    ToxicityModel,
    design_matrix,
    extract_normalized_words,
    toxicity_features,
)

BATCH_BYTES = 4 << 20
STEM_LENGTHS = range(4, 9)
MIN_WORDS_PER_STEM = 4
# Minimum ratio of a candidate's toxic-to-clean odds to the baseline odds across all words.
MIN_ODDS_RATIO = 6
# Minimum likelihood ratio of a candidate's counts under its own toxic rate versus the base rate.
MIN_LIKELIHOOD_RATIO = 1000
# Pseudocount of clean documents added to every term, which favors terms with high support.
EVIDENCE_SMOOTHING = 2
EM_STEPS = 60
MIN_WEIGHT = 0.1
# Prior strength of the default misspelling weight, measured in documents.
MISSPELLING_PRIOR = 3
# Standard deviation of the prior on each log context multiplier, centered on its initial value.
CONTEXT_SPREAD = 0.5
CONTEXT_SWEEPS = 8
CONTEXT_STEPS = (1, 0.5, 0.8, 1.25, 2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Extend ``initial_model`` by training on at most ``max_examples`` ``(doc_id, toxic)`` labels.

    Words and stems significantly associated with toxic documents become candidates, and those that
    explain documents no stronger term explains are kept. Fuzzy matches found mostly in clean
    documents are allowlisted. Context multipliers are fitted last; a multiplier is unchanged if its
    flag never occurs in the examples. Returns ``initial_model`` unless both classes are present.
    """
    examples = labelled_sample(docs, labels, "toxic", max_examples)
    partial_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return initial_model

    candidates = _candidate_terms(counts, toxic_total / (toxic_total + clean_total))
    model = replace(
        initial_model,
        terms={**initial_model.terms, **_fit_noisy_or(examples, candidates)},
    )
    model = _fit_term_weights(counts, model, initial_model)
    scored_df = examples.select(
        "doc_id", "label", toxicity_features("text", model).alias("found")
    )
    scored_table = (
        scored_df.select("doc_id", "label", "found.*").toArrow().sort_by("doc_id")
    )
    return _fit_scores(scored_table, model)


def _fit_scores(scored_table: pa.Table, initial_model: ToxicityModel) -> ToxicityModel:
    """Minimize logistic loss by coordinate descent over the coefficients and context multipliers."""
    by_context = (
        scored_table["by_context"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_CONTEXTS)
    )
    labels = scored_table["label"].to_numpy()
    n_words = scored_table["n_words"].to_numpy()

    def build_features(context: ContextWindow) -> np.ndarray:
        return design_matrix(context.evidence(by_context), n_words)

    def fit_coefficients(context: ContextWindow) -> np.ndarray:
        return fit_logistic(
            build_features(context), labels, np.array(initial_model.coefficients), 0.5
        )

    def tune_multiplier(
        context: ContextWindow, flag: str, coefficients: np.ndarray
    ) -> ContextWindow:
        def loss(candidate: ContextWindow) -> float:
            logits = build_features(candidate) @ coefficients
            log_ratio = math.log(
                getattr(candidate, flag) / getattr(initial_model.context, flag)
            )
            log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
            return log_loss + (log_ratio / CONTEXT_SPREAD) ** 2 / 2

        multiplier = getattr(context, flag)
        candidates = (
            replace(context, **{flag: multiplier * step}) for step in CONTEXT_STEPS
        )
        return min(candidates, key=loss) if multiplier else context

    context, coefficients = initial_model.context, fit_coefficients(
        initial_model.context
    )
    for _ in range(CONTEXT_SWEEPS):
        previous_context = context
        for flag in CONTEXT_FLAGS:
            context = tune_multiplier(context, flag, coefficients)
        if context == previous_context:
            break
        coefficients = fit_coefficients(context)
    return replace(
        initial_model, context=context, coefficients=tuple(coefficients.tolist())
    )


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | codes)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies per batch."""
    for batch in split_batches(batches, BATCH_BYTES):
        words = extract_normalized_words(batch["text"])
        codes, vocabulary = words.encoded()
        doc_indices, codes = _distinct_pairs(words.owners, codes)
        is_toxic = batch["label"].to_numpy()[doc_indices] == 1
        toxic, clean = (
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"word": vocabulary, "toxic": toxic, "clean": clean})


def _candidate_terms(counts: DataFrame, base_rate: float) -> list[str]:
    toxic, clean = col("toxic"), col("clean")
    prefixes = (
        when(
            F.length("word") > length,
            concat(left("word", lit(length)), lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    stems = (
        counts.select(explode(array(*prefixes)).alias("word"), toxic, clean)
        .dropna()
        .groupBy("word")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            count_if(toxic > 0).alias("n"),
        )
        .filter(col("n") >= MIN_WORDS_PER_STEM)
        .drop("n")
    )
    high_odds_df = counts.unionByName(stems).filter(
        (toxic > 1) & (toxic * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * clean)
    )

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_rate)
        ).otherwise(0)

    log_ratio = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        clean, 1 - base_rate
    )
    significant_df = high_odds_df.filter(log_ratio >= math.log(MIN_LIKELIHOOD_RATIO))
    return sorted(row.word for row in significant_df.select("word").collect())


def _fit_noisy_or(examples: DataFrame, candidates: Sequence[str]) -> dict[str, float]:
    """Fit a noisy-OR model where each term has an independent probability of making a document toxic.

    Words that merely co-occur with real insults are explained away, so their weights decay.
    """
    doc_terms_df = examples.mapInArrow(
        lambda batches: _terms_present(batches, candidates),
        "doc_id long, label int, terms array<long>",
    )
    table = doc_terms_df.toArrow().sort_by("doc_id")
    term_lists = table["terms"].combine_chunks()
    term_ids = term_lists.flatten().to_numpy()
    doc_indices = lengths_to_segment_ids(term_lists.value_lengths().to_numpy())
    labels = table["label"].to_numpy()
    support = np.bincount(term_ids, minlength=len(candidates)) + EVIDENCE_SMOOTHING
    term_probs = np.bincount(term_ids, labels[doc_indices], len(candidates)) / support
    leak_prob = 0.01 * labels.mean()
    for _ in range(EM_STEPS):
        clean_probs = np.exp(
            np.bincount(doc_indices, np.log1p(-term_probs)[term_ids], len(labels))
        )
        posterior_scale = labels / (1 - (1 - leak_prob) * clean_probs)
        term_probs *= (
            np.bincount(term_ids, posterior_scale[doc_indices], len(candidates))
            / support
        )
    return {
        candidates[i]: float(term_probs[i])
        for i in np.flatnonzero(term_probs >= MIN_WEIGHT)
    }


def _terms_present(
    batches: Iterator[pa.RecordBatch], candidates: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    automaton = LexiconAutomaton(dict.fromkeys(candidates, 0))
    term_to_id = {term: term_id for term_id, term in enumerate(candidates)}
    for batch in split_batches(batches, BATCH_BYTES):
        words = extract_normalized_words(batch["text"])
        codes, vocabulary = words.encoded()
        matches = [automaton.match(word) for word in vocabulary.to_pylist()]
        n_terms = np.array([len(match) for match in matches], np.int64)
        term_ids = np.array(
            [term_to_id[term] for match in matches for term in match], np.int64
        )
        match_indices = np.flatnonzero(n_terms[codes])
        terms_per_match = n_terms[codes[match_indices]]
        matched_ids = term_ids[
            concat_ranges(
                lengths_to_offsets(n_terms)[codes[match_indices]], terms_per_match
            )
        ]
        doc_indices, term_ids = _distinct_pairs(
            np.repeat(words.owners[match_indices], terms_per_match), matched_ids
        )
        term_lists = to_list_array(
            np.bincount(doc_indices, minlength=len(batch)), term_ids
        )
        yield batch.select(["doc_id", "label"]).append_column("terms", term_lists)


def _fit_term_weights(
    counts: DataFrame, model: ToxicityModel, initial_model: ToxicityModel
) -> ToxicityModel:
    """Weight each term and its misspellings by the smoothed toxic rate of documents containing them."""

    def filter_matching_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            is_match = [
                bool(automaton.match(word)) for word in batch["word"].to_pylist()
            ]
            yield batch.filter(pa.array(is_match, pa.bool_()))

    matched_df = counts.mapInArrow(filter_matching_words, counts.schema)
    automaton = model.automaton()
    allowlist = set(initial_model.innocent)
    term_counts = defaultdict(lambda: np.zeros(2))
    for word, toxic, clean in matched_df.collect():
        for term, edits in automaton.match(word).items():
            if edits and clean > max(toxic, 1):
                allowlist.add(word)
            else:
                term_counts[term, edits > 0] += (toxic, toxic + clean)

    def estimate_toxic_rate(
        term: str, misspelled: bool, prior: float, prior_strength: int
    ) -> float:
        toxic, total = term_counts[term, misspelled]
        return float((toxic + prior_strength * prior) / (total + prior_strength))

    terms = {
        term: estimate_toxic_rate(
            term, False, initial_model.terms.get(term, 0), EVIDENCE_SMOOTHING
        )
        for term in model.terms
    }
    model = replace(model, terms=terms, innocent=frozenset(allowlist))
    misspellings = {
        term: estimate_toxic_rate(
            term, True, model.misspelled_weight(term), MISSPELLING_PRIOR
        )
        for term in terms
    }
    return replace(model, misspellings=misspellings)
