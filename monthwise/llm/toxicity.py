"""Toxicity scoring based on fuzzy lexicon matching and the context around each match.

Each distinct word is run through the lexicon automaton, which also matches misspellings. The
context window then scales each match's weight: down for an insult attributed to someone else, up
for one directed at the reader. A logistic model converts the sum and its density into a score.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from monthwise.llm.batches import (
    TextBuffer,
    WordSpans,
    byte_lookup_table,
    to_list_array,
    run_start_mask,
    text_slices,
)
from monthwise.llm.lexicon import STEM_WILDCARD, LexiconAutomaton
from monthwise.llm.logistic import sigmoid

# Common English insults, used as the lexicon of an untrained model.
SEED_TERMS = (
    "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scumbag stupid"
).split()
SEED_WEIGHT = 0.9
# Cue words for addressing the reader, reported speech, and the writer reporting their own speech.
SECOND_PERSON = (
    "you your yours yourself yourselves dich dein deine toi vous eres".split()
)
REPORTING_VERBS = (
    "said says wrote writes read reads called calls calling shouted yelled replied posted tweeted "
    "quote quoted quoting sagte schrieb nannte dijo escribió llamó écrit appelé"
).split()
FIRST_PERSON = "i we ich wir yo je".split()
# An article followed by one of these nouns marks the next word as mentioned rather than used.
ARTICLES = "the das der la el le".split()
MENTION_NOUNS = "word term slur insult wort begriff palabra término mot terme".split()
# Matches paired single quotes, which unlike apostrophes have no letter on their outer sides.
SINGLE_QUOTED_PATTERN = r"\B['‘](\b[^\n]*?)['’]\B"
# Flags detected in the context window. A match's *context* is a bitmask of these flags.
CONTEXT_FLAGS = ("quoted", "attributed", "directed")
N_CONTEXTS = 1 << len(CONTEXT_FLAGS)
FEATURES_SCHEMA = "score double, evidence double, n_matches long, n_words long, by_context array<double>"

LETTERS = byte_lookup_table(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))
)
# Symbols treated as letter substitutes when they appear between two letters.
OBFUSCATION_CHARS = byte_lookup_table(b"*@$!#")


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance. Longer terms tolerate more edits before matching other words."""
    return (
        0
        if term.endswith(STEM_WILDCARD) or len(term) < 5
        else 1 if len(term) < 9 else 2
    )


@dataclass(frozen=True)
class ContextWindow:
    """The window radius around a match, in ``words``, and the weight multiplier for each flag.

    Anyone can put quotation marks around an insult, so a large discount requires attribution.
    """

    words: int = 5
    quoted: float = 0.8
    attributed: float = 0.25
    directed: float = 1.5

    def evidence(self, by_context: np.ndarray) -> np.ndarray:
        """Scale and sum each row of ``by_context``, which holds a text's match weights per context."""
        flag_bits = np.arange(N_CONTEXTS)[:, None] >> np.arange(len(CONTEXT_FLAGS)) & 1
        multipliers = (
            np.array([getattr(self, flag) for flag in CONTEXT_FLAGS]) ** flag_bits
        )
        return (by_context * multipliers.prod(axis=1)).sum(axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """Term and misspelling weights, context multipliers, and logistic regression coefficients.

    ``innocent`` is an allowlist of words that are never treated as misspellings. All of these are
    learned by ``toxicity_training``.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    misspellings: Mapping[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 3.0)
    context: ContextWindow = ContextWindow()

    def automaton(self) -> LexiconAutomaton:
        """Build a new automaton for the model's terms."""
        return LexiconAutomaton({term: allowed_edits(term) for term in self.terms})

    def misspelled_weight(self, term: str) -> float:
        """Return the term's learned misspelling weight, defaulting to 80% of its own weight."""
        return self.misspellings.get(term, 0.8 * self.terms[term])


def toxicity_features(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the text's ``score``, ``evidence``, ``n_matches`` and ``n_words``.

    Its ``by_context`` field holds the unscaled match weights per context. The score is between 0
    and 1 and depends only on the text. Null texts and texts with no matches, regardless of length,
    get the same score as an empty text.
    """

    @arrow_udf(FEATURES_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        for texts in batches:
            parts = [
                _score_texts(texts[row_slice], model, automaton)
                for row_slice in text_slices(texts, 4 << 20)
            ]
            yield pa.concat_arrays(parts)

    return score_batches(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns.

    Rows are scored independently, so duplicates and null ids are kept. Empty input returns no rows.
    """
    return docs.filter(toxicity_features("text", model)["score"] < threshold)


def design_matrix(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log total evidence, and log evidence per 100 words."""
    density = 100 * evidence / (n_words + 50)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def extract_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase the texts, normalize quotation marks to ``"``, and return alphanumeric word spans."""
    double_quoted = pc.replace_substring_regex(
        pc.utf8_lower(texts), SINGLE_QUOTED_PATTERN, r'"\1"'
    )
    ascii_quoted = pc.replace_substring_regex(double_quoted, "[«»“”„]", '"')
    normalized = TextBuffer(
        pc.replace_substring_regex(ascii_quoted, r"[^\pL\pM\pN\x00-\x7f]", " ")
    )
    in_word = LETTERS.take(normalized.data)
    in_word[1:-1] |= (
        OBFUSCATION_CHARS.take(normalized.data[1:-1]) & in_word[:-2] & in_word[2:]
    )
    return WordSpans(normalized, in_word)


def _score_texts(
    texts: pa.Array, model: ToxicityModel, automaton: LexiconAutomaton
) -> pa.Array:
    words = extract_normalized_words(texts)
    codes, vocabulary = words.encoded()
    weights = np.zeros(len(vocabulary))
    for code, word in enumerate(vocabulary.to_pylist()):
        for term, edits in automaton.match(word).items():
            if not edits or word not in model.innocent:
                weight = model.misspelled_weight(term) if edits else model.terms[term]
                weights[code] = max(weights[code], weight)

    match_indices = np.flatnonzero((weights > 0)[codes])

    def is_one_of(cue_words: list[str]) -> np.ndarray:
        return pc.is_in(vocabulary, pa.array(cue_words)).to_numpy(zero_copy_only=False)[
            codes
        ]

    by_context = np.zeros((len(texts), N_CONTEXTS))
    contexts = _classify_contexts(words, match_indices, is_one_of, model.context)
    np.add.at(
        by_context,
        (words.owners[match_indices], contexts),
        weights[codes[match_indices]],
    )
    evidence = model.context.evidence(by_context)
    columns = {
        "score": sigmoid(
            (design_matrix(evidence, words.counts) * model.coefficients).sum(axis=1)
        ),
        "evidence": evidence,
        "n_matches": np.bincount(words.owners[match_indices], minlength=len(texts)),
        "n_words": words.counts,
        "by_context": to_list_array(
            np.full(len(texts), N_CONTEXTS), by_context.ravel()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _classify_contexts(
    words: WordSpans,
    match_indices: np.ndarray,
    is_one_of: Callable[[list[str]], np.ndarray],
    window: ContextWindow,
) -> np.ndarray:
    """Return the ``CONTEXT_FLAGS`` bitmask for each match.

    A match is attributed if it is a mention, is in a reply line, or follows a reporting verb that
    is not in the first person. For a quoted match, the verb may come just before or after the quote.
    """
    text_start, text_end = (
        words.firsts[words.owners[match_indices] + offset] for offset in (0, 1)
    )

    def follows(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & ~run_start_mask(words.owners)

    def any_between(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        bounds = np.clip([start, end], text_start, text_end)
        return np.less(*np.searchsorted(np.flatnonzero(mask), bounds))

    quote_starts, quote_ends, in_reply = _find_quote_spans(
        words.texts, words.starts[match_indices]
    )
    quoted = quote_starts < quote_ends
    span_start, span_end = np.searchsorted(words.starts, [quote_starts, quote_ends])
    is_reporting_verb = is_one_of(REPORTING_VERBS) & ~follows(is_one_of(FIRST_PERSON))
    attributed = (
        in_reply
        | follows(is_one_of(MENTION_NOUNS) & follows(is_one_of(ARTICLES)))[span_start]
        | any_between(is_reporting_verb, span_start - window.words, span_start)
        | quoted & any_between(is_reporting_verb, span_end, span_end + window.words)
    )
    has_second_person = any_between(
        is_one_of(SECOND_PERSON),
        match_indices - window.words,
        match_indices + window.words + 1,
    )
    directed = has_second_person & ~attributed
    return quoted + 2 * attributed + 4 * directed


def _find_quote_spans(
    texts: TextBuffer, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte position's enclosing quote offsets and whether its line starts with ``>``.

    If no quotes on the same line enclose a position, both offsets equal the position itself.
    """
    line_offsets = np.union1d(
        np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets
    )
    line = np.searchsorted(line_offsets, positions, "right")
    quote_offsets = np.append(np.flatnonzero(texts.data == ord('"')), len(texts.data))
    start_idx, next_idx, end_idx = np.searchsorted(
        quote_offsets, [line_offsets[line - 1], positions, line_offsets[line]]
    )
    is_quoted = ((next_idx - start_idx) % 2 == 1) & (end_idx > next_idx)
    quote_starts, quote_ends = np.where(
        is_quoted, [quote_offsets[next_idx - 1], quote_offsets[next_idx]], positions
    )
    return quote_starts, quote_ends, texts.data[line_offsets[line - 1]] == ord(">")
