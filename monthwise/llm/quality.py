"""Quality filtering with heuristic rules and a conditional random field (CRF) for boilerplate.

Text is split on line feeds, and lines without words are ignored. Words are delimited by ASCII
whitespace. Lines and words are compared by 64-bit hash within each document.
"""

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    col,
    get,
    lit,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from monthwise.functions.binding import with_pushdown_barrier
from monthwise.llm.batches import (
    TextBuffer,
    WordSpans,
    byte_lookup_table,
    combine_hashes,
    window_coverage_mask,
    to_list_array,
    find_true_runs,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
    to_string_array,
    to_struct_array,
    text_slices,
)
from monthwise.llm.crf import LineChain
from monthwise.llm.tables import labelled_sample

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Phrases common in legal notices and website boilerplate.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|licen[sc]ed? under|under the .{0,40}licen[sc]e"
    r"|cookies|privacy policy|terms of (use|service)|javascript|lorem ipsum|log in|subscribe"
)
# Prior weight of each line feature. Positive weights favor content over boilerplate.
PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log_words": 0.6,
    "ends_sentence": 1.0,
    "symbol_share": -8.0,
    "shouting_share": -6.0,
    "capital_share": -2.5,
    "digit_share": -3.0,
    "lone_sign_share": -6.0,
    "repeat_share": -2.5,
    "is_duplicate": -2.0,
    "is_short_notice": -6.0,
}
PRIOR_MODEL = LineChain(tuple(PRIOR_WEIGHTS.values()))
RUNS_PER_SEQUENCE = 4
# Navigation menu entries and typical notices used to generate synthetic boilerplate.
MENU_ENTRIES = (
    "Home, News, About us, Products, Services, Blog, Help, Search, Contact, Sign in, Sitemap, "
    "Archive, Share, Print, Next page, Back to top"
).split(", ")
MENU_SEPARATORS = (" | ", " > ", " / ", " - ", " ")
NOTICE_LINES = (
    "Copyright 2019 Example Press. All rights reserved.",
    "This site uses cookies so that we can offer you the best service that is possible.",
    "By going on you agree to our terms of use and to our privacy policy.",
    "The text is available under the terms of an open licence.",
    "Please enable JavaScript.",
    "Subscribe to our newsletter",
)

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
EMPHASIS_MARKS = byte_lookup_table(b"!?")
CAPITALS = byte_lookup_table(bytes(range(ord("A"), ord("Z") + 1)))
DIGITS = byte_lookup_table(b"0123456789")
NON_ALPHANUMERIC = byte_lookup_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
SENTENCE_ENDS = byte_lookup_table(b".!?\"'")
UTF8_CONTINUATION_BYTES = byte_lookup_table(bytes(range(0x80, 0xC0)))
QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, n_lines long, "
    "boilerplate_lines array<long>"
)


class _Lines:
    """Per-line counts and ``features`` for a batch of documents."""

    def __init__(self, array: pa.Array) -> None:
        self.texts = texts = TextBuffer(array)
        words = WordSpans(texts)
        starts, ends = find_true_runs(texts.data != ord("\n"), texts.offsets)
        first_word, end_word = np.searchsorted(words.starts, [starts, ends])
        has_words = end_word > first_word
        self.starts = starts[has_words]
        self.ends = ends[has_words]
        first_word, end_word = first_word[has_words], end_word[has_words]
        self.owners = words.owners[first_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)
            return prefix_sums[end_word] - prefix_sums[first_word]

        lengths = words.ends - words.starts
        self.n_words = end_word - first_word
        self.word_chars = sum_per_line(lengths) - self._count(UTF8_CONTINUATION_BYTES)
        self.n_symbols = self._count(SYMBOLS)
        self.n_repeats = sum_per_line(_repeated_word_mask(words))
        self.is_duplicate = np.ones(len(self.starts), bool)
        line_keys = combine_hashes(texts.hashes(self.starts, self.ends), self.owners)
        self.is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

        n_chars = np.maximum(self.word_chars, 1)
        n_isolated_symbols = sum_per_line(
            (lengths == 1) & NON_ALPHANUMERIC[texts.data[words.starts]]
        )
        line_texts = to_string_array(
            texts.data, np.append(self.starts, len(texts.data))
        )
        is_notice = pc.match_substring_regex(line_texts, NOTICE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        features = {
            "constant": np.ones(len(self.starts)),
            "log_words": np.log(np.minimum(self.n_words, 100)),
            "ends_sentence": SENTENCE_ENDS[texts.data[words.ends[end_word - 1] - 1]],
            "symbol_share": self.n_symbols / n_chars,
            "shouting_share": self._count(EMPHASIS_MARKS) / n_chars,
            "capital_share": self._count(CAPITALS) / n_chars,
            "digit_share": self._count(DIGITS) / n_chars,
            "lone_sign_share": n_isolated_symbols / self.n_words,
            "repeat_share": self.n_repeats / self.n_words,
            "is_duplicate": self.is_duplicate,
            "is_short_notice": is_notice & (self.n_words <= 25),
        }
        self.features = np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def numbers(self) -> np.ndarray:
        """Return zero-based line numbers within each document, counting blank lines."""
        newlines = np.flatnonzero(self.texts.data == ord("\n"))
        doc_line_offsets = np.searchsorted(newlines, self.texts.offsets[self.owners])
        return np.searchsorted(newlines, self.starts) - doc_line_offsets

    def _count(self, lookup_table: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(lookup_table.take(self.texts.data))
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )


def _repeated_word_mask(words: WordSpans) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs at least twice in their document."""
    window_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    keys = combine_hashes(words.gram_hashes(REPEAT_WINDOW), words.owners)[window_starts]
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_unique = is_run_start & np.roll(is_run_start, -1)
    return window_coverage_mask(
        window_starts[order[~is_unique]], REPEAT_WINDOW, len(words)
    )


def fit_line_chain(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5_000, run_lines: int = 6
) -> LineChain:
    """Train the line CRF on ``(doc_id, quality)`` labels of at most ``max_examples`` documents.

    Up to ``run_lines`` consecutive lines are sampled from each document at a random offset. Lines
    from quality-0 documents are labelled boilerplate. Lines from quality-1 documents are labelled
    content, except for notices and duplicates. The runs are combined into pages with synthetic
    menus and notices, so the CRF also learns those patterns and the label transitions. Returns
    ``PRIOR_MODEL`` unless both classes are present.
    """

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _Lines(batch["text"])
            run_lengths = np.minimum(lines.counts, run_lines)
            run_offsets = batch["draw"].to_numpy() % (lines.counts - run_lengths + 1)
            rows = lines.features[
                concat_ranges(
                    lengths_to_offsets(lines.counts)[:-1] + run_offsets, run_lengths
                )
            ]
            run_features = to_list_array(run_lengths * rows.shape[1], rows.ravel())
            yield batch.select(["draw", "label"]).append_column("run", run_features)

    examples_df = labelled_sample(docs, labels, "quality", max_examples)
    hashed_df = examples_df.withColumn("draw", xxhash64("doc_id", lit("run")))
    runs_df = hashed_df.mapInArrow(
        sample_runs, "draw long, label int, run array<double>"
    )
    table = runs_df.filter(F.size("run") > 0).toArrow().sort_by("draw")
    if len(table["label"].unique()) < 2:
        return PRIOR_MODEL
    features = pc.list_flatten(table["run"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    n_lines = pc.list_value_length(table["run"]).to_numpy() // len(PRIOR_WEIGHTS)
    flag_indices = [
        [*PRIOR_WEIGHTS].index(name) for name in ("is_duplicate", "is_short_notice")
    ]
    is_content = np.repeat(table["label"].to_numpy(), n_lines) * ~features[
        :, flag_indices
    ].any(axis=1)
    return PRIOR_MODEL.fit(*_build_synthetic_pages(features, is_content, n_lines))


def _build_synthetic_pages(
    features: np.ndarray, labels: np.ndarray, n_lines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group runs into pages and insert one synthetic boilerplate line into each.

    Returns the line features, line labels and page lengths.
    """
    page_lengths = np.add.reduceat(n_lines, range(0, len(n_lines), RUNS_PER_SEQUENCE))
    rng = Random(0)

    def generate_boilerplate() -> str:
        menu = rng.choice(MENU_SEPARATORS).join(
            rng.sample(MENU_ENTRIES, rng.randint(2, 8))
        )
        return rng.choice([menu, menu, menu.upper(), rng.choice(NOTICE_LINES)])

    boilerplate_features = _Lines(
        pa.array([generate_boilerplate() for _ in page_lengths])
    ).features
    positions = lengths_to_offsets(page_lengths)[:-1] + [
        rng.randint(0, size) for size in page_lengths
    ]
    return (
        np.insert(features, positions, boilerplate_features, axis=0),
        np.insert(labels, positions, 0),
        page_lengths + 1,
    )


def assess_quality(
    text: Column | str, model: LineChain = PRIOR_MODEL, min_content_share: float = 0.5
) -> Column:
    """Return a struct of quality metrics, ``boilerplate_lines`` and a ``kept`` flag for each text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts duplicates of earlier lines, and ``n_repeat_words`` counts words in
    repeated trigrams. ``base_failed`` is true if there are fewer than 50 words or over half are
    repeated. Otherwise, the text is kept if at least ``min_content_share`` of its word characters
    are in lines that Viterbi decoding labels as content. Null text is treated as empty: all counts
    are zero and it is not kept.
    """

    def assess_batch(texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        is_content = model.decode(lines.features, lines.counts)
        n_words = lines.per_text(lines.n_words)
        word_chars = lines.per_text(lines.word_chars)
        n_repeats = lines.per_text(lines.n_repeats)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
            word_chars, 1
        )
        return to_struct_array(
            n_words=n_words,
            word_chars=word_chars,
            n_symbols=lines.per_text(lines.n_symbols),
            n_dup_lines=lines.per_text(lines.is_duplicate),
            n_repeat_words=n_repeats,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= min_content_share),
            content_share=content_share,
            n_lines=lines.counts,
            boilerplate_lines=to_list_array(
                lines.per_text(~is_content), lines.numbers()[~is_content]
            ),
        )

    @arrow_udf(QUALITY_RESULT_SCHEMA)
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [assess_batch(texts[rows]) for rows in text_slices(texts)]
        )

    return quality_udf(text)


def filter_and_strip_boilerplate(
    docs: DataFrame, model: LineChain = PRIOR_MODEL, min_content_share: float = 0.5
) -> DataFrame:
    """Drop rows that fail the quality filter and remove boilerplate lines from ``text``.

    All columns are preserved. Each row is evaluated independently on its full text, so rows are not
    deduplicated or dropped for null ids. Empty input produces empty output.
    """
    assessment = with_pushdown_barrier(assess_quality("text", model, min_content_share))
    filtered_df = docs.select(
        struct("*").alias("row"), assessment.alias("verdict")
    ).filter("verdict.kept")
    lines_df = filtered_df.withColumn("lines", split("row.text", "\n"))
    line_indices = sequence(lit(0).cast("long"), F.size("lines") - 1)
    content_indices = array_except(line_indices, "verdict.boilerplate_lines")
    content = array_join(
        transform(content_indices, lambda i: get("lines", i.cast("int"))), "\n"
    )
    return lines_df.select(col("row").withField("text", content).alias("row")).select(
        "row.*"
    )
