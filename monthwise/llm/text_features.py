"""Document-level text quality features for any space-delimited language."""

import numpy as np
import pyarrow as pa

from monthwise.llm.batches import (
    TextBuffer,
    WordSpans,
    byte_lookup_table,
    combine_hashes,
    find_true_runs,
    run_start_mask,
    segment_sums,
)

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Each byte class is measured as a fraction of the total bytes in words.
BYTE_CLASSES = {
    "capital": CAPITALS,
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",;:",
    "shouting": b"!?",
    "symbol": b"#*$%&@^~=+_\\",
    "markup": b"|<>{}[]/",
}
FEATURES = (
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    "lone_sign_share",
    "capitalised_share",
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "lines_per_word",
    "brevity",
    "is_blank",
)
NON_ALPHANUMERIC = byte_lookup_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 25
PHRASE_WORDS = 3


def text_features(array: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, each in [0, 1]. Null texts are treated as empty.

    Values are square-root transformed because differences near zero are the most informative.
    """
    texts = TextBuffer(array)
    words = WordSpans(texts)
    lengths = words.ends - words.starts
    first_bytes = texts.data[words.starts]
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(segment_sums(lengths, words.counts), 1)
    line_starts, line_ends = find_true_runs(texts.data != ord("\n"), texts.offsets)
    n_lines = np.diff(np.searchsorted(line_starts, texts.offsets))

    def byte_share(byte_values: bytes) -> np.ndarray:
        positions = np.flatnonzero(byte_lookup_table(byte_values).take(texts.data))
        return np.diff(np.searchsorted(positions, texts.offsets)) / n_bytes

    def word_share(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.counts) / n_words

    word_repeats, top_word_repeats = _repeat_counts(words.hashes(), words.counts)
    phrase_repeats, _ = _repeat_counts(words.gram_hashes(PHRASE_WORDS), words.counts)
    line_repeats, _ = _repeat_counts(texts.hashes(line_starts, line_ends), n_lines)
    features = {
        **{
            f"{byte_class}_share": byte_share(byte_values)
            for byte_class, byte_values in BYTE_CLASSES.items()
        },
        "lone_sign_share": word_share((lengths == 1) & NON_ALPHANUMERIC[first_bytes]),
        "capitalised_share": word_share(byte_lookup_table(CAPITALS)[first_bytes]),
        "short_word_share": word_share(
            (lengths <= SHORT_WORD_BYTES) & ~NON_ALPHANUMERIC[first_bytes]
        ),
        "long_word_share": word_share(lengths >= LONG_WORD_BYTES),
        "top_word_share": top_word_repeats / n_words,
        "repeated_word_share": word_repeats / n_words,
        "repeated_phrase_share": phrase_repeats / n_words,
        "repeated_line_share": line_repeats / np.maximum(n_lines, 1),
        "lines_per_word": np.minimum(n_lines / n_words, 1),
        "brevity": 1 / n_words,
        "is_blank": words.counts == 0,
    }
    return np.sqrt(np.column_stack([features[name] for name in FEATURES]))


def _repeat_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-item repeat count, excluding first occurrences."""
    text_indices = np.repeat(np.arange(len(counts)), counts)
    keys = combine_hashes(hashes, text_indices)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    run_text_indices = text_indices[order[run_starts]]
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeats)
    return np.bincount(run_text_indices, repeats, len(counts)), max_repeats
