"""Detect and remove duplicate passages using a sparse suffix array.

Each window of ``min_words`` words selects its n-gram with the lowest hash: its minimiser, or seed.
Identical windows select the same seed, so only suffixes that start at a seed are kept, about one
in twenty. Spark sorts these suffixes. Comparing adjacent ones gives their longest common prefix,
and the matches are then extended to the left, one word at a time. Overlapping windows are merged
into passages of any length. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from monthwise.llm.batches import (
    TextBuffer,
    WordSpans,
    window_coverage_mask,
    to_list_array,
    find_true_runs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
    to_struct_array,
)
from monthwise.llm.tables import deduplicate_by_id, materialize
from monthwise.operators.skew import salted_join

# Windows that share a seed are tracked as a bitmask in one signed 64-bit integer.
MAX_WINDOWS = 63
SUFFIXES_PER_BATCH = 8192
# Key that identifies a suffix and its left context without carrying their text.
SUFFIX_KEY_COLUMNS = ["seed", "digest"]


@dataclass(frozen=True)
class _WindowConfig:
    """Dimensions of a window: ``words`` words long, with ``reach`` possible seed positions."""

    words: int

    @property
    def reach(self) -> int:
        return min(self.words - max(self.words // 5, 1) + 1, MAX_WINDOWS)

    @property
    def seed_words(self) -> int:
        return self.words - self.reach + 1


def remove_repeats(
    docs: DataFrame, min_words: int = 50, hot_seed_threshold: int = 500
) -> DataFrame:
    """Find each document's repeated passages and remove all but the first occurrence from ``text``.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur elsewhere,
    in any document. It is removed if one such occurrence is earlier, ordered by ``doc_id`` and then
    position. Words are runs of characters other than ASCII whitespace and are compared exactly. The
    result has ``n_words``, ``has_repeats``, ``repeated_words``, ``removed_words`` and ``passages``,
    the repeated word index ranges, end exclusive. Words are removed with their trailing whitespace.

    To limit skew, the suffixes of a seed with more than ``hot_seed_threshold`` occurrences are
    sorted and compared across many tasks instead of one. This does not affect the result.

    Null text stays null. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved
    by ``deduplicate_by_id``. Texts are never truncated, and empty input returns no rows. Other
    columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    config = _WindowConfig(min_words)
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    suffixes = _sparse_suffixes(
        docs, _shared_seeds(docs, config, hot_seed_threshold), config
    )
    occurrences = salted_join(
        suffixes.select(*SUFFIX_KEY_COLUMNS, "doc_id", "start"),
        _match_suffixes(suffixes, config),
        SUFFIX_KEY_COLUMNS,
        spread_by=["doc_id", "start"],
    )
    is_first = (col("doc_id") == col("first.doc_id")) & (
        col("start") == col("first.start")
    )
    removed = when(is_first, col("preceded")).otherwise(col("repeated"))
    doc_matches = occurrences.groupBy("doc_id").agg(
        collect_list(struct("start", "repeated", removed.alias("removed"))).alias(
            "marks"
        )
    )
    return docs.join(materialize(doc_matches), "doc_id", "left").mapInArrow(
        lambda batches: (_rewrite(batch, config) for batch in split_batches(batches)),
        "doc_id long, n_words long, has_repeats boolean, repeated_words long, removed_words long, "
        "passages array<struct<start: long, end: long>>, text string",
    )


def _shared_seeds(
    docs: DataFrame, config: _WindowConfig, hot_seed_threshold: int
) -> DataFrame:
    """Return each document's seeds that repeat in the corpus. A unique seed cannot match."""
    seeds = materialize(
        docs.mapInArrow(
            lambda batches: (
                _minimisers(batch, config) for batch in split_batches(batches)
            ),
            "doc_id long, seed long, start int, lead byte, windows byte",
        )
    )
    counts = seeds.groupBy("seed").count().filter(col("count") > 1)
    shared = materialize(
        counts.select("seed", (col("count") > hot_seed_threshold).alias("crowded"))
    )
    matched = salted_join(seeds, shared, ["seed"], spread_by=["doc_id", "start"])
    seed_struct = struct("seed", "start", "lead", "windows", "crowded")
    return materialize(
        matched.groupBy("doc_id").agg(collect_list(seed_struct).alias("seeds"))
    )


def _minimisers(batch: pa.RecordBatch, config: _WindowConfig) -> pa.RecordBatch:
    """Return one row per seed occurrence.

    ``windows`` counts the windows that select the seed, ``start`` is the word index of the first
    of them, and ``lead`` is the seed's offset within that window.
    """
    words = WordSpans(TextBuffer(batch["text"]))
    min_hashes = words.gram_hashes(config.seed_words)
    positions = np.arange(len(words), dtype=np.int32)
    width = 1
    while width < config.reach:
        step = min(width, config.reach - width)
        positions = np.where(
            min_hashes[step:] < min_hashes[:-step], positions[step:], positions[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width += step
    windows = np.flatnonzero(words.remaining() >= config.words)
    run_starts = np.flatnonzero(run_start_mask(positions[windows]))
    starts = windows[run_starts]
    doc_indices = words.owners[starts]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "seed": min_hashes[starts].view(np.int64),
            "start": (starts - words.firsts[doc_indices]).astype(np.int32),
            "lead": (positions[starts] - starts).astype(np.int8),
            "windows": np.diff(run_starts, append=len(windows)).astype(np.int8),
        }
    )


def _sparse_suffixes(
    docs: DataFrame, seeds: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Extract each seed's ``suffix`` and left context (``before``), bounded by its windows."""
    suffixes = docs.join(seeds, "doc_id").mapInArrow(
        lambda batches: (
            part
            for batch in split_batches(batches)
            for part in _extract_suffixes(batch, config)
        ),
        "doc_id long, start int, seed long, crowded boolean, before string, suffix string",
    )
    return materialize(suffixes.withColumn("digest", xxhash64("before", "suffix")))


def _extract_suffixes(
    batch: pa.RecordBatch, config: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    words = WordSpans(TextBuffer(batch["text"]))
    doc_indices, (seed, start, seed_offset, n_windows, is_hot) = _unnest(batch["seeds"])
    window_starts = words.firsts[doc_indices] + start

    # With one space after every word, suffixes that begin with the same words sort together.
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    normalized = np.full(offsets[-1], ord(" "), np.uint8)
    normalized[is_word_byte] = words.texts.data[words.in_word]
    data = normalized.tobytes()

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        spans = map(slice, offsets[starts].tolist(), offsets[ends].tolist())
        return pa.array([data[span] for span in spans], pa.binary()).view(pa.string())

    suffix_starts = window_starts + seed_offset
    suffix_ends = window_starts + n_windows + (config.words - 1)
    for batch_start in range(0, len(window_starts), SUFFIXES_PER_BATCH):
        rows = slice(batch_start, batch_start + SUFFIXES_PER_BATCH)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[rows]),
                "start": start[rows],
                "seed": seed[rows],
                "crowded": is_hot[rows],
                "before": slice_words(window_starts[rows], suffix_starts[rows]),
                "suffix": slice_words(suffix_starts[rows], suffix_ends[rows]),
            }
        )


def _match_suffixes(suffixes: DataFrame, config: _WindowConfig) -> DataFrame:
    """Return the ``first`` occurrence and two window bitmasks for each distinct matching suffix.

    ``repeated`` flags windows that occur more than once, and ``preceded`` flags those that occur
    before ``first``.
    """
    occurrence_aggs = [
        F.min(struct("doc_id", "start")).alias("first"),
        count("*").alias("n_places"),
    ]
    text_aggs = (any_value(name).alias(name) for name in ("before", "suffix"))
    distinct = suffixes.groupBy(*SUFFIX_KEY_COLUMNS, "crowded").agg(
        *occurrence_aggs, *text_aggs
    )
    by_seed = distinct.filter(~col("crowded")).repartition("seed")
    suffix_array = by_seed.sortWithinPartitions("seed", "suffix")
    matched = suffix_array.mapInArrow(
        lambda batches: (
            _extend_matches_left(batch, config) for batch in _rebatch_by_seed(batches)
        ),
        "seed long, digest long, first struct<doc_id: long, start: int>, repeated long, "
        "preceded long",
    )
    hot_seed_matches = _match_hot_seed_suffixes(distinct.filter("crowded"), config)
    return materialize(
        matched.unionByName(hot_seed_matches).filter(col("repeated") != 0)
    )


def _match_hot_seed_suffixes(
    distinct_suffixes: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Compute the ``_match_suffixes`` result for seeds that are too frequent for a single task.

    Suffixes are extended to the left before the sort instead of after it, giving one row per
    window. Identical windows then group by text alone, so the work can be partitioned by window.
    """
    words = col("words")
    tokenized = materialize(distinct_suffixes).select(
        *SUFFIX_KEY_COLUMNS,
        "first",
        "n_places",
        split(concat("before", "suffix"), " ").alias("words")
    )
    # The trailing space produces an extra empty element in the split.
    shifts = sequence(lit(0), size(words) - 1 - config.words)
    window = array_join(F.slice(words, col("shift") + 1, config.words), " ")
    exploded = tokenized.withColumn("shift", explode(shifts)).withColumn(
        "words", window
    )
    position = struct(
        "first.doc_id", (col("first.start") + col("shift")).alias("start")
    )
    window_stats = exploded.groupBy("words").agg(
        F.min(position).alias("oldest"), F.sum("n_places").alias("n")
    )
    matched = salted_join(
        exploded, window_stats.filter(col("n") > 1), ["words"], spread_by=["first"]
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("shift"))
    return matched.groupBy(*SUFFIX_KEY_COLUMNS, "first").agg(
        bit_or(bit).alias("repeated"),
        bit_or(when(col("oldest") < position, bit).otherwise(0)).alias("preceded"),
    )


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all suffixes of a seed are in the same batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        seeds = batch["seed"].to_numpy()
        split_index = int(np.searchsorted(seeds, seeds[-1]))
        if split_index:
            yield batch[:split_index]
        pending = [batch[split_index:]]
    yield from pending


def _common_prefix_lengths(words: WordSpans) -> np.ndarray:
    """Return the length in words of each text's longest common prefix with the previous text."""
    codes, _ = words.encoded()
    prefix_lengths = np.minimum(words.counts, np.append(0, words.counts[:-1]))
    positions = concat_ranges(words.firsts[:-1], prefix_lengths)
    rows = lengths_to_segment_ids(prefix_lengths)
    mismatches = np.flatnonzero(
        codes[positions] != codes[positions - words.counts[rows - 1]]
    )
    first_mismatch = mismatches[run_start_mask(rows[mismatches])]
    prefix_lengths[rows[first_mismatch]] = (
        positions[first_mismatch] - words.firsts[rows[first_mismatch]]
    )
    return prefix_lengths


def _extend_matches_left(
    batch: pa.RecordBatch, config: _WindowConfig
) -> pa.RecordBatch:
    """Compare adjacent sorted suffixes, sliding the window left one word at a time.

    A stable sort on each additional word of left context keeps identical windows adjacent, even
    if another suffix originally sorted between them.
    """
    left = WordSpans(TextBuffer(batch["before"]))
    right = WordSpans(TextBuffer(batch["suffix"]))
    left_codes, _ = left.encoded()
    prefix_lengths = _common_prefix_lengths(right)
    position_fields = [field.to_numpy() for field in batch["first"].flatten()]
    position_rank = np.argsort(np.lexsort(position_fields[::-1]))
    n_occurrences = batch["n_places"].to_numpy()
    repeated, preceded = np.zeros((2, len(batch)), np.int64)

    order = np.arange(len(batch))
    context_ids = np.cumsum(run_start_mask(batch["seed"].to_numpy()))
    for n_left in range(config.reach):
        n_right = config.words - n_left
        rows = order[right.counts[order] >= n_right]
        is_new_window = run_start_mask(
            context_ids[rows], np.cumsum(prefix_lengths < n_right)[rows]
        )
        run_starts = np.flatnonzero(is_new_window)
        window_ids = np.cumsum(is_new_window) - 1
        bit = 1 << (left.counts[rows] - n_left)
        repeated[rows] |= bit * (
            np.add.reduceat(n_occurrences[rows], run_starts)[window_ids] > 1
        )
        preceded[rows] |= bit * (
            np.minimum.reduceat(position_rank[rows], run_starts)[window_ids]
            < position_rank[rows]
        )

        order = order[left.counts[order] > n_left]
        keys = (
            context_ids[order] << 32 | left_codes[left.firsts[order + 1] - n_left - 1]
        )
        key_order = np.argsort(keys, kind="stable")
        order = order[key_order]
        context_ids[order] = np.cumsum(run_start_mask(keys[key_order]))
    passthrough_columns = {name: batch[name] for name in (*SUFFIX_KEY_COLUMNS, "first")}
    return pa.record_batch(
        {**passthrough_columns, "repeated": repeated, "preceded": preceded}
    )


def _rewrite(batch: pa.RecordBatch, config: _WindowConfig) -> pa.RecordBatch:
    texts = TextBuffer(batch["text"])
    words = WordSpans(texts)
    doc_indices, (start, repeated_bits, removed_bits) = _unnest(batch["marks"])
    window_starts = words.firsts[doc_indices] + start

    def to_word_mask(bitmasks: np.ndarray) -> np.ndarray:
        rows, bits = np.nonzero(bitmasks[:, None] >> np.arange(config.reach) & 1)
        return window_coverage_mask(
            window_starts[rows] + bits, config.words, len(words)
        )

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[selected_words], minlength=len(texts))

    repeated = to_word_mask(repeated_bits)
    removed = to_word_mask(removed_bits)
    starts, ends = find_true_runs(repeated, words.firsts)
    doc_starts = words.firsts[words.owners[starts]]
    removal_starts, removal_ends = find_true_runs(removed, words.firsts)
    next_word_start = np.append(words.starts, len(texts.data))[removal_ends]
    text_end = texts.offsets[words.owners[removal_starts] + 1]
    deduplicated = texts.without(
        words.starts[removal_starts], np.minimum(next_word_start, text_end)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "has_repeats": count_per_text(starts) > 0,
            "repeated_words": count_per_text(repeated),
            "removed_words": count_per_text(removed),
            "passages": to_list_array(
                count_per_text(starts),
                to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            ),
            "text": pc.if_else(batch["text"].is_valid(), deduplicated, None),
        }
    )


def _unnest(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    fields = column.flatten().flatten()
    return lengths_to_segment_ids(lengths), [
        field.to_numpy(zero_copy_only=False) for field in fields
    ]
