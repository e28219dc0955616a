"""Benchmark contamination detection using approximate string matching.

Matching is case-insensitive, and each run of non-alphanumeric characters is normalized to one
space. Benchmark items are split into equal passages, and a document is contaminated if any
substring is within a passage's maximum edit distance. Overlapping excerpts are also searched, to
catch quotations that start and end mid-passage. The search only scans the corpus, once per
benchmark block.

All non-blank items are searched. Short items, such as formulas, keep their punctuation and symbols.
An item of only a few characters will match most texts, so exclude any that do not indicate a leak.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from monthwise.llm.alignment import NO_CHARACTER, PatternIndex
from monthwise.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from monthwise.llm.tables import deduplicate_by_id, materialize

LEAKS_SCHEMA = (
    "doc_id long, item_id long, passage long, start long, end long, edits long"
)
SPACE = ord(" ")
# Higher code points are ideographs and private-use characters, which have no case.
NORMALIZATION_TABLE_SIZE = 0x20000
TEXTS_PER_BATCH = 4096
# Building the index takes about 60 bytes of task memory per character in a block.
BLOCK_CHARS = 4 << 20
# Short items are filtered using the largest of these q-gram sizes that fits.
SHORT_QGRAM_SIZES = (4, 2, 1)


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds for leak detection.

    Each item is split into as many equal passages of at least ``passage_chars`` characters as
    possible. A passage allows edits to ``error_rate`` of its characters, capped so that at least
    one q-gram of length ``q`` stays intact. Items shorter than ``short_chars`` without their
    symbols are matched with symbols preserved, using shorter q-grams.

    Excerpts are sliding windows of ``passage_chars``, taken every ``stride`` characters, with the
    same edit budget. The defaults therefore detect any exact quotation of 80 characters.
    """

    passage_chars: int = 80
    short_chars: int = 24
    error_rate: float = 0.1
    q: int = 8
    stride: int = 16

    def __post_init__(self) -> None:
        if self.stride < 1:
            raise ValueError("stride must be positive")
        if (
            not 1 <= self.q <= min(self.short_chars, self.passage_chars)
            or self.error_rate < 0
        ):
            raise ValueError(
                "q must fit the shortest passage, and error_rate must not be negative"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            (self.error_rate * lengths + 1e-9).astype(int), lengths // self.q - 1
        )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the match with the fewest ``edits`` for each document and passage found in it.

    ``start`` and ``end`` are code point offsets in the original text, end exclusive. If the full
    passage does not match, a matching excerpt whose midpoint lies in the passage is reported. The
    benchmark, ``(item_id, text)``, is broadcast in blocks of about ``block_chars`` characters.

    Null texts never match, duplicate items are dropped, and a null ``item_id`` is preserved. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated with ``deduplicate_by_id``.
    Texts are never truncated, ties resolve to the earliest match, and the result is empty if either
    input is empty. Other columns are ignored.
    """
    return _scan_for_leaks(deduplicate_by_id(docs_df), benchmark_df, rule, block_chars)


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and ``find_leaks`` rows."""
    docs_df = deduplicate_by_id(docs_df)
    leak = struct("item_id", "passage", "start", "end", "edits")
    grouped_leaks = _scan_for_leaks(docs_df, benchmark_df, rule, block_chars).groupBy(
        "doc_id"
    )
    doc_leaks_df = grouped_leaks.agg(sort_array(collect_list(leak)).alias("leaks"))
    report_df = docs_df.select("doc_id").join(doc_leaks_df, "doc_id", "left")
    return report_df.withColumn("leaks", coalesce("leaks", array())).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).alias("n_items"),
        "leaks",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the documents with no ``find_leaks`` matches, preserving all columns."""
    docs_df = deduplicate_by_id(docs_df)
    contaminated_ids = _scan_for_leaks(docs_df, benchmark_df, rule, block_chars).select(
        "doc_id"
    )
    packed_df = docs_df.select("doc_id", struct("*").alias("row"))
    return packed_df.join(contaminated_ids, "doc_id", "left_anti").select("row.*")


def _scan_for_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    items_df = benchmark_df.select(col("item_id").cast("long"), "text")
    items_df = materialize(items_df.dropna(subset="text").distinct())
    n_blocks = (items_df.agg(F.sum(length("text"))).first()[0] or 0) // block_chars + 1
    item_block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    norm_tables = _normalization_tables()

    def scan_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(item_block_id == block_id).toArrow()
        return materialize(
            texts_df.mapInArrow(
                lambda batches: _scan(batches, block_items, rule, *norm_tables),
                LEAKS_SCHEMA,
            )
        )

    return reduce(DataFrame.union, map(scan_block, range(n_blocks)))


def _normalization_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables that lowercase code points.

    The first maps all non-alphanumeric characters to a space; the second does so only for
    whitespace.
    """
    characters = [*map(chr, range(NORMALIZATION_TABLE_SIZE))]
    symbols_table = np.array(
        [SPACE if c.isspace() else ord(c.lower()[0]) for c in characters], "u4"
    )
    return (
        np.where([c.isalnum() for c in characters], symbols_table, SPACE),
        symbols_table,
    )


class _NormalizedTexts:
    """Normalized texts in one code point array, ``points``, with padding after each text."""

    def __init__(self, texts: pa.Array, norm_table: np.ndarray, padding: int) -> None:
        texts = texts.fill_null("")
        joined = (" " * padding).join([*texts.to_pylist(), ""])
        raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        code_points = norm_table.take(raw, mode="clip")
        np.copyto(code_points, raw, where=raw >= NORMALIZATION_TABLE_SIZE)
        self.raw_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + padding)

        is_non_space = code_points != SPACE
        self.kept = is_non_space | np.roll(is_non_space, 1)
        pad_positions = concat_ranges(
            self.raw_starts[1:] - padding, np.full(len(texts), padding)
        )
        code_points[pad_positions], self.kept[pad_positions] = NO_CHARACTER, True
        self.points = code_points[self.kept]


def _normalize_items(
    items: pa.Table, norm_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and trim the items, returning their concatenated code points and lengths."""
    code_points = _NormalizedTexts(items["text"].combine_chunks(), norm_table, 1).points
    ends = np.flatnonzero(code_points == NO_CHARACTER)
    starts = np.append(0, ends + 1)[:-1]
    lengths = ends - starts - (code_points[ends - 1] == SPACE)
    return code_points[concat_ranges(starts, lengths)], lengths


class _SearchIndex(NamedTuple):
    """An index of passages and excerpts, their source passage ids, and the normalization table."""

    index: PatternIndex
    names: pa.RecordBatch
    folding: np.ndarray


def _build_search_indexes(
    items: pa.Table, rule: MatchRule, alnum_table: np.ndarray, symbols_table: np.ndarray
) -> Iterator[_SearchIndex]:
    """Yield one index for long items and one per q-gram size for short items."""
    pending = _normalize_items(items, alnum_table)[1] < rule.short_chars
    if not pending.all():
        yield _build_search_index(items.filter(~pending), rule, alnum_table)
    lengths = _normalize_items(items, symbols_table)[1]
    for q in (min(q, rule.q) for q in SHORT_QGRAM_SIZES):
        selected = pending & (lengths >= q)
        pending = pending & (lengths < q)
        if selected.any():
            yield _build_search_index(
                items.filter(selected), replace(rule, q=q), symbols_table
            )


def _build_search_index(
    items: pa.Table, rule: MatchRule, norm_table: np.ndarray
) -> _SearchIndex:
    code_points, lengths = _normalize_items(items, norm_table)
    n_passages = np.maximum(lengths // rule.passage_chars, 1)
    item_idx = lengths_to_segment_ids(n_passages)
    passage_idx = concat_ranges(0, n_passages)
    passage_lengths = (lengths[item_idx] + passage_idx) // n_passages[item_idx]
    passage_starts = lengths_to_offsets(passage_lengths)[:-1]

    pattern_starts = np.append(passage_starts, _excerpt_starts(lengths, rule))
    pattern_lengths = np.append(
        passage_lengths,
        np.full(len(pattern_starts) - len(passage_idx), rule.passage_chars),
    )
    source_passage = (
        np.searchsorted(passage_starts, pattern_starts + pattern_lengths // 2, "right")
        - 1
    )
    metadata = {
        "item_id": items["item_id"].combine_chunks().take(item_idx[source_passage]),
        "passage": passage_idx[source_passage],
        "home": source_passage,
    }
    index = PatternIndex(
        code_points,
        pattern_lengths,
        rule.budgets(pattern_lengths),
        rule.q,
        pattern_starts,
    )
    return _SearchIndex(index, pa.record_batch(metadata), norm_table)


def _excerpt_starts(lengths: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Return excerpt offsets in the concatenated items. Each item's last excerpt is end-aligned."""
    last_start = np.maximum(lengths - rule.passage_chars, 0)
    n_excerpts = -(-last_start // rule.stride) + (last_start > 0)
    item_idx = lengths_to_segment_ids(n_excerpts)
    return lengths_to_offsets(lengths)[item_idx] + np.minimum(
        concat_ranges(0, n_excerpts) * rule.stride, last_start[item_idx]
    )


def _scan(
    batches: Iterator[pa.RecordBatch],
    items: pa.Table,
    rule: MatchRule,
    *norm_tables: np.ndarray
) -> Iterator[pa.RecordBatch]:
    search_indexes = list(_build_search_indexes(items, rule, *norm_tables))
    for batch in split_batches(batches):
        for offset in range(0, len(batch), TEXTS_PER_BATCH):
            for search_index in search_indexes:
                yield _best_matches(batch.slice(offset, TEXTS_PER_BATCH), *search_index)


def _best_matches(
    batch: pa.RecordBatch,
    index: PatternIndex,
    metadata: pa.RecordBatch,
    norm_table: np.ndarray,
) -> pa.RecordBatch:
    normalized = _NormalizedTexts(batch["text"], norm_table, index.reach)
    pattern, start, end, edits = index.search(normalized.points)
    raw_positions = np.flatnonzero(normalized.kept)
    # An alignment may extend into the padding at either end, so find its document by its midpoint.
    doc_idx = (
        np.searchsorted(
            normalized.raw_starts, raw_positions[(start + end) // 2], "right"
        )
        - 1
    )
    source_passage = metadata["home"].to_numpy()[pattern]
    order = np.lexsort(
        (start, edits, pattern != source_passage, source_passage, doc_idx)
    )
    best = order[run_start_mask(doc_idx[order], source_passage[order])]
    text_start = normalized.raw_starts[doc_idx[best]]
    next_text_start = normalized.raw_starts[doc_idx[best] + 1]
    raw_start = np.maximum(raw_positions[np.maximum(start[best], 0)], text_start)
    raw_end = np.minimum(
        raw_positions[end[best] - 1] + 1, next_text_start - index.reach
    )
    passages = metadata.take(pattern[best])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx[best]),
            "item_id": passages["item_id"],
            "passage": passages["passage"],
            "start": raw_start - text_start,
            "end": raw_end - text_start,
            "edits": edits[best],
        }
    )
