"""Token alignment between two tokenizers, for cross-tokenizer distillation.

Both encode the text with a leading space. Tokens that overlap, directly or transitively, form a
*group*: the smallest byte span that both cover with whole tokens. The two tokens that end a group
are a *link*, and the link count of two ids measures how well one corresponds to the other.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline

from monthwise.llm.batches import (
    SLICE_BYTES,
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
    to_string_array,
    to_struct_array,
    segment_sums,
)
from monthwise.llm.vocabulary import Vocabulary, word_starts

LINKS = "array<struct<a_id: int, b_id: int, times: int>>"
ALIGNED = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, "
    f"n_groups long, links {LINKS}"
)
# Approximate size limit of the tokenization cache, per task and tokenizer.
REMEMBERED_BYTES = 24 << 20


class AlignmentSummarizer(NamedTuple):
    """A function applied to each batch of ``ALIGNED`` rows, and its output schema."""

    of_batch: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


WHOLE_ROWS = AlignmentSummarizer(lambda batch: batch, ALIGNED)


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    summarizer: AlignmentSummarizer = WHOLE_ROWS,
) -> DataFrame:
    """Return both tokenizers' ids and each token's group for every ``(doc_id, text)`` row.

    ``a_groups`` and ``b_groups`` index the ``n_groups`` groups from 0. ``links`` lists the distinct
    id pairs that end a group, with their counts in ``times``. ``summarizer`` runs in the same task,
    so callers that only need statistics avoid the cost of transferring token lists.

    A text has no tokens if it is null or empty, or if it fails to round-trip through either
    tokenizer. Special token names are treated as plain text. Rows are aligned independently and
    without truncation, and null and duplicate ids are preserved. Other columns are ignored, and
    empty input returns no rows. Raises ``ValueError`` for a tokenizer without ``token_bytes``.
    """
    tokenizer_args = [
        (vocab, pa.array(vocab.token_bytes(), pa.binary()), vocab.adds_space)
        for vocab in (a, b)
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in split_batches(batches, SLICE_BYTES):
            tokenizers = tokenizers or [
                _FragmentTokenizer(*args) for args in tokenizer_args
            ]
            yield summarizer.of_batch(_align_batch(batch, *tokenizers))

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_partition, summarizer.schema
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Aggregate ``links`` across all rows into ``(a_id, b_id, n, is_best)`` counts per id pair.

    ``is_best`` marks the highest count for each ``b_id``, including ties. Linked tokens end on the
    same byte, so one is a suffix of the other. This bounds the result at about one row per byte of
    the two vocabularies, regardless of corpus size.
    """
    pairs = (
        aligned.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("times").alias("n"))
    )
    return pairs.withColumn(
        "is_best", col("n") == F.max("n").over(Window.partitionBy("b_id"))
    )


def link_support(links: Column | str, counts: DataFrame) -> Column:
    """Return a struct of each row's ``n_links``, best links (``n_best``) and link ``count_sum``.

    ``counts`` is the output of ``link_counts``, whose bounded size makes it safe to broadcast. It
    may come from another corpus: a missing pair has a count of 0 and is never best.
    """
    table = counts.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    # Append a sentinel that sorts after every key and represents all unknown pairs.
    broadcast_counts = counts.sparkSession.sparkContext.broadcast(
        (
            np.append(_pair_keys(table["a_id"], table["b_id"]), np.iinfo(np.int64).max),
            np.append(table["n"].to_numpy(), 0),
            np.append(table["is_best"].to_numpy(), False),
        )
    )

    @arrow_udf("n_links long, n_best long, count_sum long")
    def compute_support(link_lists: pa.Array) -> pa.Array:
        keys, pair_counts, is_best = broadcast_counts.value
        a_ids, b_ids, times = map(np.asarray, link_lists.flatten().flatten())
        lookup_keys = _pair_keys(a_ids, b_ids)
        indices = np.searchsorted(keys, lookup_keys)
        indices[keys[indices] != lookup_keys] = -1
        sizes = link_lists.value_lengths().fill_null(0).to_numpy()
        return to_struct_array(
            n_links=segment_sums(times, sizes),
            n_best=segment_sums(times * is_best[indices], sizes),
            count_sum=segment_sums(times * pair_counts[indices], sizes),
        )

    return compute_support(links)


def group_numbers(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's group, given the end offsets of two tokenizations of the same bytes.

    Every token points to the rightmost token it overlaps. Two tokens with the same end offset would
    form a cycle, so the one from ``a`` becomes the group's terminal. Pointer doubling then resolves
    every token to a terminal in logarithmically many steps, even for a single very long group.
    """
    n_a = len(a_ends)
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    is_terminal = b_ends[a_to_b] == a_ends
    successors = np.append(np.where(is_terminal, np.arange(n_a), n_a + a_to_b), b_to_a)
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    group_ids = lengths_to_offsets(is_terminal)[successors]
    return group_ids[:n_a], group_ids[n_a:]


class _Tokens(NamedTuple):
    """Per-fragment token ``counts`` and flattened token ``ids`` for a sequence of fragments."""

    counts: np.ndarray
    ids: np.ndarray

    def only(self, kept: np.ndarray) -> "_Tokens":
        """Return the same fragments, dropping the tokens of those outside the ``kept`` mask."""
        return _Tokens(self.counts * kept, self.ids[np.repeat(kept, self.counts)])


class _FragmentTokenizer:
    """A task-local caching tokenizer for fragments that start with a space."""

    def __init__(
        self, vocabulary: Vocabulary, token_bytes: pa.Array, adds_space: bool
    ) -> None:
        self._encode = vocabulary.encoder()
        self._adds_space = adds_space
        self._spellings = token_bytes
        self._sizes = pc.binary_length(token_bytes).to_numpy()
        self._known = self._look_up(pa.array([], pa.string()))

    def encode(self, fragments: pa.Array) -> tuple[_Tokens, np.ndarray]:
        """Return the fragments' tokens and whether each fragment round-trips to the same bytes."""
        positions = pc.index_in(self._known["fragment"], fragments)
        is_cache_miss = np.ones(len(fragments), bool)
        is_cache_miss[positions.drop_null().to_numpy()] = False
        new_entries = self._look_up(fragments.filter(is_cache_miss))
        order = np.argsort(
            np.append(positions.drop_null().to_numpy(), np.flatnonzero(is_cache_miss))
        )
        entries = pa.concat_batches(
            [self._known.filter(positions.is_valid()), new_entries]
        ).take(order)
        is_cache_full = self._known.nbytes > REMEMBERED_BYTES
        self._known = (
            entries if is_cache_full else pa.concat_batches([self._known, new_entries])
        )
        tokens = _Tokens(
            entries["ids"].value_lengths().to_numpy(),
            entries["ids"].flatten().to_numpy(),
        )
        return tokens, np.asarray(entries["is_faithful"])

    def ends(self, tokens: _Tokens) -> np.ndarray:
        """Return each token's end offset in the concatenated token bytes."""
        return np.cumsum(self._sizes[tokens.ids])

    def _look_up(self, fragments: pa.Array) -> pa.RecordBatch:
        inputs = (
            pc.utf8_slice_codeunits(fragments, 1) if self._adds_space else fragments
        )
        counts, ids = self._encode(inputs)
        decoded = pc.binary_join(to_list_array(counts, self._spellings.take(ids)), b"")
        is_lossless = pc.equal(decoded, fragments.cast(pa.binary()))
        id_lists = to_list_array(counts, ids.astype(np.int32))
        return pa.record_batch(
            {"fragment": fragments, "ids": id_lists, "is_faithful": is_lossless}
        )


def _align_batch(
    batch: pa.RecordBatch, a: _FragmentTokenizer, b: _FragmentTokenizer
) -> pa.RecordBatch:
    """Align a batch. Groups never span fragments, so each distinct fragment is aligned once."""
    fragments, codes, n_fragments = _split_fragments(batch["text"])
    (a_tokens, a_lossless), (b_tokens, b_lossless) = a.encode(fragments), b.encode(
        fragments
    )
    is_lossless = a_lossless & b_lossless
    a_tokens = a_tokens.only(is_lossless)
    b_tokens = b_tokens.only(is_lossless)
    is_text_lossless = segment_sums(~is_lossless[codes], n_fragments) == 0
    codes, n_fragments = (
        codes[np.repeat(is_text_lossless, n_fragments)],
        n_fragments * is_text_lossless,
    )

    a_groups, b_groups = group_numbers(a.ends(a_tokens), b.ends(b_tokens))
    a_ends_group, b_ends_group = (
        np.roll(run_start_mask(groups), -1) for groups in (a_groups, b_groups)
    )
    n_groups = segment_sums(a_ends_group, a_tokens.counts)
    first_group = lengths_to_offsets(n_groups)[codes]
    group_offsets = lengths_to_offsets(n_groups[codes])
    text_group_offsets = group_offsets[lengths_to_offsets(n_fragments)]
    shifts = (
        group_offsets[:-1]
        - np.repeat(text_group_offsets[:-1], n_fragments)
        - first_group
    ).astype(np.int32)

    def gather_by_text(
        tokens: _Tokens, groups: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        counts = tokens.counts[codes]
        indices = concat_ranges(lengths_to_offsets(tokens.counts)[codes], counts)
        sizes = segment_sums(counts, n_fragments)
        group_ids = groups.astype(np.int32)[indices] + np.repeat(shifts, counts)
        return to_list_array(sizes, tokens.ids[indices]), to_list_array(
            sizes, group_ids
        )

    a_ids, a_group_lists = gather_by_text(a_tokens, a_groups)
    b_ids, b_group_lists = gather_by_text(b_tokens, b_groups)
    pairs, group_to_pair = np.unique(
        _pair_keys(a_tokens.ids[a_ends_group], b_tokens.ids[b_ends_group]),
        return_inverse=True,
    )
    pair_indices = group_to_pair[concat_ranges(first_group, n_groups[codes])]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_groups": a_group_lists,
            "b_groups": b_group_lists,
            "n_groups": np.diff(text_group_offsets),
            "links": _count_pairs_per_text(
                pairs, pair_indices, np.diff(text_group_offsets)
            ),
        }
    )


def _split_fragments(array: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, their dictionary codes in text order, and the count per text.

    Each non-empty text is prefixed with a space and split before each single space starting a word.
    """
    array = array.cast(pa.string())
    prefixed = pc.binary_join_element_wise("", array, " ")
    texts = TextBuffer(pc.if_else(pc.equal(array, ""), array, prefixed))
    starts = word_starts(texts)
    is_single_space = (texts.data[starts] == ord(" ")) & (
        texts.data[starts - 1] != ord(" ")
    )
    boundaries = texts.cut_at(starts[is_single_space])
    encoded = to_string_array(texts.data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(boundaries, texts.offsets)),
    )


def _pair_keys(
    a_ids: np.ndarray | pa.Array, b_ids: np.ndarray | pa.Array
) -> np.ndarray:
    return np.asarray(a_ids).astype(np.int64) << 32 | np.asarray(b_ids)


def _count_pairs_per_text(
    pairs: np.ndarray, pair_indices: np.ndarray, links_per_text: np.ndarray
) -> pa.Array:
    """Count occurrences of each pair per text, given each link's index into ``pairs`` in text order."""
    keys = np.sort(lengths_to_segment_ids(links_per_text) << 32 | pair_indices)
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_pairs = pairs[keys[run_starts] & 0xFFFFFFFF]
    links = to_struct_array(
        a_id=(distinct_pairs >> 32).astype(np.int32),
        b_id=(distinct_pairs & 0xFFFFFFFF).astype(np.int32),
        times=np.diff(run_starts, append=len(keys)).astype(np.int32),
    )
    return to_list_array(
        np.bincount(keys[run_starts] >> 32, minlength=len(links_per_text)), links
    )
