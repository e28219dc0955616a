"""Group rare spelling variants under frequent words at edit distance one.

A single edit decrements at most one letter count and increments at most one, so the letter-count
vectors of matching words are within L1 distance two. Matches are found with two levels of k-d
trees. The vocabulary is partitioned into blocks of words with equal length and similar counts, and
a tree over the blocks' bounding boxes routes each word only to blocks that could contain a match.
Within each block, a second tree over the block's vectors finds the candidates.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    shiftleft,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)

from monthwise.llm.batches import slices_by_weight, run_start_mask
from monthwise.llm.expressions import ascii_lower
from monthwise.llm.kdtree import KdTree
from monthwise.llm.letters import LETTERS_AT_ONCE, Spellings, code_points
from monthwise.llm.tables import materialize

# Body of a regex character class matching ASCII letters and the upper part of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
WORDS_PER_BLOCK = 30_000


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Return the ``word_counts`` of all texts, with the form and root from ``group_variants``."""
    return group_variants(word_counts(docs, min_length, min_count), ratio)


def word_counts(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, letters: str = LETTERS
) -> DataFrame:
    """Return ``(word, n)`` for runs of ``letters`` in ``text`` that meet the length and count minimums.

    Only A to Z are lowercased. Every row's full text is counted, including duplicate rows and rows
    without an id. Null text has no words, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    words = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    raw_counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    counts = raw_counts.groupBy(ascii_lower("word").alias("word")).agg(
        F.sum("count").alias("n")
    )
    return counts.filter(col("n") >= min_count)


def group_variants(
    counts: DataFrame, ratio: int = 5, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for distinct words with positive counts ``n``.

    ``n_near`` counts a word's neighbours from ``find_one_edit_pairs``. The most frequent neighbour,
    with ties broken by code point order, is its ``form`` if it is at least ``ratio`` times as
    frequent as the word; otherwise ``form`` and ``form_n`` are null. Following ``form`` links
    transitively gives the ``root``. Empty input returns no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    counts = materialize(counts.select("word", col("n").cast("long")))
    pairs = find_one_edit_pairs(counts, words_per_block)
    directed_edges = (
        struct(
            col(src).alias("word"),
            col(dst).alias("near"),
            (-col(dst_count)).alias("rank"),
        )
        for src, dst, dst_count in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    neighbours = (
        pairs.select(inline(array(*directed_edges)))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(struct("rank", "near")).alias("best"))
    )
    is_variant = -col("best.rank") >= ratio * col("n")
    forms = counts.join(neighbours, "word", "left").select(
        "word",
        when(is_variant, col("best.near")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_variant, -col("best.rank")).alias("form_n"),
    )
    resolved = _with_roots(materialize(forms), ratio)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(
    counts: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair of ``(word, n)`` rows one edit apart.

    An edit inserts, deletes or substitutes a code point, so a word has at most 2 * length *
    alphabet size neighbours. Each task holds about ``words_per_block`` words, however many share a
    length or are anagrams, and streams the query words against them.
    """
    n_partitions = counts.count() // words_per_block + 1
    sort_columns = ("length", "signature", "word")
    keyed = counts.select(
        "word",
        "n",
        F.length("word").alias("length"),
        # The sorted-letter signature orders words by their count of each successive letter.
        array_join(array_sort(split("word", "")), "").alias("signature"),
    )
    block = shiftleft(spark_partition_id().cast("long"), 32) + col("length")
    partitioned = keyed.repartitionByRange(
        n_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    # Range bounds are sampled, so materialize to keep blocks stable across readers and retries.
    words = materialize(partitioned.withColumn("block", block))
    block_index = _BlockIndex(words)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_keys(batches, "length"):
            for rows, blocks in block_index.blocks_in_reach(batch["word"]):
                yield batch.drop_columns("block").take(rows).append_column(
                    "block", blocks
                )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = _rebatch_by_keys(batches, "block", "asks", "length")
        for _, block_batches in groupby(
            keyed_batches, lambda batch: batch["block"][0].as_py()
        ):
            yield from _search_block(block_batches, block_index.alphabet)

    queries = words.mapInArrow(route_queries, words.schema).withColumn(
        "asks", lit(True)
    )
    return (
        words.withColumn("asks", lit(False))
        .unionByName(queries)
        .repartition(2 * n_partitions, "block")
        .sortWithinPartitions("block", "asks", *sort_columns[:2])
        .drop("signature")
        .mapInArrow(search_blocks, "word string, n long, other string, other_n long")
    )


class _BlockIndex:
    """The alphabet and, per word length, a k-d tree of block bounding boxes (one box per task)."""

    def __init__(self, words: DataFrame) -> None:
        schema = "block long, length int, letters array<long>, lows array<int>, highs array<int>"
        boxes = (
            words.select("block", "word")
            .groupBy("block")
            .applyInArrow(_bounding_box, schema)
            .collect()
        )
        self.alphabet = np.array(
            sorted({code for box in boxes for code in box.letters}), np.uint32
        )
        self._trees = {}
        for length, group in groupby(
            sorted(boxes, key=lambda box: box.length), lambda b: b.length
        ):
            group = list(group)
            lows, highs = np.zeros((2, len(group), len(self.alphabet)), np.int32)
            for row, box in enumerate(group):
                axes = np.searchsorted(self.alphabet, box.letters)
                lows[row, axes], highs[row, axes] = box.lows, box.highs
            self._trees[length] = np.array([box.block for box in group]), KdTree(
                lows, highs
            )

    def blocks_in_reach(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices paired with blocks that may match after one substitution or deletion."""
        queries = Spellings(words, self.alphabet)
        for length in self._trees.keys() & {queries.length, queries.length - 1}:
            blocks, tree = self._trees[length]
            for vectors, boxes in tree.within(
                queries.vectors, 1, int(length == queries.length)
            ):
                for rows, match_indices in queries.with_vectors(vectors):
                    yield rows, blocks[boxes[match_indices]]


def _bounding_box(block: pa.Table) -> pa.Table:
    words = block["word"].combine_chunks()
    letters = np.unique(code_points(words))
    spellings = Spellings(words, letters)
    return pa.table(
        {
            "block": block["block"][:1],
            "length": pa.array([spellings.length], pa.int32()),
            "letters": [letters.astype(np.int64)],
            "lows": [spellings.vectors.min(axis=0).astype(np.int32)],
            "highs": [spellings.vectors.max(axis=0).astype(np.int32)],
        }
    )


def _rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has constant ``keys`` values and a bounded number of letters."""
    for input_batch in batches:
        for rows in slices_by_weight(input_batch["length"].to_numpy(), LETTERS_AT_ONCE):
            batch = input_batch[rows]
            run_starts = np.flatnonzero(
                run_start_mask(*(np.asarray(batch[key]) for key in keys))
            )
            yield from map(
                batch.slice, run_starts, np.diff(run_starts, append=len(batch))
            )


def _search_block(
    batches: Iterable[pa.RecordBatch], alphabet: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the one-edit pairs for a block. The block's own words must precede the query words."""
    buffered, block_words, index = [], None, None
    for batch in batches:
        if not batch["asks"][0].as_py():
            buffered.append(batch)
            continue
        if index is None:
            block_words = pa.concat_batches(buffered)
            index = Spellings(block_words["word"], alphabet)
        for query_rows, block_rows in index.near(Spellings(batch["word"], alphabet)):
            sides = (
                batch.select(["word", "n"]).take(query_rows),
                block_words.select(["word", "n"]).take(block_rows),
            )
            yield pa.record_batch(
                [*sides[0].columns, *sides[1].columns],
                ["word", "n", "other", "other_n"],
            )


def _with_roots(forms: DataFrame, ratio: int) -> DataFrame:
    """Add the ``root`` column, resolving the most frequent words first.

    An ancestor k levels above a word is at least ``ratio ** k`` times as frequent, so there are few
    levels and the upper ones are small. The join key is ``form``, which only a word's one-edit
    neighbours reference, so no root becomes a hot key however many words resolve to it.
    """
    variants = forms.filter(isnotnull("form"))
    min_count, max_count = variants.agg(F.min("n"), F.max("n")).first()

    def resolve_roots(count_threshold: int) -> DataFrame:
        level_variants = variants.filter(col("n") >= count_threshold)
        if count_threshold * ratio > (max_count or 0):
            return level_variants.withColumn("root", col("form"))
        parent_roots = resolve_roots(count_threshold * ratio).select(
            col("word").alias("form"), "root"
        )
        return level_variants.join(parent_roots, "form", "left").withColumn(
            "root", coalesce("root", "form")
        )

    roots = forms.filter(isnull("form")).withColumn("root", col("word"))
    return roots.unionByName(resolve_roots(min_count or 1))
