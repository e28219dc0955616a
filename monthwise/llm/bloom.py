"""Bloom filter anti-join by id for tables whose rows are too wide to shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from monthwise.llm.tables import materialize

# Maximum rows per broadcast. Each row holds only one or two numbers.
MAX_BROADCAST_ROWS = 2_000_000
# 16 filter bits per id give a false positive rate of about 1 in 200.
IDS_PER_WORD = 4
BITS_PER_ID = 6


class BloomFilter:
    """Blocked Bloom filter over a single id column, stored as up to ``max_words`` 64-bit words.

    Each word is one row and holds all bits of an id, so a lookup is one broadcast join probe.
    The false positive rate rises beyond ``IDS_PER_WORD`` ids per word, but there are never false
    negatives.
    """

    def __init__(self, ids: DataFrame, max_words: int = MAX_BROADCAST_ROWS) -> None:
        (id_col,) = ids.columns
        n_words = min(ids.count() // IDS_PER_WORD + 1, max_words)
        id_value = col(id_col).cast("long")
        word_index = pmod(xxhash64(id_value), lit(n_words))
        bit_hash = xxhash64(id_value, lit(1))
        bit_positions = (
            shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_ID)
        )
        mask = reduce(Column.bitwiseOR, map(_single_bit_mask, bit_positions))
        words_df = materialize(
            ids.groupBy(word_index.alias("_place")).agg(bit_or(mask).alias("_word"))
        )
        self._words = words_df = broadcast(words_df)
        self._passes = (words_df["_place"] == word_index) & (
            words_df["_word"].bitwiseAND(mask) == mask
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose id may be in the set, including false positives."""
        return df.join(self._words, self._passes, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is definitely not in the set."""
        return df.join(self._words, self._passes, "left_anti")


def anti_join_ids(
    df: DataFrame, excluded_ids: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Anti-join ``df`` with ``excluded_ids``, a materialized table with one integer column.

    Small id sets are broadcast directly. For large sets, a Bloom filter is broadcast instead, and
    the rows it rules out are kept without a shuffle. False positives are identified from the id
    column alone, and a second Bloom filter keeps most other rows out of the shuffle that recovers
    them. The result is exact: ``max_broadcast_rows`` only affects how many rows are shuffled. Rows
    with a null id and duplicates of non-excluded ids are preserved.
    """
    (join_key,) = excluded_ids.columns
    if excluded_ids.count() <= max_broadcast_rows:
        return df.join(broadcast(excluded_ids), join_key, "left_anti")
    bloom_filter = BloomFilter(excluded_ids, max_broadcast_rows)
    candidates_df = bloom_filter.passed(df)
    false_positive_ids = materialize(
        candidates_df.select(join_key).join(excluded_ids, join_key, "left_anti")
    )
    recheck_df = BloomFilter(false_positive_ids, max_broadcast_rows).passed(
        candidates_df
    )
    return recheck_df.join(excluded_ids, join_key, "left_anti").unionByName(
        bloom_filter.refused(df)
    )


def _single_bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), number.cast("int"))
