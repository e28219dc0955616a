"""Column expressions shared by the operators that run without Python workers."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    format_string,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_substr,
    sequence,
    size,
    transform,
    translate,
    when,
)

from monthwise.functions.binding import let

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate the text after its first ``n_words`` words, or return null if it has fewer."""
    # Possessive quantifiers keep regex stack usage constant regardless of the word count.
    return regexp_substr(
        text,
        format_string(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", n_words),
    )


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column],
    element_type: str = "long",
) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, over a numeric array.

    The stride doubles on each pass (Hillis-Steele). Appending to an accumulator would take
    quadratic time.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        max_power = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return let(values.cast(f"array<{element_type}>"), scan)
