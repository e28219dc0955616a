"""Read CSV records from files of any size, including quoted fields that contain line breaks.

Spark's CSV reader either treats every newline as a record boundary or reads each file in a single
task. This module lets Spark split the files, reads them as lines, and tracks the quote state from
line to line. The first pass scans only multi-split files and computes each split's end state for
both possible start states (inside or outside quotes). Chaining these results gives the actual start
state of every split. The second pass then assembles lines into records within each partition. Only
fragments of records that cross a split or batch boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
)

from monthwise.errors import MalformedFileError
from monthwise.scratch import new_scratch_path, staged
from monthwise.session import clone_session

# Matches text in which every quoted field is closed. A quote opens a field only as its first
# character, so a stray quote, as in 5" disk, is treated as a literal.
_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
COMPLETE_RECORD_PATTERN = rf"\A(?:{_CELL},)*+{_CELL}\z"
BLANK_LINES = ("", "\r")
SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
FRAGMENT_SCHEMA = (
    "file string, split long, first_line long, line long, text string, kind long"
)
# Fragment kinds: a chunk's first complete record, any other complete record, or a partial record.
FIRST, LATER, PART = range(3)
# Allowing more concurrent writers than fragment kinds avoids a sort by kind in each task.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# A file path and the starting byte offset of one of its splits.
Split = tuple[str, int]


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any record at ``path`` spans multiple lines, stopping at the first match."""
    return not spark.read.text(path).filter(ends_in_quotes(col("value"))).isEmpty()


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, first_line, split, text, may_lead)`` for each record, including headers.

    ``first_line`` is the record's 1-based starting line number, counted by line feeds, and ``split``
    is the offset of the split in which it starts. ``text`` is the raw record without its trailing LF
    or CRLF. Blank lines are skipped. A file that ends inside a quoted field is considered truncated
    and raises ``MalformedFileError``. ``may_lead`` flags a small subset of records that includes the
    first record of every split and can be read without scanning the rest.
    """
    lines = _scan_lines(spark, path)
    cursors = _initial_cursors(lines.filter("is_cut"))

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, offset), chunks in _group_by_split(batches):
            cursor = cursors[file, offset] if offset else _Cursor()
            for chunk in chunks:
                yield _assemble_record_fragments(chunk, cursor)
                cursor = cursor.after(chunk)

    fragments = _stage_by_kind(
        spark, lines.mapInArrow(assemble_fragments, FRAGMENT_SCHEMA)
    )
    kind, text = col("kind"), col("text")
    sorted_texts = sort_array(collect_list(struct("line", "text")))["text"]
    partials = fragments.filter(kind == PART).groupBy("file", "first_line")
    merged = staged(
        spark,
        partials.agg(
            F.min("split").alias("split"), array_join(sorted_texts, "\n").alias("text")
        ),
    )
    truncated = (
        merged.filter(ends_in_quotes(text)).select("file").orderBy("file").first()
    )
    if truncated:
        raise MalformedFileError(f"{truncated.file} ends inside a quoted cell")

    complete = fragments.filter(kind != PART).select(
        *merged.columns, (kind == FIRST).alias("may_lead")
    )
    records = complete.union(merged.withColumn("may_lead", lit(True)))
    stripped = when(
        text.endswith("\r"), substring(text, 1, length(text) - 1)
    ).otherwise(text)
    return records.filter(~text.isin(*BLANK_LINES)).withColumn("text", stripped)


class _Cursor(NamedTuple):
    """Parser state after ``n_lines`` lines: the quote state and the last record's starting line."""

    in_quotes: bool = False
    n_lines: int = 0
    first_line: int = 0

    def follow(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each line in ``chunk`` ends inside quotes, and its record's starting line.

        Each line preserves, toggles or unconditionally sets the quote state. The state is therefore
        the last value that was set, inverted once for each toggle since then.
        """
        opens = np.asarray(chunk["opens"])
        stays_open = np.asarray(chunk["stays_open"])
        toggled = np.cumsum(opens > stays_open) % 2 == 1
        line_numbers = np.arange(1, len(chunk) + 1)
        last_set = np.maximum.accumulate(line_numbers * (opens == stays_open))
        ends_quoted = np.append(self.in_quotes, opens ^ toggled)[last_set] ^ toggled
        starts_quoted = np.append(self.in_quotes, ends_quoted[:-1])
        start_lines = np.where(
            starts_quoted, self.first_line, self.n_lines + line_numbers
        )
        return ends_quoted, np.maximum.accumulate(start_lines)

    def after(self, chunk: pa.RecordBatch) -> "_Cursor":
        """Return a cursor advanced past ``chunk``."""
        ends_quoted, first_lines = self.follow(chunk)
        return _Cursor(
            bool(ends_quoted[-1]), self.n_lines + len(chunk), int(first_lines[-1])
        )


def ends_in_quotes(text: Column) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(COMPLETE_RECORD_PATTERN)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ending quote state for both possible start states.

    ``is_cut`` marks files with multiple splits. Filtering on it prunes all other files.
    """
    scan_session = clone_session(
        spark, {SPLIT_COUNT_SETTING: "1", **CONCURRENT_WRITER_SETTINGS}
    )
    files = scan_session.read.text(path, lineSep="\n")
    text = col("value")
    # Pin the split size. It otherwise depends on the files and cores, which differ between passes.
    split_bytes = _split_bytes(spark, files)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return files.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        (col("_metadata.file_size") > split_bytes).alias("is_cut"),
        ends_in_quotes(text).alias("opens"),
        (~text.contains('"') | ends_in_quotes(concat(lit('"'), text))).alias(
            "stays_open"
        ),
        make_valid_utf8(text).alias("text"),
    )


def _split_bytes(spark: SparkSession, files: DataFrame) -> int:
    """Return Spark's split size for all the files: bytes per core, clamped to configured limits."""
    n_splits = (
        spark.conf.get(SPLIT_COUNT_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    open_cost = spark._jconf.filesOpenCostInBytes()
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    n_bytes = int(files._jdf.queryExecution().analyzed().stats().sizeInBytes())
    bytes_per_core = (n_bytes + open_cost * len(files._jdf.inputFiles())) // int(
        n_splits
    )
    return min(max_bytes, max(open_cost, bytes_per_core))


def _stage_by_kind(spark: SparkSession, fragments: DataFrame) -> DataFrame:
    """Stage fragments in shared storage, partitioned by kind to allow partition pruning."""
    staging_path = new_scratch_path(spark, "pieces")
    fragments.write.partitionBy("kind").parquet(staging_path)
    return spark.read.schema(fragments.schema).parquet(staging_path)


def _initial_cursors(lines: DataFrame) -> dict[Split, _Cursor]:
    """Compute the parser state at the start of each split.

    This collects one row per split to the driver, which already holds the list of splits.
    """

    def summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, offset), chunks in _group_by_split(batches):
            end_states = [_Cursor(in_quotes=False), _Cursor(in_quotes=True)]
            for chunk in chunks:
                end_states = [cursor.after(chunk) for cursor in end_states]
            encoded_states = np.array(end_states, np.int64).tolist()
            yield pa.record_batch(
                {"file": [file], "split": [offset], "ends": [encoded_states]}
            )

    schema = "file string, split long, ends array<array<long>>"
    summaries = lines.drop("text").mapInArrow(summarise_splits, schema)
    cursors = {}
    for file, splits in groupby(sorted(summaries.collect()), lambda row: row.file):
        current = _Cursor()
        for _, offset, end_states in splits:
            cursors[file, offset], end = current, _Cursor(
                *end_states[current.in_quotes]
            )
            first_line = (
                current.n_lines + end.first_line
                if end.first_line
                else current.first_line
            )
            current = _Cursor(
                bool(end.in_quotes), current.n_lines + end.n_lines, first_line
            )
        if current.in_quotes:
            raise MalformedFileError(f"{file} ends inside a quoted cell")
    return cursors


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator]]:
    """Group a task's lines by split, as ordered chunks of at most one batch each."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets = (
                pc.run_end_encode(batch[key]) for key in ("file", "split")
            )
            ends = np.union1d(files.run_ends, offsets.run_ends)
            yield from (batch[start:end] for start, end in zip([0, *ends], ends))

    return groupby(
        iter_chunks(),
        lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py()),
    )


def _assemble_record_fragments(
    chunk: pa.RecordBatch, cursor: _Cursor
) -> pa.RecordBatch:
    """Concatenate the lines in ``chunk`` into one complete or partial fragment per record."""
    ends_quoted, first_lines = cursor.follow(chunk)
    starts = np.flatnonzero(np.diff(first_lines, prepend=0))
    offsets = np.append(starts, len(chunk)).astype(np.int32)
    line = cursor.n_lines + starts + 1
    text = pc.binary_join(pa.ListArray.from_arrays(offsets, chunk["text"]), "\n")
    is_complete = (line == first_lines[starts]) & ~ends_quoted[offsets[1:] - 1]
    is_blank = np.asarray(pc.is_in(text, pa.array(BLANK_LINES)))
    kind = np.where(is_complete, LATER, PART)
    kind[np.flatnonzero(is_complete & ~is_blank)[:1]] = FIRST
    return pa.record_batch(
        {
            "file": chunk["file"].take(starts),
            "split": chunk["split"].take(starts),
            "first_line": first_lines[starts],
            "line": line,
            "text": text,
            "kind": kind,
        }
    )
