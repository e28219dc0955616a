"""Pack tokenized documents into fixed-length sequences using best-fit decreasing.

Documents are split only when they exceed the sequence length, and no tokens are dropped. This
follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Packing runs within each
partition in bounded-size blocks, so it needs no shuffle and roughly preserves the input order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, spark_partition_id

from monthwise.llm.batches import (
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from monthwise.llm.files import (
    unique_attempt_uri,
    commit_manifest,
    open_output_stream,
    create_output_folder,
    open_seekable,
)
from monthwise.llm.vocabulary import Vocabulary
from monthwise.operators.skew import spread

BATCH_BYTES = 6 << 20
TOKENS_PER_BATCH = 1 << 20
SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("document", "<i4"), ("offset", "<i8")]
)
SEQUENCES_SCHEMA = (
    "part string, block int, row int, n_tokens int, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<int>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class PackingLayout:
    """Tokens per sequence (``length``) and approximate tokens per block (``block_tokens``)."""

    length: int = 2048
    block_tokens: int = 1 << 23

    def __post_init__(self) -> None:
        if min(self.length, self.block_tokens) < 1:
            raise ValueError("length and block_tokens must be positive")


class PackedBlock(NamedTuple):
    """A block of packed sequences. Each field is stored as a NumPy file, ``<path>.<field>.npy``.

    ``ids`` is the token matrix, padded with the EOS token. ``cu_seqlens`` concatenates each row's
    segment boundaries: 0, followed by the end offset of each segment. ``resets`` is a per-token
    bitmask in ``numpy.packbits`` format that marks where position ids restart: at the start of each
    segment and of the padding. ``segments`` records each segment's source document and its starting
    token offset within that document.
    """

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray
    segments: np.ndarray


class CapacityTree:
    """Max segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.waiting: dict[int, list[int]] = {}

    def add(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with room for ``free_space`` more tokens."""
        self.waiting.setdefault(free_space, []).append(sequence_id)
        self._set_leaf(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as ``(sequence_id, free_space)``, or None if none fits."""
        if self.largest[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < size)
        free_space = node - self.leaves
        sequence_id = self.waiting[free_space].pop()
        if not self.waiting[free_space]:
            self._set_leaf(free_space, 0)
        return sequence_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.largest[node] != value:
            self.largest[node] = value
            value = max(value, self.largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a sequence and start offset. Size ties are placed in input order."""
    tree, n_sequences = CapacityTree(capacity), 0
    rows, columns = np.zeros((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment_id, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        sequence_id, free_space = tree.take(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        rows[segment_id], columns[segment_id] = sequence_id, capacity - free_space
        if free_space > size:
            tree.add(sequence_id, free_space - size)
    return rows, columns


def write_packed(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: PackingLayout = PackingLayout(),
    part: Column | None = None,
) -> DataFrame:
    """Tokenize and pack ``(doc_id, text)`` into a new folder, and return its manifest.

    The manifest has one row per ``PackedBlock``: ``part``, ``block``, ``path``, ``n_sequences`` and
    ``n_tokens``. Sorting by ``part`` and ``block`` restores the input order. ``part`` labels a run
    of consecutive rows within a partition and defaults to the partition id. These runs affect which
    documents share a sequence, but not how a document is tokenized.

    The EOS token is appended to every document, so a null or empty text yields just that token.
    Texts are never truncated, even for an extremely long word or whitespace run, and span as many
    sequences as needed. Duplicate rows and null ids are preserved. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    folder_uri = create_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, (label, block) in enumerate(
            _iter_packed_blocks(batches, vocabulary, layout)
        ):
            path = unique_attempt_uri(folder_uri)
            for name, array in block._asdict().items():
                with open_output_stream(f"{path}.{name}.npy") as file:
                    np.lib.format.write_array(file, array)
            n_tokens = int(np.maximum(np.diff(block.cu_seqlens), 0).sum())
            yield pa.record_batch(
                [
                    [label],
                    pa.array([block_id], pa.int32()),
                    [path],
                    [len(block.ids)],
                    [n_tokens],
                ],
                ["part", "block", "path", "n_sequences", "n_tokens"],
            )

    label = format_string("%08d", spark_partition_id()) if part is None else part
    rows = docs.select(
        col("doc_id").cast("long"), "text", concat_ws("", label).alias("part")
    )
    schema = "part string, block int, path string, n_sequences long, n_tokens long"
    return commit_manifest(rows.mapInArrow(write_partition, schema), folder)


def read_packed(manifest: DataFrame) -> DataFrame:
    """Read the blocks listed in a manifest, returning one row per sequence.

    ``input_ids`` and ``position_ids`` are padded to the sequence length; ``n_tokens`` excludes the
    padding. Segment i spans ``cu_seqlens[i]:cu_seqlens[i + 1]`` and comes from ``doc_ids[i]``,
    starting at token ``doc_offsets[i]``. ``doc_numbers`` distinguishes input rows that share an id
    within a block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _iter_sequence_batches(
                    load_block(entry["path"]), entry["part"], entry["block"]
                )

    return spread(manifest, "part", "block").mapInArrow(
        read_partition, SEQUENCES_SCHEMA
    )


def load_block(path: str) -> PackedBlock:
    """Load a block from a manifest entry's ``path``. Does not require a Spark session."""
    arrays = []
    for name in PackedBlock._fields:
        with open_seekable(f"{path}.{name}.npy") as file:
            arrays.append(np.lib.format.read_array(file))
    return PackedBlock(*arrays)


def _iter_packed_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, layout: PackingLayout
) -> Iterator[tuple[str, PackedBlock]]:
    encode, label, buffer = None, None, []
    for batch in split_batches(batches, min(BATCH_BYTES, layout.block_tokens)):
        encode = encode or vocabulary.encoder()
        run_starts = np.flatnonzero(
            run_start_mask(batch["part"].dictionary_encode().indices.to_numpy())
        )
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)], strict=True):
            run = batch[start:stop]
            is_full = sum(len(tokens) for _, _, tokens in buffer) >= layout.block_tokens
            if buffer and (is_full or run["part"][0].as_py() != label):
                yield label, _pack_block(buffer, layout.length, vocabulary.end_id)
                buffer = []
            label = run["part"][0].as_py()
            counts, tokens = encode(run["text"])
            tokens_with_eos = np.insert(
                tokens.astype(vocabulary.dtype), np.cumsum(counts), vocabulary.end_id
            )
            buffer.append((run["doc_id"].to_pylist(), counts + 1, tokens_with_eos))
    if buffer:
        yield label, _pack_block(buffer, layout.length, vocabulary.end_id)


def _pack_block(
    buffer: list[tuple[list, np.ndarray, np.ndarray]], seq_len: int, pad_id: int
) -> PackedBlock:
    id_runs, count_runs, token_runs = zip(*buffer, strict=True)
    doc_ids = pa.array([doc_id for run in id_runs for doc_id in run], pa.int64())
    counts = np.concatenate(count_runs)
    tokens = np.concatenate(token_runs)
    n_segments = -(-counts // seq_len)
    doc_indices = lengths_to_segment_ids(n_segments)
    offsets = concat_ranges(0, n_segments) * seq_len
    sizes = np.minimum(counts[doc_indices] - offsets, seq_len)
    rows, columns = best_fit_decreasing(sizes, seq_len)

    input_ids = np.full((rows.max() + 1, seq_len), pad_id, tokens.dtype)
    chunks = np.split(tokens, np.cumsum(sizes)[:-1])
    for row, column, chunk in zip(rows, columns, chunks, strict=True):
        input_ids[row, column : column + len(chunk)] = chunk
    resets = np.zeros((len(input_ids), seq_len + 1), bool)
    resets[rows, columns] = resets[rows, columns + sizes] = True

    order = np.lexsort((columns, rows))
    ends = (columns + sizes)[order].astype("<i4")
    segments = np.zeros(len(order), SEGMENT_DTYPE)
    segments["document"], segments["offset"] = doc_indices[order], offsets[order]
    segments["doc_id"] = doc_ids.fill_null(0).to_numpy()[doc_indices[order]]
    segments["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)[
        doc_indices[order]
    ]
    cu_seqlens = np.insert(ends, np.flatnonzero(columns[order] == 0), 0)
    return PackedBlock(
        input_ids, cu_seqlens, np.packbits(resets[:, :-1], axis=1), segments
    )


def _iter_sequence_batches(
    block: PackedBlock, part: str, block_id: int
) -> Iterator[pa.RecordBatch]:
    n_rows, seq_len = block.ids.shape
    bounds = np.append(np.flatnonzero(block.cu_seqlens == 0), len(block.cu_seqlens))
    n_segments = np.diff(bounds) - 1
    segments = {
        name: np.ascontiguousarray(block.segments[name]) for name in SEGMENT_DTYPE.names
    }
    segment_metadata = {
        "cu_seqlens": to_list_array(n_segments + 1, block.cu_seqlens),
        "doc_ids": to_list_array(
            n_segments, pa.array(segments["doc_id"], mask=~segments["has_id"])
        ),
        "doc_numbers": to_list_array(n_segments, segments["document"]),
        "doc_offsets": to_list_array(n_segments, segments["offset"]),
    }
    columns = np.arange(seq_len, dtype=np.int32)
    batch_size = max(TOKENS_PER_BATCH // seq_len, 1)
    for start in range(0, n_rows, batch_size):
        rows = np.arange(start, min(start + batch_size, n_rows), dtype=np.int32)
        resets = np.unpackbits(block.resets[rows], axis=1, count=seq_len)
        position_ids = columns - np.maximum.accumulate(resets * columns, axis=1)
        row_lengths = np.full(len(rows), seq_len)
        yield pa.record_batch(
            {
                "part": [part] * len(rows),
                "block": np.full(len(rows), block_id, np.int32),
                "row": rows,
                "n_tokens": block.cu_seqlens[bounds[rows + 1] - 1],
                "input_ids": to_list_array(
                    row_lengths, block.ids[rows].astype(np.int32).ravel()
                ),
                "position_ids": to_list_array(row_lengths, position_ids.ravel()),
                **{
                    name: column.take(rows) for name, column in segment_metadata.items()
                },
            }
        )
