"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size. Bounds memory, as intermediate arrays are tens of times larger than the text.
SLICE_BYTES = 1 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over consecutive segments of the given lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Flag which of ``size`` positions lie in a window of ``length``. ``starts`` must be unique."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``. A heavier element gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and their offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more hash or small integer."""
    return scramble(
        hashes * np.uint64(0x9E3779B97F4A7C15) + next_values.astype(np.uint64)
    )


class TextBuffer:
    """Texts stored as one UTF-8 byte array, ``data``, with ``offsets``. Nulls become empty."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def cut_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets of the non-empty segments after splitting at byte ``positions``."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hash each non-empty byte range to 64 bits. Each small ``salt`` gives a different hash."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        n_chunks = (ends - starts + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        remaining_bytes = np.repeat(ends - starts, n_chunks) - chunk_offsets
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << excess_bits
        sums = np.cumsum(
            combine_hashes(scramble(chunks), remaining_bytes + (salt << 40))
        )[lengths_to_offsets(n_chunks)[1:] - 1]
        return np.diff(sums, prepend=np.uint64(0))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte ranges removed.

        Ranges must be sorted and disjoint, and must not cross text boundaries.
        """
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_string_array(self.data[keep_mask], self.offsets - removed_bytes)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class WordSpans:
    """Word spans in a text buffer. By default, words are delimited by ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets, ``owners`` is the text index of each word, ``counts``
    is the word count of each text, and ``firsts`` is the number of words before each text.
    """

    def __init__(self, texts: TextBuffer, in_word: np.ndarray | None = None) -> None:
        self.texts = texts
        self.in_word = NOT_SPACE.take(texts.data) if in_word is None else in_word
        self.starts, self.ends = find_true_runs(self.in_word, texts.offsets)
        self.firsts = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.firsts)
        self.owners = lengths_to_segment_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, salt: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends, salt)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``."""
        words = to_string_array(
            self.texts.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded_words = words.dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.firsts[1:][self.owners] - np.arange(len(self))

    def gram_hashes(self, width: int, salt: int = 0) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at its text's end."""
        word_hashes = self.hashes(salt)
        remaining = self.remaining()
        weights = scramble(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        ngram_hashes = word_hashes * weights[0]
        for step in range(1, min(width, len(self))):
            ngram_hashes[:-step] += (
                word_hashes[step:] * weights[step] * (remaining[:-step] > step)
            )
        return scramble(ngram_hashes)
