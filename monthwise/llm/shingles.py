"""Represent documents as sets of hashed word shingles, sorted by ascending document frequency.

Set sizes and set equality use 128-bit shingle hashes, and matches are verified on the actual words.
Only candidate generation uses a shingle's *token*, which is 48 bits of its hash, so a collision can
only overestimate a pair's similarity. Tokens are packed into shuffle blocks (``parcels``), one per
document batch and shard, to avoid creating a Spark row for every word in the corpus.

With millions of shards, a batch would have only one or two tokens per shard. The shuffle therefore
runs in stages: each task writes one block per group of ``district`` shards, and a relay shard in
that group merges and repartitions the blocks from many tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, shiftright

from monthwise.llm.batches import (
    TextBuffer,
    WordSpans,
    combine_hashes,
    to_list_array,
    lengths_to_segment_ids,
    run_start_mask,
    split_batches,
    to_string_array,
    segment_sums,
    text_slices,
)
from monthwise.llm.tables import materialize

TOKEN_BYTES = 6
TOKEN_BITS = 8 * TOKEN_BYTES
RANKED_BYTES = TOKEN_BYTES + 1
# A token and its text index are packed into one 64-bit sort key.
TEXTS_AT_ONCE = 1 << (63 - TOKEN_BITS)
BATCH_BYTES = 8 << 20
TOKENS_PER_SHARD = 2_000_000
# Approximate limit on shuffle blocks per batch. One relay stage then covers 16 million shards.
MAX_FAN_OUT = 4096
MAX_TASKS = 1 << 20
RANKS_PER_DOUBLING = 4
# A token is hot if it alone would fill this fraction of a shard. Only the most frequent are
# broadcast and salted. Every other token is counted exactly by its own shard.
HOT_SHARE = 1 / 128
MAX_HOT_TOKENS = 500_000
# Hot tokens are detected by sampling, at a rate that yields about this many samples of each or more.
SAMPLES_PER_HOT_TOKEN = 16
# Number of 64-bit lanes in a set's bitmap. Each shared token in the set flips one bit.
BITMAP_LANES = 8
SETS_SCHEMA = "doc_id long, size long, tokens array<long>, bitmap array<long>"
SHUFFLE_BLOCKS_SCHEMA = (
    "shard int, doc_ids array<long>, lengths array<int>, tokens binary"
)

# Maps (doc_ids, tokens) to the destination shard of each token.
Partitioner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's shingle set size and 128-bit fingerprint, and the concatenated tokens.

    Only A to Z are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    chunks = (
        texts.slice(start, TEXTS_AT_ONCE)
        for start in range(0, len(texts), TEXTS_AT_ONCE)
    )
    parts = [
        _compute_shingle_sets(chunk[rows], width)
        for chunk in chunks
        for rows in text_slices(chunk)
    ]
    sizes, fingerprints, tokens = map(np.concatenate, zip(*parts, strict=True))
    return sizes, fingerprints, tokens


def exact_overlaps(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text pair's shingle intersection and union sizes, comparing words, not hashes."""
    words, starts = _shingles(pa.concat_arrays([left, right]), width)
    codes = words.encoded()[0]
    remaining = words.remaining()[starts]
    side, pair = np.divmod(words.owners[starts], len(left))
    keys = {
        f"word_{step}": np.where(
            remaining > step, codes.take(starts + step, mode="clip"), -1
        )
        for step in range(width)
    }
    shingles = pa.table({**keys, "pair": pair, "side": side}).group_by(
        ["pair", *keys], False
    )
    distinct = shingles.aggregate([("side", "min"), ("side", "max")])
    pair, in_both = distinct["pair"], pc.not_equal(
        distinct["side_min"], distinct["side_max"]
    )
    overlap, union = (
        np.bincount(ids, minlength=len(left)) for ids in (pair.filter(in_both), pair)
    )
    return overlap, union


def _shingles(texts: pa.Array, width: int) -> tuple[WordSpans, np.ndarray]:
    """Return the lowercased words and the word index at which each shingle starts."""
    words = WordSpans(TextBuffer(pc.ascii_lower(texts)))
    return words, np.flatnonzero(
        (words.remaining() >= width) | run_start_mask(words.owners)
    )


def _compute_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, starts = _shingles(texts, width)
    high, low = (words.gram_hashes(width, salt)[starts] for salt in (0, 1))
    sort_keys = words.owners[starts] << TOKEN_BITS | (high >> 64 - TOKEN_BITS).view(
        np.int64
    )
    order = np.argsort(sort_keys)
    distinct = order[run_start_mask(sort_keys[order], low[order])]
    if not run_start_mask(sort_keys[distinct]).all():
        # Resolve token collisions within a text by linear probing, so that no shingle is lost.
        order = np.lexsort((low, sort_keys))
        distinct = order[run_start_mask(sort_keys[order], low[order])]
        offsets = np.arange(len(distinct))
        sort_keys[distinct] = (
            np.maximum.accumulate(sort_keys[distinct] - offsets) + offsets
        )
    sizes = np.bincount(words.owners[starts[distinct]], minlength=len(texts))
    halves = [
        segment_sums(half[distinct].view(np.int64), sizes) for half in (high, low)
    ]
    return sizes, np.column_stack(halves), sort_keys[distinct] & ((1 << TOKEN_BITS) - 1)


def frequency_of(ranked: Column) -> Column:
    """Estimate the document frequency of a token returned by ``CorpusProfile.shared_tokens``."""
    return F.pow(2, shiftright(ranked, TOKEN_BITS) / RANKS_PER_DOUBLING)


class CorpusProfile:
    """Shingle statistics from one pass over ``(doc_id, text)``.

    ``sets`` holds each document's set ``size`` and ``fingerprint``. ``hot`` holds the hot tokens,
    which are detected however thinly they are spread across the input. The choice of hot tokens
    and ``fan_out`` affect only partitioning, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        tokens_per_shard: int,
        fan_out: int = MAX_FAN_OUT,
    ) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self.docs, self.width = docs, width
        hot_threshold = max(int(tokens_per_shard * HOT_SHARE), 2)
        sample_interval = max(hot_threshold // SAMPLES_PER_HOT_TOKEN, 1)
        # Sampled tokens are emitted as rows with a null doc_id.
        rows = materialize(
            docs.mapInArrow(
                lambda batches: _profile_batches(batches, width, sample_interval),
                "doc_id long, fingerprint binary, token long, size long",
            )
        )
        self.sets = rows.filter(col("doc_id").isNotNull()).drop("token")
        total_tokens = self.sets.agg(F.sum("size")).first()[0] or 0
        self.shards = _next_prime(total_tokens // tokens_per_shard)
        self.districts = _shard_group_sizes(self.shards, fan_out)
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.n_tasks = min(
            self.shards, total_tokens // TOKENS_PER_SHARD + cores, MAX_TASKS
        )
        self.hot = (
            rows.filter(col("doc_id").isNull())
            .groupBy("token")
            .agg((F.sum("size") * sample_interval).alias("frequency"))
            .filter(col("frequency") >= hot_threshold)
            .orderBy(desc("frequency"), "token")
            .limit(MAX_HOT_TOKENS)
            .toArrow()
        )

    def parcels(self) -> DataFrame:
        """Return all documents' tokens as shuffle blocks, keyed by the shard that counts them."""
        partitioner = partial(
            _counting_shard, hot=self.hot["token"], shards=self.shards
        )
        partition_batches = partial(
            _partition_tokens,
            width=self.width,
            bound_for=partitioner,
            district=self.districts[0],
        )
        return self._relayed(
            self.docs.mapInArrow(partition_batches, SHUFFLE_BLOCKS_SCHEMA),
            partitioner,
            TOKEN_BYTES,
        )

    def shared_tokens(self, wanted: DataFrame) -> DataFrame:
        """For each ``(doc_id, size, min_shared)`` row, list the ``tokens`` other documents share.

        Documents with fewer than ``min_shared`` such tokens are dropped. Each token stores its
        corpus-wide frequency rank in its high bits, and tokens are sorted rarest first. The Hamming
        distance between two ``bitmap`` values is a lower bound on the number of differing tokens.
        """
        doc_partitioner = partial(_document_shard, shards=self.shards)
        ranked = self._per_shard(
            self.parcels(), _rank_tokens, self.hot, doc_partitioner, self.districts[0]
        )
        blocks_by_shard = self._by_shard(
            self._relayed(ranked, doc_partitioner, RANKED_BYTES)
        )
        sharded_docs = wanted.withColumn(
            "shard", pmod("doc_id", lit(self.shards)).cast("int")
        )
        return blocks_by_shard.cogroup(self._by_shard(sharded_docs)).applyInArrow(
            _assemble_sets, SETS_SCHEMA
        )

    def _relayed(
        self, parcels: DataFrame, bound_for: Partitioner, token_bytes: int
    ) -> DataFrame:
        """Repartition blocks into ever smaller shard groups until each targets a single shard."""
        for group_size in self.districts[1:]:
            parcels = self._per_shard(
                parcels, _repartition_tokens, bound_for, group_size, token_bytes
            )
        return parcels

    def _per_shard(
        self, parcels: DataFrame, func: Callable, *args: object
    ) -> DataFrame:
        return self._by_shard(parcels).applyInArrow(
            lambda blocks: func(blocks, *args), SHUFFLE_BLOCKS_SCHEMA
        )

    def _by_shard(self, df: DataFrame) -> GroupedData:
        """Group by shard, assigning shards round-robin so task load does not grow with the corpus."""
        return df.repartitionById(self.n_tasks, "shard").groupBy("shard")


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int, sample_interval: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", "fingerprint", "token", "size"]
    for batch in split_batches(batches, BATCH_BYTES):
        sizes, fingerprints, tokens = shingle_sets(batch["text"], width)
        fingerprint_bytes = [fingerprint.tobytes() for fingerprint in fingerprints]
        null_tokens = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [batch["doc_id"], fingerprint_bytes, null_tokens, sizes], column_names
        )
        hashes = combine_hashes(
            tokens.view(np.uint64), np.repeat(batch["doc_id"].to_numpy(), sizes)
        )
        sampled, counts = np.unique(
            tokens[hashes % np.uint64(sample_interval) == 0], return_counts=True
        )
        null_doc_columns = [
            pa.nulls(len(sampled), dtype) for dtype in (pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*null_doc_columns, sampled, counts], column_names)


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime shard count spreads strided ids evenly."""
    candidates = count(max(minimum, 2))
    return next(
        n for n in candidates if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )


def _shard_group_sizes(shards: int, fan_out: int) -> list[int]:
    """Return the number of shards that share a block at each shuffle stage, ending with 1."""
    size = -(-shards // fan_out)
    return [size] if size == 1 else [size, *_shard_group_sizes(size, fan_out)]


def _counting_shard(
    doc_ids: np.ndarray, tokens: np.ndarray, hot: pa.ChunkedArray, shards: int
) -> np.ndarray:
    """Partition by token, or by document id for hot tokens, whose counts are already known."""
    is_hot = pc.is_in(tokens, hot).to_numpy(zero_copy_only=False)
    return np.where(is_hot, doc_ids, tokens) % shards


def _document_shard(doc_ids: np.ndarray, tokens: np.ndarray, shards: int) -> np.ndarray:
    return doc_ids % shards


def _relay_shard(shard: np.ndarray, district: int, source_id: int) -> np.ndarray:
    """Return the source's relay shard in each destination group. Deterministic across retries."""
    return shard if district == 1 else shard - shard % district + source_id % district


def _partition_tokens(
    batches: Iterator[pa.RecordBatch], width: int, bound_for: Partitioner, district: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for batch in split_batches(batches, BATCH_BYTES):
        sizes, _, tokens = shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        next_shards = _relay_shard(bound_for(doc_ids, tokens), district, partition_id)
        yield _pack_shuffle_blocks(next_shards, doc_ids, tokens, TOKEN_BYTES)


def _repartition_tokens(
    parcels: pa.Table, bound_for: Partitioner, district: int, token_bytes: int
) -> pa.Table:
    doc_ids, tokens = _unpack_shuffle_blocks(parcels, token_bytes)
    next_shards = _relay_shard(
        bound_for(doc_ids, tokens), district, parcels["shard"][0].as_py()
    )
    return pa.table(_pack_shuffle_blocks(next_shards, doc_ids, tokens, token_bytes))


def _rank_tokens(
    parcels: pa.Table, hot: pa.Table, home: Partitioner, district: int
) -> pa.Table:
    """Rank a shard's tokens by frequency and route the shared ones to their documents' shards."""
    doc_ids, tokens = _unpack_shuffle_blocks(parcels, TOKEN_BYTES)
    distinct, inverse, frequency = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    hot_frequency = hot["frequency"].take(pc.index_in(distinct, hot["token"]))
    frequency = pc.coalesce(hot_frequency, pa.array(frequency)).to_numpy()
    rank = (RANKS_PER_DOUBLING * np.log2(frequency)).astype(np.uint8)[inverse]
    shared = np.flatnonzero(rank)
    ranked = rank[shared].astype(np.int64) << TOKEN_BITS | tokens[shared]
    next_shards = _relay_shard(
        home(doc_ids[shared], ranked), district, parcels["shard"][0].as_py()
    )
    return pa.table(
        _pack_shuffle_blocks(next_shards, doc_ids[shared], ranked, RANKED_BYTES)
    )


def _assemble_sets(parcels: pa.Table, wanted: pa.Table) -> pa.Table:
    doc_ids, tokens = _unpack_shuffle_blocks(parcels, RANKED_BYTES)
    doc_indices = (
        pc.index_in(doc_ids, wanted["doc_id"]).fill_null(len(wanted)).to_numpy()
    )
    n_shared = np.bincount(doc_indices, minlength=len(wanted) + 1)[:-1]
    is_eligible = n_shared >= wanted["min_shared"].to_numpy()
    token_mask = np.append(is_eligible, False)[doc_indices]
    tokens = tokens[token_mask][
        np.lexsort((tokens[token_mask], doc_indices[token_mask]))
    ]
    eligible_docs = wanted.select(["doc_id", "size"]).filter(is_eligible)
    with_tokens = eligible_docs.append_column(
        "tokens", to_list_array(n_shared[is_eligible], tokens)
    )
    return with_tokens.append_column("bitmap", _bitmaps(n_shared[is_eligible], tokens))


def _bitmaps(sizes: np.ndarray, tokens: np.ndarray) -> pa.ListArray:
    lanes = np.zeros(len(sizes) * BITMAP_LANES, np.int64)
    lane_indices = (
        lengths_to_segment_ids(sizes) * BITMAP_LANES + (tokens >> 6) % BITMAP_LANES
    )
    np.bitwise_xor.at(lanes, lane_indices, 1 << (tokens & 63))
    return to_list_array(np.full(len(sizes), BITMAP_LANES), lanes)


def _pack_shuffle_blocks(
    shard: np.ndarray, doc_ids: np.ndarray, tokens: np.ndarray, token_bytes: int
) -> pa.RecordBatch:
    """Pack tokens into one block per shard, run-length encoding ``doc_ids`` with ``lengths``."""
    order = np.sort(shard << 32 | np.arange(len(shard)))
    shard, order = order >> 32, order & 0xFFFFFFFF
    doc_ids = doc_ids[order]
    byte_matrix = (
        tokens[order]
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :token_bytes]
    )
    run_starts = np.flatnonzero(run_start_mask(shard, doc_ids))
    block_starts = np.flatnonzero(run_start_mask(shard[run_starts]))
    packed = to_string_array(
        byte_matrix.ravel(),
        np.append(run_starts[block_starts], len(shard)) * token_bytes,
    )
    n_runs = np.diff(block_starts, append=len(run_starts))
    return pa.record_batch(
        {
            "shard": shard[run_starts[block_starts]].astype(np.int32),
            "doc_ids": to_list_array(n_runs, doc_ids[run_starts]),
            "lengths": to_list_array(
                n_runs, np.diff(run_starts, append=len(shard)).astype(np.int32)
            ),
            "tokens": packed.view(pa.binary()),
        }
    )


def _unpack_shuffle_blocks(
    parcels: pa.Table, token_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, lengths = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("doc_ids", "lengths")
    )
    packed = np.frombuffer(b"".join(parcels["tokens"].to_pylist()), np.uint8)
    byte_matrix = np.zeros((len(packed) // token_bytes, 8), np.uint8)
    byte_matrix[:, :token_bytes] = packed.reshape(-1, token_bytes)
    return np.repeat(doc_ids, lengths), byte_matrix.view("<i8").ravel()
