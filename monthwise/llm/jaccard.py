"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Under a global token order, two similar sets must share a token in their short prefixes. If each
prefix is extended by k - 1 tokens, they must share k. Each document chooses its own k from the
estimated cost of its candidates, following Wang, Li and Feng, "Can We Beat the Prefix Filtering?"
(2012). A pair is verified against the original texts only if its prefix overlap is at least the
smaller of the two k values.

Identical sets are deduplicated before the join. Texts are split on ASCII whitespace, and only A-Z
are lowercased. A document with no words has an empty set and matches nothing. Rows with a null
``doc_id`` are dropped, and duplicate ids are resolved by ``deduplicate_by_id``. Texts are never
truncated, the threshold is inclusive, and empty input produces empty output. Other columns do not
affect matching.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    array_position,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    struct,
    transform,
    xxhash64,
)

from monthwise.functions.binding import let
from monthwise.llm.batches import SLICE_BYTES, slices_by_weight
from monthwise.llm.expressions import prefix_scan
from monthwise.llm.grouping import find_connected_components
from monthwise.llm.shingles import (
    BITMAP_LANES,
    MAX_FAN_OUT,
    TOKENS_PER_SHARD,
    CorpusProfile,
    exact_overlaps,
    frequency_of,
)
from monthwise.llm.tables import deduplicate_by_id, materialize
from monthwise.operators.skew import salted_join


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor indexes the corpus. The tuning parameters do not affect results:
    ``max_matches`` caps k, ``tokens_per_shard`` bounds per-task memory, and ``fan_out`` caps the
    number of token chunks per batch.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        max_matches: int = 16,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        fan_out: int = MAX_FAN_OUT,
    ) -> None:
        if not 0 < threshold <= 1 or min(shingle_words, max_matches) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )
        self.threshold = ratio = Fraction(threshold).limit_denominator(1_000_000)
        self.docs = deduplicate_by_id(docs)
        self.shingle_words = shingle_words
        texts = self.docs.select(col("doc_id").cast("long"), "text")
        profile = CorpusProfile(texts, shingle_words, tokens_per_shard, fan_out)
        self.members = _exact_duplicate_groups(profile.sets)

        # Tokens unique to one document sort first in its set and cannot match. Most documents
        # have a prefix made up entirely of such tokens and are pruned here.
        is_representative = (col("doc_id") == col("class_id")) & (col("size") > 0)
        representatives = self.members.filter(is_representative).select(
            "doc_id", "size", _ceil_times(col("size"), ratio).alias("min_shared")
        )
        shared_tokens = profile.shared_tokens(representatives)
        self.sets = materialize(_with_prefixes(shared_tokens, ratio, max_matches))
        self.texts = materialize(
            texts.join(materialize(self.sets.select("doc_id")), "doc_id", "left_semi")
        )

    def groups(self, sampling_threshold: int = 2000) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        These are its set size, the minimum id in its connected component, and the minimum id with
        an identical set. Pairs already known to be connected are never generated. Each document is
        first compared with one leader, and only documents outside a leader's component probe for
        further matches, so a large near-duplicate cluster costs about one comparison per member.

        A single edge is enough to join a component. If a token appears in more than
        ``sampling_threshold`` prefixes, the search therefore runs against progressively larger
        samples before a final pass over all documents.
        """
        postings = self._postings()
        leader = struct(
            (col("rest") / col("size")).alias("lead"), "doc_id", "size", "rest"
        )
        buckets = postings.groupBy("token").agg(
            F.max(leader).alias("to"), count("*").alias("n")
        )
        shared_buckets = buckets.filter(col("n") > 1)
        postings = materialize(
            salted_join(postings, shared_buckets, ["token"], spread_by=["doc_id"])
        )
        leader_pairs = (
            postings.filter(col("doc_id") != col("to.doc_id"))
            .filter(self._may_link(col("to")))
            .groupBy(col("doc_id").alias("left"))
            .agg(F.max(struct("n", "to.doc_id"))["doc_id"].alias("right"))
        )
        components = find_connected_components(self._verified(leader_pairs))

        for stride in _sampling_strides(
            postings.agg(F.max("n")).first()[0] or 0, sampling_threshold
        ):
            grouped = postings.drop("to", "n").join(components, "doc_id", "left")
            grouped = materialize(
                grouped.withColumn("group", coalesce("group", "doc_id"))
            )
            edges = self._verified(self._candidates(grouped, stride)).select(
                "left", "right"
            )
            components = find_connected_components(edges.union(components))
        roots = components.withColumnRenamed("doc_id", "class_id")
        return salted_join(
            self.members, roots, ["class_id"], ["doc_id"], "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("group", "class_id").alias("component_id"),
            "class_id",
        )

    def links(self) -> DataFrame:
        """Return ``(left, right, similarity)`` for every matching pair of distinct sets.

        Sets are identified by ``class_id``. The output is quadratic in the size of a near-duplicate
        cluster; ``groups`` needs only a small subset of these pairs.
        """
        singleton_postings = self._postings().withColumn("group", col("doc_id"))
        return self._verified(self._candidates(singleton_postings))

    def survivors(self) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the minimum id in each component."""
        duplicate_ids = (
            self.groups().filter(col("doc_id") != col("component_id")).select("doc_id")
        )
        rows = self.docs.select("doc_id", struct("*").alias("row"))
        return rows.join(materialize(duplicate_ids), "doc_id", "left_anti").select(
            "row.*"
        )

    def _postings(self) -> DataFrame:
        """Return a posting for each base prefix token, with its suffix length as ``rest``."""
        base_prefix = F.slice("prefix", 1, F.size("prefix") - col("matches") + 1)
        min_suffix_len = _ceil_times(col("size"), self.threshold)
        rows = self.sets.select(
            "doc_id", "size", posexplode(reverse(base_prefix)).alias("at", "token")
        )
        return rows.select(
            "doc_id", "token", "size", (min_suffix_len + col("at")).alias("rest")
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _may_link(self, other: Column) -> Column:
        """Apply the positional filter, assuming this token is the first the two sets share."""
        return self._reaches(least("rest", other.rest), col("size") + other["size"])

    def _candidates(self, postings: DataFrame, stride: int = 1) -> DataFrame:
        """Generate cross-group candidate pairs, indexing one in every ``stride`` documents.

        Each token's largest group is left off the probe side, since the other groups will find it.
        The positional filter depends only on sizes and positions, so it is evaluated once per
        ``(size, rest)`` cell of postings. The bitmap filter of Sandes, Teodoro and Melo (2020) then
        runs inside the join, so the many near misses in a large group are never materialized.
        """
        group_sizes = postings.groupBy("token", "group").count()
        largest_groups = (
            group_sizes.groupBy("token")
            .agg(
                F.max(struct("count", "group")).alias("largest"),
                count("*").alias("n_groups"),
            )
            .filter(col("n_groups") > 1)
        )
        sketches = self.sets.select("doc_id", "n_shared", "bitmap")
        multi_group_postings = salted_join(
            postings, largest_groups, ["token"], spread_by=["doc_id"]
        )
        with_sketches = materialize(multi_group_postings.join(sketches, "doc_id"))
        probes = with_sketches.filter(col("group") != col("largest.group"))
        index = with_sketches.filter(
            xxhash64("doc_id", lit(stride)) % stride == 0
        ).select(
            "token",
            struct("size", "rest").alias("cell"),
            struct("doc_id", "group", "n_shared", "bitmap").alias("other"),
        )
        cells = index.select("token", "cell").distinct()
        probe_cells = salted_join(probes, cells, ["token"], spread_by=["doc_id"])
        probe_cells = probe_cells.filter(self._may_link(col("cell")))
        pairs = salted_join(
            index, probe_cells, ["token", "cell"], spread_by=["other.doc_id"]
        )
        id_cols = ("doc_id", "other.doc_id")
        size_sum = col("size") + col("cell.size")
        return (
            pairs.filter(col("group") != col("other.group"))
            .filter(self._reaches(_overlap_bound(col("other")), size_sum))
            .select(least(*id_cols).alias("left"), greatest(*id_cols).alias("right"))
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by prefix overlap, then by exact Jaccard similarity."""
        prefix_overlap = F.size(array_intersect("left_set.prefix", "right_set.prefix"))
        candidates = _join_pair_columns(pairs, self.sets, "matches", "prefix").filter(
            prefix_overlap >= least("left_set.matches", "right_set.matches")
        )
        compute_overlaps = partial(_compute_pair_overlaps, width=self.shingle_words)
        pair_overlaps = _join_pair_columns(candidates, self.texts, "text").mapInArrow(
            compute_overlaps, "left long, right long, overlap long, total long"
        )
        overlap = col("overlap")
        union_size = col("total")
        verified = materialize(pair_overlaps).filter(
            self._reaches(overlap, overlap + union_size)
        )
        return verified.select(
            "left", "right", (overlap / union_size).alias("similarity")
        )


def _join_pair_columns(pairs: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Join both documents' ``columns`` onto each pair as ``left_set`` and ``right_set`` structs."""
    joined = pairs = materialize(pairs.select("left", "right"))
    for side, other_side in (("left", "right"), ("right", "left")):
        side_df = docs.select("doc_id", struct(*columns)).toDF(side, f"{side}_set")
        joined = salted_join(
            joined, side_df, [side], spread_by=[other_side], count_in=pairs
        )
    return joined


def _compute_pair_overlaps(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch[side].field("text") for side in ("left_set", "right_set"))
        n_bytes = sum(
            pc.binary_length(side).to_numpy().astype(np.int64) for side in (left, right)
        )
        for rows in slices_by_weight(n_bytes, SLICE_BYTES):
            overlap, union_size = exact_overlaps(left[rows], right[rows], width)
            pair_ids = batch[rows].select(["left", "right"])
            yield pair_ids.append_column("overlap", overlap).append_column(
                "total", union_size
            )


def _sampling_strides(max_postings: int, sampling_threshold: int) -> list[int]:
    """Return sampling strides as descending powers of 16, ending at 1.

    The first is the smallest stride that reduces ``max_postings`` to at most the threshold.
    """
    strides = [1]
    while max_postings > strides[0] * sampling_threshold:
        strides.insert(0, 16 * strides[0])
    return strides


def _overlap_bound(other: Column) -> Column:
    """Return a bitmap-based upper bound on the overlap between a row's set and ``other``."""
    xor_lanes = (
        col("bitmap")[lane].bitwiseXOR(other.bitmap[lane])
        for lane in range(BITMAP_LANES)
    )
    return (col("n_shared") + other.n_shared - sum(map(bit_count, xor_lanes))) / 2


def _exact_duplicate_groups(sets: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, class_id)``, grouping identical non-empty sets by minimum id."""
    duplicate_groups = (
        sets.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    joined = salted_join(
        sets, duplicate_groups, ["fingerprint"], spread_by=["doc_id"], how="left"
    )
    return materialize(
        joined.select("doc_id", "size", coalesce("lowest", "doc_id").alias("class_id"))
    )


def _ceil_times(size: Column, ratio: Fraction) -> Column:
    scaled = size * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def choose_match_count(frequencies: Column, basic: Column, size: Column) -> Column:
    """Choose the k with the lowest estimated cost from the frequencies of a set's rarest tokens.

    The first ``basic`` tokens form the base prefix (k = 1). Probing a prefix scans one posting per
    occurrence of its tokens in other documents. At most 1/k as many candidates can match k times,
    and verifying each one costs a pass over the set's ``size`` tokens.
    """

    def find_best_k(other_counts: Column) -> Column:
        base_postings = aggregate(
            F.slice(other_counts, 1, basic), lit(0.0), lambda acc, n: acc + n
        )
        increments = concat(
            array(base_postings), F.slice(other_counts, basic + 1, size)
        )
        posting_counts = prefix_scan(increments, add, "double")
        costs = transform(posting_counts, lambda n, i: n + size * n / (i + 1))
        return let(costs, lambda values: array_position(values, array_min(values)))

    return let(
        transform(frequencies, lambda frequency: frequency - 1), find_best_k
    ).cast("int")


def _with_prefixes(sets: DataFrame, threshold: Fraction, max_matches: int) -> DataFrame:
    """Replace ``tokens`` with their count, the chosen k (``matches``) and its ``prefix``."""
    size = col("size")
    base_len = (F.size("tokens") - _ceil_times(size, threshold) + 1).cast("int")
    frequencies = transform(
        F.slice("tokens", 1, base_len + max_matches - 1), frequency_of
    )
    with_matches = sets.withColumn(
        "matches", choose_match_count(frequencies, base_len, size.cast("int"))
    )
    prefix = F.slice("tokens", 1, base_len + col("matches") - 1)
    return with_matches.withColumns(
        {"prefix": prefix, "n_shared": F.size("tokens")}
    ).drop("tokens")
