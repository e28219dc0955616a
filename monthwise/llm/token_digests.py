"""Compact digests of token alignments, for comparing the output of two runs."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.batches import slices_by_weight, to_list_array, lengths_to_offsets
from monthwise.llm.token_alignment import LINKS, AlignmentSummarizer

TOKENS_PER_BATCH = 1 << 18
# Separators after an id: within one side of a group, between its sides, and at the end of the group.
SEPARATORS = (",", "|", ";")


def serialize_groups(aligned: pa.RecordBatch, id_strings: pa.Array) -> pa.Array:
    """Serialize each row's groups as ``a1,a2|b1;a3|b2,b3;``.

    ``id_strings`` is a lookup table of every decimal id followed by each of the ``SEPARATORS``.
    """
    group_offsets = lengths_to_offsets(aligned["n_groups"].to_numpy())[:-1]
    sizes = [aligned[f"{side}_ids"].value_lengths().to_numpy() for side in "ab"]
    ids = np.concatenate([aligned[f"{side}_ids"].flatten().to_numpy() for side in "ab"])
    sort_keys = np.concatenate(
        [
            2
            * (
                aligned[f"{side}_groups"].flatten().to_numpy()
                + np.repeat(group_offsets, side_sizes)
            )
            + is_b
            for is_b, (side, side_sizes) in enumerate(zip("ab", sizes, strict=True))
        ]
    )
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    separator_indices = (np.diff(sort_keys, append=-1) != 0) * (1 + (sort_keys & 1))
    parts = id_strings.take(ids[order] * len(SEPARATORS) + separator_indices)
    return pc.binary_join(to_list_array(sum(sizes), parts), b"")


def _digest(aligned: pa.RecordBatch) -> pa.RecordBatch:
    n_a, n_b = (
        aligned[f"{side}_ids"].value_lengths().cast(pa.int64()) for side in "ab"
    )
    n_ids = 1 + max(
        pc.max(aligned[f"{side}_ids"].flatten()).as_py() or 0 for side in "ab"
    )
    ids, separator_indices = np.divmod(
        np.arange(n_ids * len(SEPARATORS)), len(SEPARATORS)
    )
    id_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()),
        pa.array(SEPARATORS).take(separator_indices),
        "",
    ).cast(pa.binary())
    digests = [
        hashlib.sha256(serialized[:-1]).hexdigest() if serialized else ""
        for row_slice in slices_by_weight(pc.add(n_a, n_b).to_numpy(), TOKENS_PER_BATCH)
        for serialized in serialize_groups(aligned[row_slice], id_strings).to_pylist()
    ]
    return pa.record_batch(
        {
            "doc_id": aligned["doc_id"],
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": aligned["n_groups"],
            "groups_sha256": pa.array(digests, pa.string()),
            "links": aligned["links"],
        }
    )


# Replaces the token lists with their lengths and the SHA-256 of the serialized groups, excluding
# the trailing ";". Rows without tokens get an empty string instead of a hash.
DIGEST_SUMMARIZER = AlignmentSummarizer(
    _digest,
    f"doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links {LINKS}",
)
