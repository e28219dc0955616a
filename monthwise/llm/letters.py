"""Index equal-length words by letter-count vector to find pairs at edit distance 1."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from monthwise.llm.batches import (
    slices_by_weight,
    lengths_to_offsets,
    concat_ranges,
    scramble,
)
from monthwise.llm.kdtree import KdTree

LETTERS_AT_ONCE = 1 << 20


def code_points(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    encoded = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32).reshape(len(words), -1)


class Spellings:
    """Index of distinct, equal-length words over a sorted ``alphabet`` of code points.

    ``letters`` encodes each word as indices into the alphabet. ``vectors`` holds the distinct
    letter-count vectors, so anagrams share an entry.
    """

    def __init__(self, words: pa.Array, alphabet: np.ndarray) -> None:
        self.words = words
        self.letters = np.searchsorted(alphabet, code_points(words)).astype(np.int32)
        self.length = self.letters.shape[1]
        counts = np.zeros(
            (len(words), len(alphabet)), np.min_scalar_type(-self.length - 1)
        )
        np.add.at(counts, (np.arange(len(words))[:, None], self.letters), 1)
        as_bytes = counts.view(f"V{counts.strides[0]}").ravel()
        _, first_indices, word_to_vector = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        self.vectors = counts[first_indices]
        self._by_vector = np.argsort(word_to_vector, kind="stable")
        self._n_anagrams = np.bincount(word_to_vector)
        self._first_anagram = lengths_to_offsets(self._n_anagrams)

    def with_vectors(
        self, vector_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand vectors to their words, in batches of (word ids, indices into ``vector_ids``)."""
        sizes = self._n_anagrams[vector_ids]
        for chunk in slices_by_weight(sizes * self.length, LETTERS_AT_ONCE):
            word_ids = self._by_vector[
                concat_ranges(self._first_anagram[vector_ids[chunk]], sizes[chunk])
            ]
            yield word_ids, np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])

    def near(self, queries: "Spellings") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query word ids, indexed word ids) for pairs at edit distance 1.

        Query words must be the same length as the indexed words or one letter longer. Substitutions
        are symmetric, so a pair is emitted only when the new letter sorts after the old one.
        """
        is_substitution = queries.length == self.length
        for query_ids, neighbor_ids in self._tree.within(
            queries.vectors, fewer=1, more=int(is_substitution)
        ):
            deltas = queries.vectors[query_ids] - self.vectors[neighbor_ids]
            removed, added = deltas.argmax(axis=1), deltas.argmin(axis=1)
            if is_substitution:
                query_ids, removed, added = (
                    values[removed < added] for values in (query_ids, removed, added)
                )
            for word_ids, idx in queries.with_vectors(query_ids):
                yield self._in_order(
                    queries,
                    word_ids,
                    removed[idx],
                    added[idx] if is_substitution else None,
                )

    def _in_order(
        self,
        queries: "Spellings",
        word_ids: np.ndarray,
        removed: np.ndarray,
        added: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify letter order by hash lookup, avoiding a comparison with every anagram.

        The count vectors identify the removed and added letters. The edit is applied at each
        occurrence of the removed letter, and the result is compared only with indexed words that
        have the same hash.
        """
        letters = queries.letters[word_ids]
        edit_mask = letters == removed[:, None]
        if added is None:
            # Deleting any letter in a run of repeats gives the same word, so try only the first.
            edit_mask[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        row, pos = np.nonzero(edit_mask)
        word_ids = word_ids[row]
        if added is None:
            probe_hashes = queries._hashes_without[word_ids, pos]
        else:
            probe_hashes = (
                queries._hashes[word_ids]
                - _positional_hash(removed[row], pos)
                + _positional_hash(added[row], pos)
            )
        order, hashes = self._sorted_hashes
        starts = np.searchsorted(hashes, probe_hashes)
        hits = np.flatnonzero(hashes.take(starts, mode="clip") == probe_hashes)
        n_candidates = (
            np.searchsorted(hashes, probe_hashes[hits], "right") - starts[hits]
        )
        hits, candidate_ids = (
            np.repeat(hits, n_candidates),
            order[concat_ranges(starts[hits], n_candidates)],
        )

        edited = letters[row[hits]]
        positions = np.arange(self.length)
        if added is None:
            edited = np.where(
                positions < pos[hits, None], edited[:, :-1], edited[:, 1:]
            )
        else:
            edited = np.where(
                positions == pos[hits, None], added[row[hits], None], edited
            )
        is_equal = (edited == self.letters[candidate_ids]).all(axis=1)
        return word_ids[hits[is_equal]], candidate_ids[is_equal]

    @cached_property
    def _tree(self) -> KdTree:
        return KdTree(self.vectors, self.vectors)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return _positional_hash(self.letters, np.arange(self.length)).sum(axis=1)

    @cached_property
    def _sorted_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self._hashes)
        return order, self._hashes[order]

    @cached_property
    def _hashes_without(self) -> np.ndarray:
        """Hashes of each word's single-letter deletions, with later letters shifted left by one."""
        unshifted, shifted = (
            _positional_hash(self.letters, np.arange(self.length) - shift)
            for shift in (0, 1)
        )
        suffix_hashes = shifted.sum(axis=1, keepdims=True) - shifted.cumsum(axis=1)
        return unshifted.cumsum(axis=1) - unshifted + suffix_hashes


def _positional_hash(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the contribution of each (letter, position) pair to the additive word hash."""
    return scramble((positions << 21 | letters).astype(np.uint64))
