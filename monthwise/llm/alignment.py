"""Approximate multi-pattern search in a batch of texts: a q-gram filter, then banded alignment.

By the q-gram lemma, a pattern of m characters that occurs with at most k edits retains at least
m + 1 - q (k + 1) of its q-grams, and they lie on k + 1 adjacent diagonals. Counting hits in
overlapping diagonal bands therefore has no false negatives. The filter follows Rasmussen, Stoye
and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).

The lemma is applied twice. First, only a pattern's m // q disjoint q-grams are indexed, which
greatly reduces the hit count: an edit changes at most one of them, so all but k must hit a band.
Two common words can reach that threshold, so each candidate band is then checked against the lemma
using all of the pattern's short q-grams before it is aligned.
"""

from collections.abc import Callable, Hashable, Iterator
from typing import NamedTuple

import numpy as np

from monthwise.llm.batches import (
    slices_by_weight,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

HITS_AT_ONCE = 1 << 20
REGIONS_AT_ONCE = 4096
NO_CHARACTER = 0xFFFFFFFF
SHORT_Q, SHORT_HASH_BITS = 3, 11
# Regions per batch, sized so that their short q-gram lookup tables fit in the CPU cache.
TABLES_AT_ONCE = 256


class Matches(NamedTuple):
    """The pattern id, ``[start, end)`` span and edit distance of each match."""

    pattern: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class PatternIndex:
    """An inverted q-gram index of patterns, given as ranges of ``code_points`` with edit budgets.

    Each budget must be small enough for the lemma to guarantee at least one intact q-gram. Patterns
    are contiguous unless ``starts`` is given. Patterns that overlap and start a multiple of q apart
    are merged into one span (a *stretch*), whose q-grams are indexed only once.
    """

    def __init__(
        self,
        code_points: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        q: int,
        starts: np.ndarray | None = None,
    ) -> None:
        self.points = code_points
        self.lengths = lengths
        self.budgets = budgets
        self.q = q
        self.starts = lengths_to_offsets(lengths)[:-1] if starts is None else starts
        self.needed = lengths // q - budgets
        # Bands are two cells wide with a stride of one cell, so every match fits within some band.
        self.cell_bits = int(budgets.max()).bit_length()
        # No band spans this many characters without a hit. This is also the padding between texts.
        self.reach = int(lengths.max()) + (4 << self.cell_bits)

        # Give each remainder modulo q its own position range, so only q-aligned patterns overlap.
        self.places = self.starts + self.starts % q * len(code_points)
        self.by_start = np.argsort(self.places, kind="stable")
        self.sorted_starts = self.places[self.by_start]
        self.ends_so_far = np.maximum.accumulate((self.places + lengths)[self.by_start])
        run_starts = np.flatnonzero(
            self.sorted_starts >= np.append(0, self.ends_so_far[:-1])
        )
        self.stretch_needs = np.minimum.reduceat(self.needed[self.by_start], run_starts)
        self.stretch_starts = self.sorted_starts[run_starts]
        n_grams = (
            np.maximum.reduceat(self.ends_so_far, run_starts) - self.stretch_starts
        ) // q
        stretch_ids = lengths_to_segment_ids(n_grams)
        offsets = concat_ranges(0, n_grams) * q

        self.short_grams = _short_qgram_hashes(code_points)
        hashes = _hashes(code_points, q)[
            self.stretch_starts[stretch_ids] % len(code_points) + offsets
        ]
        self.slot_bits = int(np.clip(len(hashes).bit_length() + 5, 10, 24))
        slots = self._slots(hashes)
        order = np.argsort(slots)
        self.stretches = stretch_ids[order].astype(np.int32)
        self.offsets = offsets[order].astype(np.int32)
        run_starts = np.flatnonzero(run_start_mask(slots[order]))
        self.list_starts = np.concatenate([[0], run_starts, [len(slots)]])
        self.list_of_slot = np.zeros(1 << self.slot_bits, np.int32)
        self.list_of_slot[slots[order][run_starts]] = np.arange(1, len(run_starts) + 1)

    def search(self, text: np.ndarray) -> Matches:
        """Return the best alignment in each band, if it is within the pattern's edit budget.

        ``text`` must end with ``reach`` copies of ``NO_CHARACTER``. Reads before the start of the
        text wrap around to this padding.
        """
        regions = np.hstack([np.zeros((2, 0), np.int64), *self._regions(text)])
        candidates, canonical_idx = self._distinct_regions(text, *regions)
        if self.q > SHORT_Q:
            candidates = candidates[
                self._have_short_grams(text, *regions[:, candidates])
            ]
        alignments = np.full((3, len(canonical_idx)), -1)
        for batch_start in range(0, len(candidates), REGIONS_AT_ONCE):
            batch = candidates[batch_start : batch_start + REGIONS_AT_ONCE]
            alignments[:, batch] = self._align(text, *regions[:, batch])
        (patterns, diagonals), (start, end, edits) = (
            regions,
            alignments[:, canonical_idx],
        )
        matches = np.stack([patterns, diagonals + start, diagonals + end, edits])
        return Matches(*matches[:, edits >= 0])

    def _distinct_regions(
        self, text: np.ndarray, patterns: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate regions by pattern and text content.

        Returns the indices of the distinct regions, and the index of each region's first
        occurrence. A periodic pattern, such as a run of zeros, hits every band of a similar text.
        Those bands are duplicates, so they are verified only once.
        """
        margin = int(self.budgets.max())
        padded = np.append(text[-self.reach :], text)

        def get_pattern_key(pattern: int) -> Hashable:
            code_points = self.points[self.starts[pattern] :][: self.lengths[pattern]]
            return self.budgets[pattern], code_points.tobytes()

        def get_text_key(diagonal: int) -> Hashable:
            return padded[self.reach + diagonal - margin :][: self.reach].tobytes()

        dedup_keys = _equivalence_class_ids(
            patterns, get_pattern_key
        ) << 32 | _equivalence_class_ids(diagonals, get_text_key)
        _, first_idx, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        return first_idx, first_idx[inverse]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint32(32 - self.slot_bits)

    def _regions(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pattern ids and lowest diagonals of the bands that reach the hit threshold."""
        posting_ids = self.list_of_slot.take(self._slots(_hashes(text, self.q)))
        positions = np.flatnonzero(posting_ids)
        positions = positions[text[positions] != NO_CHARACTER]
        first_hit = self.list_starts[posting_ids[positions]]
        n_hits = self.list_starts[posting_ids[positions] + 1] - first_hit
        for batch in slices_by_weight(n_hits, HITS_AT_ONCE):
            # Extend each batch to the end of the bands that start in it.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self.reach),
            )
            hits = concat_ranges(first_hit[batch], n_hits[batch])
            origin = positions[batch.start]
            rel_positions = np.repeat(
                (positions[batch] - origin).astype(np.int32), n_hits[batch]
            )
            stretch_ids = self.stretches.take(hits)
            offsets = self.offsets.take(hits)
            # A stretch includes all its patterns' hits, so one coarse pass prunes most candidates.
            coarse_bands = _DiagonalBands(
                stretch_ids, rel_positions - offsets, self.stretch_needs, self.cell_bits
            )
            if len(coarse_bands.full):
                candidates = coarse_bands.hits_in_full()
                index_positions = (
                    self.stretch_starts[stretch_ids[candidates]] + offsets[candidates]
                )
                yield from self._pattern_bands(
                    origin + rel_positions[candidates], index_positions
                )

    def _pattern_bands(
        self, text_positions: np.ndarray, index_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count hits per pattern from their text and index positions, and yield candidate bands."""
        first = np.searchsorted(self.ends_so_far, index_positions + self.q)
        n_candidates = np.maximum(
            np.searchsorted(self.sorted_starts, index_positions, "right") - first, 0
        )
        patterns = self.by_start[concat_ranges(first, n_candidates)]
        hit_idx = lengths_to_segment_ids(n_candidates)
        offsets = index_positions[hit_idx] - self.places[patterns]
        in_bounds = offsets + self.q <= self.lengths[patterns]
        if in_bounds.any():
            diagonals = (text_positions[hit_idx] - offsets)[in_bounds]
            yield _DiagonalBands(
                patterns[in_bounds], diagonals, self.needed, self.cell_bits
            ).corners()

    def _have_short_grams(
        self, text: np.ndarray, patterns: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return a mask of regions missing no more short q-grams than their edit budget allows."""
        text_hashes = _short_qgram_hashes(text)
        passes = np.zeros(len(patterns), bool)
        by_length = np.argsort(self.lengths[patterns], kind="stable")
        for batch_start in range(0, len(patterns), TABLES_AT_ONCE):
            regions = by_length[batch_start : batch_start + TABLES_AT_ONCE]
            batch_patterns = patterns[regions]
            lengths = self.lengths[batch_patterns]
            budgets = self.budgets[batch_patterns]
            width = (2 << self.cell_bits) + 2 * budgets.max() + lengths.max()
            origins = diagonals[regions] - budgets
            region_hashes = text_hashes.take(
                origins[:, None] + np.arange(width), mode="clip"
            )
            table_offsets = np.arange(len(regions))[:, None] << SHORT_HASH_BITS
            is_absent = np.ones(len(regions) << SHORT_HASH_BITS, bool)
            is_absent[table_offsets + region_hashes] = False

            offsets = np.arange(lengths.max() - SHORT_Q + 1)
            pattern_hashes = self.short_grams.take(
                self.starts[batch_patterns, None] + offsets, mode="clip"
            )
            missing = is_absent.take(table_offsets + pattern_hashes) & (
                offsets + SHORT_Q <= lengths[:, None]
            )
            passes[regions] = np.count_nonzero(missing, axis=1) <= SHORT_Q * budgets
        return passes

    def _align(
        self, text: np.ndarray, patterns: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute banded semi-global edit distances row by row, vectorized across regions.

        Returns each region's start and end, relative to its diagonal, and its edit distance, or -1
        if there is no match. Each DP cell stores ``edits * width + start_diagonal``, where
        ``start_diagonal`` is the diagonal within the band on which its path began.
        """
        margin = int(self.budgets[patterns].max())
        width = (2 << self.cell_bits) + 2 * margin
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        origins = diagonals - margin
        dp = np.repeat(band_offsets, len(patterns), axis=1)
        alignments = np.full((3, len(patterns)), -1)
        regions = np.arange(len(patterns))
        row = 0
        text_window = text.take(origins + band_offsets, mode="wrap")
        while len(patterns):
            next_dp = dp + (
                text_window != self.points[self.starts[patterns] + row]
            ) * np.int32(width)
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            # Power-of-two shifts combine to cover every run of insertions within the edit budget.
            for shift in (1 << power for power in range(margin.bit_length())):
                np.minimum(
                    next_dp[shift:],
                    next_dp[:-shift] + shift * width,
                    out=next_dp[shift:],
                )
            text_window = np.vstack(
                [text_window[1:], text.take(origins + row + width, mode="wrap")]
            )
            dp, row = next_dp, row + 1

            edits, start_diagonal = np.divmod(dp.min(axis=0), width)
            within_budget = edits <= self.budgets[patterns]
            done = within_budget & (self.lengths[patterns] == row)
            if done.any():
                ends = row + dp.argmin(axis=0) - margin
                alignments[:, regions[done]] = np.stack(
                    [start_diagonal - margin, ends, edits]
                )[:, done]
            active = within_budget & ~done
            if not active.all():
                patterns = patterns[active]
                origins = origins[active]
                regions = regions[active]
                dp = dp.compress(active, axis=1)
                text_window = text_window.compress(active, axis=1)
        return alignments


def _equivalence_class_ids(
    values: np.ndarray, read: Callable[[int], Hashable]
) -> np.ndarray:
    """Assign each value an integer id, shared by all values with the same ``read(value)`` key."""
    (distinct, inverse), id_by_key = np.unique(values, return_inverse=True), {}
    class_ids = [
        id_by_key.setdefault(read(value), len(id_by_key)) for value in distinct.tolist()
    ]
    return np.array(class_ids, np.int64)[inverse]


def _hashes(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram. Collisions only add false positives, which alignment then rejects."""
    n_grams = max(len(code_points) - q + 1, 0)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _short_qgram_hashes(code_points: np.ndarray) -> np.ndarray:
    return (_hashes(code_points, SHORT_Q) >> np.uint32(32 - SHORT_HASH_BITS)).astype(
        np.uint16
    )


class _DiagonalBands:
    """Hit counts in overlapping diagonal bands, grouped by pattern or stretch.

    ``full`` holds the bands that reach their group's ``min_hits`` threshold.
    """

    def __init__(
        self,
        group_ids: np.ndarray,
        diagonals: np.ndarray,
        min_hits: np.ndarray,
        cell_bits: int,
    ) -> None:
        cells = diagonals >> cell_bits
        # Each group has its own cell range, ending in an empty cell. Smaller dtypes sort faster.
        self._cell_bits = cell_bits
        self._lowest = int(cells.min())
        self._n_cells = int(cells.max()) - self._lowest + 2
        dtype = np.int32 if self._n_cells * (len(min_hits) + 1) < 1 << 31 else np.int64
        self._cells = group_ids.astype(dtype) * self._n_cells + (
            cells - self._lowest
        ).astype(dtype)
        sorted_cells = np.sort(self._cells)
        lookahead = sorted_cells[min_hits.min() - 1 :]
        candidates = sorted_cells[
            np.flatnonzero(lookahead - sorted_cells[: len(lookahead)] <= 1)
        ]
        candidates = candidates[run_start_mask(candidates)]
        hit_counts = np.searchsorted(sorted_cells, candidates + 2) - np.searchsorted(
            sorted_cells, candidates
        )
        self.full = candidates[hit_counts >= min_hits[candidates // self._n_cells]]

    def hits_in_full(self) -> np.ndarray:
        """Return the indices of hits in ``full`` bands.

        Cells are compared by their low bits only, so a few false positives may be included.
        """
        is_full = np.zeros(HITS_AT_ONCE, bool)
        is_full[self.full % HITS_AT_ONCE] = is_full[(self.full + 1) % HITS_AT_ONCE] = (
            True
        )
        return np.flatnonzero(is_full.take(self._cells % HITS_AT_ONCE))

    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group id and lowest diagonal of each ``full`` band."""
        group_ids, cells = np.divmod(self.full.astype(np.int64), self._n_cells)
        return group_ids, (cells + self._lowest) << self._cell_bits
