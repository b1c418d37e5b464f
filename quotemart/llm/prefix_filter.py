"""Executor-side parts of the Jaccard join: the global shingle ordering and the per-tile join.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quotemart.llm.words import (
    LOWER_ASCII,
    RaggedArray,
    concat_ranges,
    shingles,
    split_words,
    encode_utf8,
)

SUFFIX_PARTS = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if their shingle sets have a Jaccard index of at least ``threshold``.

    All bounds use integer arithmetic, so a pair exactly at the threshold is never lost to rounding.
    """

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> RaggedArray:
        word_hashes = split_words(encode_utf8(texts), LOWER_ASCII).hashes()
        return shingles(word_hashes, self.shingle_words).distinct()

    def smallest_partner(self, size):
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def needed_overlap(self, size, other_size):
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def prefix_length(self, size):
        """Return the length of the prefix that must contain any match's first common shingle."""
        return np.minimum(size - self.smallest_partner(size) + 1, size)

    def reach(self, size, position):
        """Return the maximum size of a matching set that shares no shingle before ``position``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size - position) * (numerator + denominator) // numerator - size


def frequency_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingle hashes to frequency table buckets. ``num_buckets`` must be a power of two."""
    return (hashes & np.uint64(num_buckets - 1)).view(np.int64)


def sort_by_frequency(sets: RaggedArray, levels: np.ndarray) -> RaggedArray:
    """Reorder each hash-sorted set by (frequency level, hash), an ordering shared by all texts."""
    shingle_levels = levels[frequency_bucket(sets.values, len(levels))]
    rows = sets.rows().astype(np.min_scalar_type(len(sets.bounds)))
    return RaggedArray(sets.values[np.lexsort((shingle_levels, rows))], sets.bounds)


class Tile:
    """A bounded block of sets in rarest-first order, with an inverted index of prefix shingles."""

    def __init__(
        self, sets: RaggedArray, levels: np.ndarray, similarity: JaccardSimilarity
    ):
        self.similarity = similarity
        self.sets = sort_by_frequency(sets, levels)
        self.sizes = sets.sizes
        self.firsts = sets.bounds[:-1]
        rows = sets.rows()

        # Renumber shingles by rank so that ``keys`` is sorted across the whole tile.
        distinct, inverse, counts = np.unique(
            self.sets.values, return_inverse=True, return_counts=True
        )
        rarity_order = np.argsort(
            levels[frequency_bucket(distinct, len(levels))], kind="stable"
        )
        distinct_ranks = np.empty_like(rarity_order)
        distinct_ranks[rarity_order] = np.arange(len(distinct))
        self.ranks = distinct_ranks[inverse]
        self.stride = len(distinct)
        self.keys = rows * self.stride + self.ranks

        prefix_indices = concat_ranges(
            self.firsts, similarity.prefix_length(self.sizes)
        )
        self.postings = prefix_indices[np.argsort(self.ranks[prefix_indices])]
        self.posting_ranks, self.posting_rows = (
            self.ranks[self.postings],
            rows[self.postings],
        )

        is_shared = counts[inverse] > 1
        bit_index = (np.cumsum(counts > 1)[inverse[is_shared]] - 1).astype(np.uint64)
        self.bits = np.zeros(
            (len(self.sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        word_index = rows[is_shared] * self.bits.shape[1] + (bit_index // 64).view(
            np.int64
        )
        np.add.at(self.bits.ravel(), word_index, np.uint64(1) << bit_index % 64)

    def larger_partners(
        self, row: int, is_eligible: np.ndarray, owned_shingles: np.ndarray
    ) -> np.ndarray:
        """Return the eligible sets that match ``row`` and are larger, or equal in size and later.

        Only pairs whose first common shingle is in ``owned_shingles`` are verified here.
        """
        size = self.sizes[row]
        is_larger = self.sizes + (np.arange(len(self.sizes)) > row) > size
        is_eligible = (
            is_eligible
            & is_larger
            & (self.similarity.smallest_partner(self.sizes) <= size)
        )
        if not is_eligible.any():
            return np.flatnonzero(is_eligible)
        candidates, probe_pos, candidate_pos = self._first_common(row)
        keep = is_eligible[candidates] & (
            self.sizes[candidates] <= self.similarity.reach(size, probe_pos)
        )
        keep &= size <= self.similarity.reach(self.sizes[candidates], candidate_pos)
        keep[keep] = np.isin(self.sets.of(row)[probe_pos[keep]], owned_shingles)
        if not keep.any():
            return candidates[keep]
        return self._verified(
            row, candidates[keep], probe_pos[keep], candidate_pos[keep]
        )

    def _first_common(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the sets that share a prefix shingle with ``row``.

        Returns those sets and the position of the first common shingle on each side. ``row`` is the
        smaller set of each pair, so only about the first half of its prefix needs to be probed.
        """
        size, offset = self.sizes[row], self.firsts[row]
        probe_length = min(size - self.similarity.needed_overlap(size, size) + 1, size)
        probes = self.ranks[offset : offset + probe_length]
        starts = np.searchsorted(self.posting_ranks, probes)
        counts = np.searchsorted(self.posting_ranks, probes, side="right") - starts
        hits = concat_ranges(starts, counts)
        first_hit = np.full(len(self.sizes), len(self.postings))
        np.minimum.at(first_hit, self.posting_rows[hits], hits)
        candidates = np.flatnonzero(first_hit < len(self.postings))
        probe_pos = np.searchsorted(probes, self.posting_ranks[first_hit[candidates]])
        return (
            candidates,
            probe_pos,
            self.postings[first_hit[candidates]] - self.firsts[candidates],
        )

    def _verified(
        self,
        row: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        min_overlap = self.similarity.needed_overlap(
            self.sizes[row], self.sizes[candidates]
        )
        passes_filter = (
            self._suffix_bound(row, candidates, probe_pos, candidate_pos) >= min_overlap
        )
        candidates = candidates[passes_filter]
        min_overlap = min_overlap[passes_filter]
        overlap = np.bitwise_count(self.bits[candidates] & self.bits[row]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[overlap >= min_overlap]

    def _suffix_bound(
        self,
        row: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the overlap by splitting both suffixes at the same pivots.

        The overlap of two corresponding parts is at most the length of the shorter one.
        """
        size = self.sizes[row]
        pivots = np.arange(
            self.similarity.prefix_length(size), size, size // SUFFIX_PARTS + 1
        )
        pivot_keys = (
            candidates[:, None] * self.stride + self.ranks[self.firsts[row] + pivots]
        )
        splits = np.searchsorted(self.keys, pivot_keys) - self.firsts[candidates, None]
        candidate_lengths = np.diff(
            splits, prepend=candidate_pos[:, None], append=self.sizes[candidates, None]
        )
        probe_lengths = np.diff(
            np.broadcast_to(pivots, splits.shape),
            prepend=probe_pos[:, None],
            append=size,
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)
