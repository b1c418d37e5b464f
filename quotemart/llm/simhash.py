"""Sliding-window SimHash fingerprints and an index for exact Hamming distance search."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np

from quotemart.llm.words import concat_ranges, prefix_sums

MAX_WEIGHT = 4
# Votes use 16-bit counters packed four per uint64. A longer window could overflow them.
MAX_WINDOW = 0xFFFF // (2 * MAX_WEIGHT)
NUM_BLOCKS = 4

_BLOCK_VALUES = 1 << 16
# Windows are summed in batches that fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2048
# Lookup table from (weight, hash byte) to the votes of its eight bits, offset to be non-negative.
_SIGNS = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)).astype(np.int16) - 1
_VOTES = (MAX_WEIGHT + np.outer(np.arange(MAX_WEIGHT + 1), _SIGNS)).astype(np.uint16)
_VOTES = _VOTES.reshape(-1, 8).view(np.uint64)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the 64-bit SimHash of every sliding window of words, keyed by window size.

    Each word casts a weighted vote on every bit, with weights up to ``MAX_WEIGHT``. Prefix sums of
    the votes are computed once, so each window costs one subtraction regardless of its size.
    """
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        batch = slice(
            start, start + _WINDOW_BATCH_SIZE + max(window_sizes, default=1) - 1
        )
        vote_indices = hashes[batch].view(np.uint8) + np.repeat(
            weights[batch].astype(np.intp) << 8, 8
        )
        votes = _VOTES.take(vote_indices, axis=0).reshape(-1, 16)
        cum_votes = np.zeros((len(votes) + 1, 16), np.uint64)
        np.cumsum(votes, axis=0, out=cum_votes[1:])
        for size, output in fingerprints.items():
            batch_output = output[start : start + _WINDOW_BATCH_SIZE]
            window_votes = (
                (
                    cum_votes[size : size + len(batch_output)]
                    - cum_votes[: len(batch_output)]
                )
                .ravel()
                .view(np.uint16)
            )
            batch_output[:] = np.packbits(window_votes > MAX_WEIGHT * size).view(
                np.uint64
            )
    return fingerprints


class HammingIndex:
    """Finds all fingerprints within a Hamming radius using multi-index hashing (Norouzi et al.).

    Two fingerprints that differ by at most ``radius`` bits have at least one block that differs by
    at most ``radius // NUM_BLOCKS`` bits. Each block is indexed under every value within that
    distance, so a query needs only an exact lookup of each of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius // NUM_BLOCKS]
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, prefix_sums(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all matches. Pairs may repeat."""
        matches = [np.empty((2, 0), np.int64)]
        for keys, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self.tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            buckets = keys[hits].astype(np.intp)
            starts = offsets[buckets]
            counts = offsets[buckets + 1] - starts
            batch_size = max(len(hits) * _BLOCK_VALUES // (int(counts.sum()) + 1), 1)
            for batch in (
                slice(i, i + batch_size) for i in range(0, len(hits), batch_size)
            ):
                query_ids = np.repeat(hits[batch], counts[batch])
                candidate_ids = entries[concat_ranges(starts[batch], counts[batch])]
                distances = np.bitwise_count(
                    queries[query_ids] ^ self.fingerprints.take(candidate_ids)
                )
                within_radius = np.flatnonzero(distances <= self.radius)
                matches.append(
                    np.stack([query_ids[within_radius], candidate_ids[within_radius]])
                )
        return tuple(np.concatenate(matches, axis=1))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
