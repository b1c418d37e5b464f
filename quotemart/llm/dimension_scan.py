"""Inverted list search with block-wise dimension pruning (Gao and Long, "ADSampling", 2023).

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D - d)/2). After each block, a hypothesis test prunes candidates that are unlikely to
enter the query's top k. Distances are computed between unit vectors and, together with the two
norms, determine the inner product. The remaining candidates are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Query-member pairs are processed in square tiles of this size.
_TILE_SIZE = 256
# Above this fraction of unpruned pairs in a tile, a matrix product is faster than gathering them.
_DENSE_SHARE = 0.05
# Target maximum number of elements in a temporary array.
_MAX_BUFFER_ELEMENTS = 1 << 20
# Prevents rounding error from pruning a candidate that ties with the k-th best.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def l2_normalise(values: np.ndarray) -> np.ndarray:
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def assign_to_centroids(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        values, len(values) * len(centroids) // _MAX_BUFFER_ELEMENTS + 1
    )
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def fit_centroids(
    sample: np.ndarray, num_lists: int, num_iterations: int = 10
) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows of ``sample`` (assumed shuffled)."""
    sample = l2_normalise(sample)
    centroids = sample[:num_lists].copy()
    for _ in range(num_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, assign_to_centroids(sample, centroids), sample)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = l2_normalise(sums[non_empty])
    return centroids


@dataclass(frozen=True)
class InvertedLists:
    """IVF list centroids and sizes. A query probes ``probes`` lists, or more to reach k rows."""

    centroids: np.ndarray
    sizes: np.ndarray
    probes: int

    def probed(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a boolean (query, list) mask of the lists that each query probes."""
        probe_mask = np.empty((len(queries), len(self.sizes)), bool)
        chunk_size = _MAX_BUFFER_ELEMENTS // len(self.sizes) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            order = np.argsort(-(queries[chunk] @ self.centroids.T), axis=1)
            rows_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
            should_probe = (np.arange(len(self.sizes)) < self.probes) | (
                rows_before <= k
            )
            np.put_along_axis(probe_mask[chunk], order, should_probe, axis=1)
        return probe_mask


class TopK:
    """Running top-k scores for each query. Ties go to the lower id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = scores >= self.scores[query_idx, -1]
        updated_idx = np.unique(query_idx[qualifies])
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(updated_idx, k), query_idx[qualifies])
        ids = np.append(self.ids[updated_idx], ids[qualifies])
        scores = np.append(self.scores[updated_idx], scores[qualifies])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_idx], scores[top_idx]


class DimensionScan:
    """Top-k search using a random rotation and per-block pruning tests.

    Each test prunes a true neighbour with probability at most ``error_rate``.
    """

    def __init__(
        self, dimensions: int, block_dimensions: int, error_rate: float, seed: int
    ):
        gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        self.rotation = np.linalg.qr(gaussian).Q
        self.block_ends = list(range(block_dimensions, dimensions, block_dimensions))
        self.critical_shares = [
            _beta_quantile(block_end / 2, (dimensions - block_end) / 2, 1 - error_rate)
            for block_end in self.block_ends
        ]

    def search(
        self,
        queries: Vectors,
        probe_mask: np.ndarray,
        members: Vectors,
        list_ids: np.ndarray,
        k: int,
    ) -> TopK:
        """Return each query's top-k members from its probed lists, excluding self-matches."""
        top_k = TopK(len(queries.ids), k)
        query_norms, query_blocks = self._column_blocks(queries.values)
        for list_id in np.unique(list_ids):
            for member_idx in _split_into_tiles(np.flatnonzero(list_ids == list_id)):
                member_norms, member_blocks = self._column_blocks(
                    members.values[member_idx]
                )
                for query_idx in _split_into_tiles(
                    np.flatnonzero(probe_mask[:, list_id])
                ):
                    min_cosines = top_k.scores[query_idx, -1:] / np.outer(
                        query_norms[query_idx], member_norms
                    )
                    tile_blocks = [block[query_idx] for block in query_blocks]
                    rows, cols = self.survivors(
                        tile_blocks,
                        member_blocks,
                        2 - 2 * min_cosines + _ROUNDING_TOLERANCE,
                    )
                    _score_exactly(
                        queries, query_idx[rows], members, member_idx[cols], top_k
                    )
        return top_k

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        member_blocks: list[np.ndarray],
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, member) index pairs that pass every squared-distance pruning test."""
        partial_dist = np.zeros_like(thresholds)
        is_active = thresholds >= 0
        for query_block, member_block, fraction in zip(
            query_blocks, member_blocks, self.critical_shares
        ):
            if is_active.mean() > _DENSE_SHARE:
                partial_dist += np.add.outer(
                    (query_block**2).sum(axis=1), (member_block**2).sum(axis=1)
                )
                partial_dist -= 2 * query_block @ member_block.T
            else:
                rows, cols = np.nonzero(is_active)
                partial_dist[rows, cols] += (
                    (query_block[rows] - member_block[cols]) ** 2
                ).sum(axis=1)
            is_active &= partial_dist <= fraction * thresholds
        return np.nonzero(is_active)

    def _column_blocks(self, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        blocks = np.split(l2_normalise(values) @ self.rotation, self.block_ends, axis=1)
        return np.linalg.norm(values, axis=1), [
            np.ascontiguousarray(block) for block in blocks
        ]


def _score_exactly(
    queries: Vectors,
    query_idx: np.ndarray,
    members: Vectors,
    member_idx: np.ndarray,
    top_k: TopK,
) -> None:
    not_self = queries.ids[query_idx] != members.ids[member_idx]
    num_chunks = len(query_idx) * queries.values.shape[1] // _MAX_BUFFER_ELEMENTS + 1
    for query_chunk, member_chunk in zip(
        np.array_split(query_idx[not_self], num_chunks),
        np.array_split(member_idx[not_self], num_chunks),
    ):
        scores = (queries.values[query_chunk] * members.values[member_chunk]).sum(
            axis=1
        )
        top_k.offer(query_chunk, members.ids[member_chunk], scores)


def _split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _TILE_SIZE]
        for start in range(0, len(indices), _TILE_SIZE)
    ]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Compute a Beta(a, b) quantile numerically, using x = sin^2(angle) to avoid singularities."""
    angles = (np.arange(4096) + 0.5) * np.pi / 8192
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cum_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            (np.searchsorted(cum_mass, probability * cum_mass[-1]) + 1) * np.pi / 8192
        )
        ** 2
    )
