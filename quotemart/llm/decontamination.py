"""Detect verbatim and near-duplicate copies of benchmark items in documents.

Item-sized windows slide over every position of every document. A window is a candidate if its
SimHash is within a Hamming radius of an item's, and a leak if the exact weighted Jaccard similarity
of their shingles meets the threshold. The corpus is scanned and never shuffled.

Items of similar length share the window size of the shortest one, and longer items are indexed by
all their windows of that size. The cost per word therefore grows only logarithmically with the
range of item lengths, and a verbatim copy still always has an exact fingerprint match.

A partial or edited copy can meet the similarity threshold but fall outside the radius. So unless
the fingerprints find a verbatim copy, every window with enough shingle overlap is also verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    log2,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemart.llm.frames import document_id, exclude_by_ids
from quotemart.llm.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    window_fingerprints,
)
from quotemart.llm.words import (
    map_chunks,
    split_batches,
    splitmix64,
    split_normalised_words,
    concat_ranges,
    prefix_sums,
)
from quotemart.operators.frames import union_all
from quotemart.sources.scratch import materialize

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
# Candidates are verified in batches of about this many words.
_VERIFY_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and indexing options for leak detection.

    Editing one word in thirty flips about five fingerprint bits; editing three flips about nine.
    Items up to ``size_ratio`` times a window's length share that window size; 1 disables sharing.
    The benchmark is indexed in shards of about ``portion_bytes`` of text, one corpus scan each.
    An index takes up to 80 times the size of its text at radius 11, and 10 times at radius 7.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    radius: int = 11
    size_ratio: float = 1.25
    portion_bytes: int = 1 << 20


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair, with the best-matching passage.

    ``benchmark_df`` has an integer ``item_id`` and a ``text``. The result follows ``LEAK_SCHEMA``;
    word offsets are zero-based and end-exclusive, and case and punctuation are ignored.

    Null and empty texts never match, nor do items shorter than one shingle. Texts are never
    truncated, and ties go to the earliest passage. Duplicate documents are each reported, while
    duplicate items are reported once. A null ``doc_id`` is replaced by the surrogate key from
    ``document_id``. Either input may be empty, and other columns are ignored.
    """
    items_df = benchmark_df.select(col("item_id").cast("long"), "text").distinct()
    items_df = materialize(items_df, "benchmark")
    num_items, total_bytes = items_df.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    weights = _compute_idf_weights(items_df, num_items)
    texts_df = docs_df.select(document_id().alias("doc_id"), "text")
    num_shards = max(math.ceil((total_bytes or 0) / config.portion_bytes), 1)

    def find_shard_leaks(shard: int) -> DataFrame:
        in_shard = col("text").isNotNull() & (
            pmod(xxhash64(*items_df.columns), num_shards) == shard
        )
        index = _ItemIndex(items_df.where(in_shard).toArrow(), weights, config)
        return materialize(
            texts_df.mapInArrow(index.scan, from_arrow_schema(LEAK_SCHEMA)), "leaks"
        )

    return union_all(find_shard_leaks(shard) for shard in range(num_shards))


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents whose id is reported by ``find_leaks``, leaving other rows unchanged."""
    return exclude_by_ids(
        docs_df, find_leaks(docs_df, benchmark_df, config).select("doc_id")
    )


class _WeightedWords(NamedTuple):
    """Flattened word hashes and weights for a batch of texts. Text i starts at ``bounds[i]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Return the passage index, (passage, shingle) hash key and weight of every shingle."""
        counts = np.maximum(ends - starts - width + 1, 0)
        passages = np.repeat(np.arange(len(starts)), counts)
        positions = concat_ranges(starts, counts)
        keys = splitmix64(passages.view(np.uint64))
        weights = np.zeros(len(positions))
        for offset in range(width):
            keys = splitmix64(keys + self.hashes[positions + offset])
            weights += self.weights[positions + offset]
        return passages, keys, weights

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` words, including those that span two texts."""
        keys = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            keys = splitmix64(keys + self.hashes[offset : offset + len(keys)])
        return keys


class _WordWeights:
    """Word weight lookup. Common words are down-weighted; all others get ``MAX_WEIGHT``."""

    def __init__(self, common_weights: dict[int, int]):
        self.words = np.array(list(common_weights), np.int64).view(np.uint64)
        self.weights = np.array([*common_weights.values(), MAX_WEIGHT], np.uint8)

    def weigh(self, texts: pa.Array) -> _WeightedWords:
        hashes, bounds = split_normalised_words(texts).hashes()
        weights = self.weights[pd.Index(self.words).get_indexer(hashes)]
        return _WeightedWords(hashes, weights, bounds)


def _compute_idf_weights(items_df: DataFrame, num_items: int) -> _WordWeights:
    """Compute inverse document frequency (IDF) weights, in bits, over the benchmark items.

    Only words below ``MAX_WEIGHT`` are collected, which is at most eight items' worth of words.
    """

    @arrow_udf("array<long>")
    def distinct_word_hashes(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: split_normalised_words(chunk).hashes().distinct().to_arrow(),
            texts,
        )

    idf = ceil(log2((num_items + 2**MAX_WEIGHT) / count("*")))
    words_df = items_df.select(explode(distinct_word_hashes("text")).alias("word"))
    common_df = (
        words_df.groupBy("word")
        .agg(idf.alias("weight"))
        .where(col("weight") < MAX_WEIGHT)
    )
    return _WordWeights(dict(common_df.collect()))


class _OverlapFilter:
    """Inverted shingle index that finds every window that could reach ``min_similarity``.

    Such a window must contain at least that fraction of an item's total shingle weight. The most
    frequent shingles, up to half of the required weight, are assumed present and not indexed.
    """

    def __init__(self, items: _WeightedWords, config: MatchConfig):
        self.width = config.shingle_words
        self.lengths = np.diff(items.bounds)
        item_idx, _, weights = items.shingles(
            items.bounds[:-1], items.bounds[1:], self.width
        )
        counts = np.bincount(item_idx, minlength=len(self.lengths))
        shingle_ids, keys = pd.factorize(
            items.sliding(self.width)[concat_ranges(items.bounds[:-1], counts)]
        )
        min_overlap = config.min_similarity * np.bincount(
            item_idx, weights, len(counts)
        )

        freqs = np.bincount(shingle_ids)[shingle_ids]
        order = np.lexsort((-freqs, item_idx))
        shingle_ids = shingle_ids[order]
        weights = weights[order].astype(np.int64)
        freqs = freqs[order]
        cum_weights = prefix_sums(weights)
        item_cum_weights = cum_weights[1:] - cum_weights[prefix_sums(counts)[item_idx]]
        assumed_present = (freqs > 1) & (2 * item_cum_weights <= min_overlap[item_idx])
        min_overlap -= np.bincount(item_idx, weights * assumed_present, len(counts))
        self.needed = np.maximum(min_overlap.astype(np.int64), 1)

        postings = np.unique(
            np.column_stack([shingle_ids, item_idx, weights])[~assumed_present], axis=0
        )
        shingle_ids, self.owners, self.weights = postings.T
        self.keys = pd.Index(keys)
        self.bounds = prefix_sums(np.bincount(shingle_ids, minlength=len(keys)))

    def windows(self, words: _WeightedWords, excluded_pairs: np.ndarray) -> np.ndarray:
        """Return (text, item, start) candidates, skipping the pair keys in ``excluded_pairs``."""
        shingle_ids = self.keys.get_indexer(words.sliding(self.width))
        positions = np.flatnonzero(shingle_ids >= 0)
        posting_starts = self.bounds[shingle_ids[positions]]
        counts = self.bounds[shingle_ids[positions] + 1] - posting_starts
        positions = np.repeat(positions, counts)
        postings = concat_ranges(posting_starts, counts)
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        pair_keys = self.pairs(rows, self.owners[postings])
        within_text = positions + self.width <= words.bounds[rows + 1]
        hits = np.flatnonzero(within_text & ~np.isin(pair_keys, excluded_pairs))
        hits = hits[np.argsort(pair_keys[hits], kind="stable")]
        positions = positions[hits]
        rows = rows[hits]
        pair_keys = pair_keys[hits]
        items = self.owners[postings[hits]]

        # A window must span from its first hit to the hit that reaches the required weight.
        cum_weights = prefix_sums(self.weights[postings[hits]])
        last_hits = (
            np.searchsorted(cum_weights, cum_weights[:-1] + self.needed[items]) - 1
        )
        min_starts = (
            np.append(positions, 0)[last_hits] + self.width - self.lengths[items]
        )
        later_hits = np.flatnonzero(pair_keys[1:] == pair_keys[:-1]) + 1
        min_starts[later_hits] = np.maximum(
            min_starts[later_hits], positions[later_hits - 1] + 1
        )
        counts = np.maximum(positions - min_starts + 1, 0) * (
            np.append(pair_keys, -1)[last_hits] == pair_keys
        )
        starts = concat_ranges(min_starts, counts)
        return np.column_stack(
            [np.repeat(rows, counts), np.repeat(items, counts), starts]
        )

    def pairs(self, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        return rows * len(self.lengths) + items


class _ItemIndex:
    """Search index for one benchmark shard, with a Hamming index for each window size."""

    def __init__(self, items: pa.Table, weights: _WordWeights, config: MatchConfig):
        self.weights = weights
        self.matching = config
        self.item_ids = items["item_id"].combine_chunks()
        self.items = weights.weigh(items["text"].combine_chunks())
        self.lengths = np.diff(self.items.bounds)
        self.overlap = _OverlapFilter(self.items, config)

        window_sizes = self._window_sizes()
        distinct_sizes = set(window_sizes.tolist()) - {0}
        self.by_size = {}
        for size, fingerprints in window_fingerprints(
            *self.items[:2], distinct_sizes
        ).items():
            members = np.flatnonzero(window_sizes == size)
            counts = self.lengths[members] - size + 1
            item_idx = np.repeat(members, counts)
            offsets = concat_ranges(np.zeros_like(counts), counts)
            index = HammingIndex(
                fingerprints[self.items.bounds[item_idx] + offsets], config.radius
            )
            self.by_size[size] = index, item_idx, offsets

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = self.weights.weigh(batch["text"])
            rows, items, *_, similarity = simhash_matches = self._verify(
                words, self._candidates(words)
            )
            is_verbatim = similarity == 1
            verbatim_pairs = self.overlap.pairs(rows, items)[is_verbatim]
            overlap_matches = self._verify(
                words, self.overlap.windows(words, verbatim_pairs)
            )
            rows, items, starts, ends, similarity = (
                np.append(first[is_verbatim], second)
                for first, second in zip(simhash_matches, overlap_matches)
            )

            leaks = np.flatnonzero(similarity >= self.matching.min_similarity)
            leaks = leaks[np.argsort(-similarity[leaks], kind="stable")]
            leaks = leaks[
                ~pd.Index(rows[leaks] * len(self.lengths) + items[leaks]).duplicated()
            ]
            ids = batch["doc_id"].take(rows[leaks]), self.item_ids.take(items[leaks])
            word_offsets = (
                positions[leaks] - words.bounds[rows[leaks]]
                for positions in (starts, ends)
            )
            yield pa.record_batch(
                [*ids, similarity[leaks], *word_offsets], schema=LEAK_SCHEMA
            )

    def _verify(
        self, words: _WeightedWords, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate's text, item, start and end (clipped to the text) and similarity."""
        rows, items, aligned_starts = candidates.T
        starts = np.maximum(aligned_starts, words.bounds[rows])
        ends = np.minimum(aligned_starts + self.lengths[items], words.bounds[rows + 1])
        similarity = np.zeros(len(rows))
        num_batches = self.lengths[items].sum() // _VERIFY_BATCH_WORDS + 1
        for batch in np.array_split(np.arange(len(rows)), num_batches):
            similarity[batch] = self._similarity(
                words, starts[batch], ends[batch], items[batch]
            )
        return rows, items, starts, ends, similarity

    def _window_sizes(self) -> np.ndarray:
        """Return each item's window size, or 0 if the item is shorter than one shingle."""
        valid_lengths = self.lengths[self.lengths >= self.matching.shingle_words]
        sizes = [0]
        for length in np.unique(np.minimum(valid_lengths, MAX_WINDOW)).tolist():
            if length > sizes[-1] * self.matching.size_ratio:
                sizes.append(length)
        return np.array(sizes)[np.searchsorted(sizes, self.lengths, side="right") - 1]

    def _candidates(self, words: _WeightedWords) -> np.ndarray:
        """Return the sorted, distinct SimHash candidates as (text, item, aligned start) rows."""
        candidates = [np.empty((0, 3), np.int64)]
        for size, fingerprints in window_fingerprints(*words[:2], self.by_size).items():
            index, item_idx, offsets = self.by_size[size]
            starts, match_idx = index.search(fingerprints)
            rows = np.searchsorted(words.bounds, starts, side="right") - 1
            aligned = np.column_stack(
                [rows, item_idx[match_idx], starts - offsets[match_idx]]
            )
            candidates.append(aligned[starts + size <= words.bounds[rows + 1]])
        return np.unique(np.concatenate(candidates), axis=0)

    def _similarity(
        self,
        words: _WeightedWords,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity between each passage and its item.

        A shingle's weight is the sum of its word weights.
        """
        width = self.matching.shingle_words
        bounds = self.items.bounds
        doc_shingles = words.shingles(starts, ends, width)
        item_shingles = self.items.shingles(bounds[items], bounds[items + 1], width)
        passages, keys, weights = map(np.concatenate, zip(doc_shingles, item_shingles))
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        weight_diff = np.abs(
            np.bincount(inverse, np.append(doc_shingles[2], -item_shingles[2]))
        )
        total_weight = np.bincount(passages, weights, len(items))
        unshared_weight = np.bincount(passages[first_idx], weight_diff, len(items))
        return (total_weight - unshared_weight) / (total_weight + unshared_weight)
