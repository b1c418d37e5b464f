import random

import numpy as np
import pytest

from quotemart.llm.decontamination import MatchConfig, decontaminate, find_leaks
from quotemart.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from tests.builders import to_sorted_tuples
from tests.llm.corpus import make_documents_df, apply_random_edits, prose, words


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).toDF("item_id", "text")


def test_window_fingerprints_match_weighted_bitwise_majority():
    rng = np.random.default_rng(9)
    hashes = rng.integers(0, 2**64, 4200, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, len(hashes), np.uint8)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    votes = (2 * bits - 1) * weights[:, None]
    for size, fingerprints in window_fingerprints(
        hashes, weights, [1, 14, 4100, 5000]
    ).items():
        majorities = [
            votes[i : i + size].sum(axis=0) > 0 for i in range(len(hashes) - size + 1)
        ]
        assert (
            fingerprints.tobytes() == np.packbits(np.array(majorities, bool)).tobytes()
        )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    probes = np.tile(indexed, 10) ^ noise
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(size_ratio=1, portion_bytes=4000)]
)
def test_finds_verbatim_copies_at_correct_offsets(spark, matching):
    rng = random.Random(10)
    items = [" ".join(words(rng, length)) for length in (5, *range(8, 60, 3), 400)]
    offsets = [rng.choice([0, 1, 300]) for _ in items[:-1]] + [150_000]
    texts = [
        " ".join(
            [
                *words(rng, offset),
                f"“{item.upper()}”!",
                *words(rng, rng.choice([0, 50])),
            ]
        )
        for item, offset in zip(items, offsets)
    ]
    docs = make_documents_df(spark, [*texts, *(prose(rng, 50) for _ in range(50))])
    leaks = find_leaks(
        docs, make_benchmark_df(spark, [*items, "of the", "", None]), matching
    )
    assert to_sorted_tuples(leaks) == [
        (n, n, 1.0, offset, offset + len(item.split()))
        for n, (item, offset) in enumerate(zip(items, offsets))
    ]


def test_drops_edited_copies_but_keeps_shuffled_and_split_copies(spark):
    rng = random.Random(11)
    items = [prose(rng, 5) for _ in range(100)]
    leaked = [
        f"{prose(rng, 5)} {apply_random_edits(rng, item, 2)} {prose(rng, 5)}"
        for item in items
    ]
    shuffled = [" ".join(rng.sample(item.split(), 40)) for item in items]
    fragments = [
        " ".join(items[0].split()[start : start + 14]) for start in (0, 14, 28)
    ]
    docs = (
        make_documents_df(spark, leaked + shuffled + fragments)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    retained_ids = {
        doc_id
        for doc_id, _ in to_sorted_tuples(
            decontaminate(docs, make_benchmark_df(spark, items))
        )
    }
    assert retained_ids >= set(range(100, 203)) and len(retained_ids) <= 103 + 3


def test_similarity_is_weighted_jaccard_index_of_shingles(spark):
    item = [f"w{n}" for n in range(40)]
    docs = make_documents_df(spark, [" ".join([*item[:20], "other", *item[21:]])])
    leaks = find_leaks(docs, make_benchmark_df(spark, [" ".join(item)]))
    assert to_sorted_tuples(leaks, "similarity") == [(35 / 41,)]


def test_partial_quotations_match_brute_force_window_search(spark):
    rng = random.Random(21)
    items = [[f"i{n}w{pos}" for pos in range(rng.randrange(8, 60))] for n in range(300)]
    texts, expected = [], []
    for n, item in enumerate(items):
        quoted = apply_random_edits(
            rng, " ".join(item[: round(rng.uniform(0.55, 0.9) * len(item))]), n % 2
        )
        tokens = [
            *words(rng, rng.choice([0, 30])),
            *quoted.split(),
            *words(rng, rng.choice([0, 30])),
        ]
        texts.append(" ".join(tokens))
        item_shingles = set(zip(item, item[1:], item[2:]))
        windows = []
        for pos in range(1 - len(item), len(tokens)):
            start = max(pos, 0)
            end = min(pos + len(item), len(tokens))
            window_shingles = list(
                zip(tokens[start:end], tokens[start + 1 : end], tokens[start + 2 : end])
            )
            overlap = len(item_shingles.intersection(window_shingles))
            windows.append(
                (
                    overlap / (len(window_shingles) + len(item_shingles) - overlap),
                    start,
                    end,
                )
            )
        if (best := max(windows, key=lambda window: window[0]))[0] >= 0.5:
            expected.append((n, n, *best))
    actual = to_sorted_tuples(
        find_leaks(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, map(" ".join, items)),
        )
    )
    assert len(actual) == len(expected) > 100 and actual == expected
