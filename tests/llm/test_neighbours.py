import math

import numpy as np
import pytest

from quotemart.llm.dimension_scan import DimensionScan, l2_normalise
from quotemart.llm.neighbours import SearchConfig, find_nearest_neighbours
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples

RNG = np.random.default_rng(17)
NOISE = RNG.normal(size=(3000, 48))
EMBEDDING_DATASETS = {
    "uniform": l2_normalise(NOISE),
    "clusters": RNG.normal(size=(30, 48))[RNG.integers(30, size=3000)] + NOISE / 3,
    "uneven_lengths": NOISE * RNG.lognormal(size=(3000, 1)),
    "a_third_alike": np.where(np.arange(3000)[:, None] % 3, NOISE, NOISE[0]),
}


def make_embeddings_df(spark, rows):
    return literal_rows(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


@pytest.mark.parametrize("cloud", EMBEDDING_DATASETS)
def test_recall_against_brute_force(spark, cloud):
    vectors = EMBEDDING_DATASETS[cloud]
    df = make_embeddings_df(spark, enumerate(vectors))
    config = SearchConfig(segment_rows=400, block_queries=100)
    actual = to_sorted_tuples(
        find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), 10, config)
    )
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 3000, 10) for r in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[q] @ vectors[v], 1e-12)
        for q, _, v, score in actual
    )

    expected = set()
    for query in range(0, 3000, 10):
        ranked_ids = np.argsort(-(vectors * vectors[query]).sum(axis=1), kind="stable")
        expected.update(
            (query, neighbour)
            for neighbour in ranked_ids[ranked_ids != query][:10].tolist()
        )
    assert len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.93 * len(expected)


def test_scan_prunes_distant_candidates_and_rarely_near_ones():
    scan = DimensionScan(48, block_dimensions=16, error_rate=0.002, seed=0)
    vectors = l2_normalise(NOISE[:400] * np.geomspace(0.5, 2, 48))
    blocks = np.split(vectors @ scan.rotation, scan.block_ends, axis=1)
    distances = 2 - 2 * vectors @ vectors.T
    retained = np.zeros(distances.shape, bool)
    retained[scan.survivors(blocks, blocks, np.full(distances.shape, 1.2))] = True
    assert retained[distances <= 1.2].mean() > 0.995 and retained.mean() < 0.2


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (-1, [-1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    df = df.selectExpr("*", "'x' AS score", "0 AS segment")
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, -1, -1.0),
    ]
    single_row_df = df.where("vec_id = 0")
    empty_df = df.limit(0)
    for corpus_df, queries_df in (
        (single_row_df, single_row_df),
        (empty_df, df),
        (df, empty_df),
    ):
        result_df = find_nearest_neighbours(corpus_df, queries_df)
        assert result_df.dtypes == neighbours_df.dtypes and result_df.count() == 0
