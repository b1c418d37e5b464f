import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from quotemart.llm import frames, jaccard_join, queries, shingle_census
from quotemart.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from quotemart.llm.sql import JACCARD_CLASSES
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, apply_random_edits, prose

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def compute_expected_components(
    texts: list, width: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap * denominator >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if c == high else c for c in component_ids]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate near-duplicates, edit chains, copies, shared footers and tiny-vocabulary texts."""
    rng = random.Random(7)
    corpus = [None, "", " \n", "One", "one", "É", "é", "a b", "a\tb"]
    footer = prose(rng, 4)
    for size in (1, 2, 6, 15, 40):
        original = revision = prose(rng, size)
        corpus += [
            apply_random_edits(rng, original, rng.randrange(size // 3 + 3))
            for _ in range(40)
        ]
        for _ in range(15):
            corpus.append(revision := apply_random_edits(rng, revision, 1))
        corpus += [f"{prose(rng, rng.randrange(size))} {footer}" for _ in range(10)]
    corpus += [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(80)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.35), (2, 1)]
)
def test_components_and_link_counts_match_brute_force(spark, texts, width, threshold):
    result = jaccard_classes(
        make_documents_df(spark, texts), width, threshold, count_links=True
    )
    assert to_sorted_tuples(result, *COLUMNS) == compute_expected_components(
        texts, width, threshold
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_tiling_and_frequency_settings_do_not_affect_results(
    spark, texts, monkeypatch, count_links
):
    monkeypatch.setattr(shingle_census, "CROWD", 0)
    docs = make_documents_df(spark, texts)
    columns = COLUMNS[: 3 + count_links]
    result = jaccard_classes(
        docs, 3, 0.85, count_links, frequency_bits=10, block_shingles=1024
    )
    expected = [
        row[: len(columns)] for row in compute_expected_components(texts, 3, 0.85)
    ]
    assert to_sorted_tuples(result, *columns) == expected


def test_joins_texts_only_once_when_ids_exceed_broadcast_threshold(
    spark, texts, monkeypatch
):
    filtered_columns = []
    original_filter = frames.IdSet._filter

    def filter_spy(self, df, *args):
        filtered_columns.append(df.columns)
        return original_filter(self, df, *args)

    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    monkeypatch.setattr(frames.IdSet, "_filter", filter_spy)
    result = jaccard_classes(
        make_documents_df(spark, texts), 3, 0.85, count_links=True, block_shingles=1024
    )
    assert to_sorted_tuples(result, *COLUMNS) == compute_expected_components(
        texts, 3, 0.85
    )
    assert ["text" in columns for columns in filtered_columns] == [False, True]


def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    rng = random.Random(20)
    original_join_tiles = jaccard_join.join_tiles
    row_counts = []

    def join_tiles_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_join_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "join_tiles", join_tiles_spy)
    original = prose(rng, 20)
    near_duplicates = make_documents_df(spark, [f"{original} {i}" for i in range(3000)])
    result = jaccard_classes(near_duplicates, block_shingles=8192)
    assert to_sorted_tuples(result.groupBy("component_id").count()) == [(0, 3000)]
    assert 3000 < row_counts[0] < 4000 and row_counts[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    numeric_texts = [
        " ".join(map(str, range(*bounds))) for bounds in ((0, 90), (0, 100), (12, 101))
    ]
    result = jaccard_classes(make_documents_df(spark, numeric_texts), 1, 0.9)
    assert to_sorted_tuples(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(8)
    first, second, third = (prose(rng, 30) for _ in range(3))
    rows = [
        (5, first),
        (2, apply_random_edits(rng, first, 1)),
        (7, second),
        (7, second),
        (None, second),
    ]
    rows += [(8, None), (9, None), (None, third)]
    deduplicated = drop_near_duplicates(
        literal_rows(spark, rows, "doc_id long, text string")
    )
    assert to_sorted_tuples(deduplicated) == [rows[1], rows[2], *rows[5:]]


def test_treats_texts_with_same_id_as_one_document(spark):
    rng = random.Random(21)
    first, second = prose(rng, 30), prose(rng, 30)
    rows = [
        (1, first),
        (5, first),
        (5, second),
        (7, apply_random_edits(rng, second, 1)),
        (9, prose(rng, 30)),
    ]
    result = jaccard_classes(literal_rows(spark, rows, "doc_id long, text string"))
    assert to_sorted_tuples(result, "doc_id", "component_id") == [
        (1, 1),
        (5, 1),
        (7, 1),
        (9, 9),
    ]


def test_sample_document_components_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(JACCARD_CLASSES).to_arrow_table()
    assert_same_rows(queries.jaccard_join(spark, f"{data_dir}/sf0.01"), expected)
