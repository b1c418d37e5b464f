"""Edge cases: nulls, empty and very long texts, duplicate rows, column name conflicts, empty tables."""

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from quotemart.llm.html_text import with_main_text
from quotemart.llm.jaccard_join import jaccard_classes
from quotemart.llm.mixing import assign_round_robin_weights, plan_mix, with_copy_counts
from quotemart.llm.quality import fit_quality_model, with_quality_score
from quotemart.llm.queries import read_table
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples
from tests.llm.corpus import prose

LONG_TEXT = prose(random.Random(18), 30_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n", "a"),
    (4, LONG_TEXT, "a"),
    (5, "x" * 300_000, None),
    (6, "Twice over.", "b"),
    (6, "Twice over.", "b"),
    (None, "No id.", "b"),
    (None, None, None),
]
CONFLICTING_COLUMN_NAMES = [
    *(
        "size",
        "key",
        "label",
        "count",
        "row",
        "id",
        "span",
        "weight",
        "budget",
        "seed",
        "a.b",
    ),
    *(
        "_position",
        "_RANGE",
        "_rule",
        "_listed",
        "_owner",
        "_known",
        "_result",
        "_toxicity",
    ),
]


def run_quality_scoring(spark, docs_df, folder):
    return with_quality_score(
        docs_df, fit_quality_model(docs_df, read_table(spark, folder, "labels"))
    )


def copies(spark, docs_df, folder):
    return with_copy_counts(
        docs_df, plan_mix(docs_df, assign_round_robin_weights(docs_df))
    )


def run_main_text_extraction(spark, docs_df, folder):
    return with_main_text(docs_df.withColumn("html", col("text"))).drop("html")


ADDED = {
    "sharding": ["shard", "slot"],
    "quality": ["quality"],
    "copies": ["source_size", "target", "copies"],
    "secrets": ["secrets"],
    "repeated_spans": ["removed_sentences", "removed_words"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    tables = {
        "documents": (EDGE_CASE_ROWS, "doc_id long, text string, source string"),
        "labels": (
            [
                (1, 0, 1),
                (2, 0, 1),
                (4, 1, 0),
                (6, 1, 0),
                (6, None, None),
                (None, 1, 1),
                (99, 0, 1),
            ],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": (
            [(None, "not in any text"), (1, None), (2, "")],
            "item_id long, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        literal_rows(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
        literal_rows(spark, [], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return str(path)


def test_documents_without_words_form_singleton_classes(spark, folder):
    docs_df = read_table(spark, folder, "documents").dropna(subset="doc_id")
    actual = to_sorted_tuples(jaccard_classes(docs_df, 3, 0.9).where("doc_id != 4"))
    assert actual == [*((n, 0, n, 1) for n in (1, 2, 3)), (5, 1, 5, 1), (6, 1, 6, 2)]
