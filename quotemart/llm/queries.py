"""Queries that apply each corpus operator to its full table, as functions of ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from quotemart.llm.decontamination import find_leaks
from quotemart.llm.html_text import with_main_text
from quotemart.llm.jaccard_join import jaccard_classes
from quotemart.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    with_copy_counts,
    word_count,
)
from quotemart.llm.neighbours import find_nearest_neighbours
from quotemart.llm.quality import fit_quality_model, with_quality_score
from quotemart.llm.repeated_spans import remove_repeated_spans
from quotemart.llm.sharding import assign_shards, stored_size
from quotemart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_from_labels,
    with_toxicity_score,
)
from quotemart.sources.inputs import parquet_path

NUM_SHARDS = 16
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(folder, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, with a checksum of its text.

    ``law`` names the quantity being balanced. ``grown_shard`` is null because shard boundaries
    depend on the data, so adding a shard would move all of them.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", stored_size().alias("size"), crc32("text").alias("text_crc32")
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents containing a benchmark item, with the item, its position and similarity."""
    docs = read_table(spark, folder, "documents")
    return find_leaks(docs, read_table(spark, folder, "benchmark"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much was removed."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_from_labels(docs, read_training_labels(spark, folder))
    return _to_predictions(
        with_toxicity_score(docs, model, "score"), TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus.

    Sources are weighted 1, 2 and 3 round-robin, and none is sampled more than three times.
    """
    docs = read_table(spark, folder, "documents")
    docs_with_copies = with_copy_counts(
        docs, plan_mix(docs, assign_round_robin_weights(docs))
    )
    return docs_with_copies.withColumn("size", word_count()).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, folder, "documents")
    return jaccard_classes(docs, shingle_words=3, threshold=0.9).drop("n_rows")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, folder))
    return _to_predictions(with_quality_score(docs, model, "score"), QUALITY_THRESHOLD)


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
