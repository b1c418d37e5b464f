"""Candidate generation for the Jaccard join: groups of documents that share prefix shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    isnotnull,
    lag,
    lead,
    struct,
    when,
)

from quotemart.llm.frames import IdSet
from quotemart.llm.prefix_filter import (
    JaccardSimilarity,
    frequency_bucket,
    sort_by_frequency,
)
from quotemart.llm.words import split_batches, concat_ranges
from quotemart.operators.frames import join_aggregate
from quotemart.sources.scratch import materialize_keys


def build_prefix_groups(
    texts: DataFrame,
    duplicate_ids: IdSet,
    similarity: JaccardSimilarity,
    levels: Broadcast,
    hot_key_level: float,
) -> DataFrame:
    """Return one row per ``anchor`` and ``doc_id``, with the set ``size`` and ``owned`` shingles.

    The anchor that owns a shared prefix shingle is the lowest document id with that shingle in its
    prefix. Two matching documents are both grouped under the anchor of their first common shingle.
    Most of a document's shingles have the same few anchors, so its text is only replicated a few
    times in the shuffle.

    Documents in ``duplicate_ids`` are excluded. If that requires a shuffle, it is applied to the
    small set of shared postings rather than to all texts.
    """

    def build_shared_postings(df: DataFrame) -> DataFrame:
        return _filter_shared_postings(
            _build_prefix_postings(df, similarity, levels, hot_key_level), similarity
        )

    if duplicate_ids.is_broadcast:
        postings = build_shared_postings(
            duplicate_ids.remove_from(texts, col("doc_id"))
        )
    else:
        postings = duplicate_ids.remove_from(
            build_shared_postings(texts), col("doc_id")
        )
    postings = materialize_keys(postings, "prefixes")
    anchors = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("anchor"),
        F.max("doc_id").alias("last"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    return (
        join_aggregate(postings, anchors.where("anchor < last"), ["shingle"])
        .where("smallest <= reach AND size <= furthest")
        .groupBy("anchor", "doc_id")
        .agg(F.max("size").alias("size"), collect_set("shingle").alias("owned"))
    )


def _build_prefix_postings(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    levels: Broadcast,
    hot_key_level: float,
) -> DataFrame:
    """Return one row per shingle in each set's prefix, extended by a few shingles.

    Each shingle added to the prefixes guarantees one more shingle in common between matching sets.
    ``needed`` is the resulting minimum overlap, which unrelated sets rarely reach by chance.
    """

    def extension_length(size: np.ndarray) -> np.ndarray:
        return 1 + size // 50

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = sort_by_frequency(similarity.sets(batch["text"]), levels.value)
            sizes = sets.sizes
            min_match_sizes = similarity.smallest_partner(sizes)
            lengths = np.minimum(
                similarity.prefix_length(sizes) + extension_length(sizes), sizes
            )
            rows = np.repeat(np.arange(len(sizes)), lengths)
            positions = concat_ranges(np.zeros_like(lengths), lengths)
            hashes = sets.values[sets.bounds[rows] + positions]
            columns = {
                "shingle": hashes.view(np.int64),
                "crowded": levels.value[frequency_bucket(hashes, len(levels.value))]
                > hot_key_level,
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "size": sizes[rows],
                "needed": np.minimum(
                    extension_length(min_match_sizes) + 1, min_match_sizes
                )[rows],
                "reach": similarity.reach(sizes[rows], positions),
            }
            yield pa.record_batch(columns)

    schema = (
        "shingle long, crowded boolean, doc_id long, size long, needed long, reach long"
    )
    return texts.mapInArrow(emit_postings, schema)


def _filter_shared_postings(
    postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep postings shared with a set of compatible size, for documents that have enough of them.

    Hot (``crowded``) shingles are assumed to be shared and are salted, so their postings are never
    gathered into a single window partition.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size = col("size")
    size_window = Window.partitionBy("shingle", "salt").orderBy("size")
    has_partner = (
        isnotnull("salt")
        | (lag(size).over(size_window) * denominator >= size * numerator)
        | (lead(size).over(size_window) * numerator <= size * denominator)
    )
    return (
        postings.withColumn("salt", when(col("crowded"), col("doc_id")))
        .withColumn("has_partner", has_partner)
        .where("has_partner")
        .groupBy("doc_id", "size", "needed")
        .agg(collect_set(struct("shingle", "reach")).alias("shared"))
        .where(F.size("shared") >= col("needed"))
        .select("doc_id", "size", inline("shared"))
        .where(col("reach") * denominator >= size * numerator)
    )
