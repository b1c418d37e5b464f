"""Exact Jaccard similarity self-join of documents on their word shingles.

1. ``shingle_census`` counts shingle frequencies. Documents with identical shingle sets are
   deduplicated to one representative.
2. Each set is sorted by ascending shingle frequency. Matching sets must overlap in their short
   prefixes, so ``build_prefix_groups`` shuffles only those. Most documents have no candidate match.
3. ``join_tiles`` partitions the remaining texts into tiles of bounded size.
4. Within a tile, ``prefix_filter`` joins on prefix shingles and applies length, position and suffix
   filters. Each pair is verified only in the tile that owns its first common shingle.
5. Tiles emit spanning forests instead of pairs, and these are merged into connected components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, min_by, struct

from quotemart.llm.frames import IdSet, document_id, filter_by_ids, exclude_by_ids
from quotemart.llm.join_tiles import (
    assign_blocks,
    build_intra_block_tiles,
    join_tiles,
    build_cross_block_tiles,
)
from quotemart.llm.prefix_filter import JaccardSimilarity
from quotemart.llm.prefix_groups import build_prefix_groups
from quotemart.llm.shingle_census import ShingleStats
from quotemart.operators.components import connected_components
from quotemart.operators.frames import join_aggregate
from quotemart.sources.scratch import materialize, materialize_keys


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    frequency_bits: int = 22,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    connected component) and ``n_rows``. ``count_links`` adds ``n_links``, the number of directly
    matching documents, at a cost quadratic in the size of a cluster of distinct near-duplicates.
    ``frequency_bits`` sets the size of the frequency table and ``block_shingles`` the size of a
    block (half a tile). Neither affects the result.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    no shingles and matches nothing. Long texts are not truncated, and the threshold is inclusive.
    Rows sharing an id are treated as one document, whose component includes the matches of all its
    texts. Null ids are reported as the value from ``document_id``. Empty input gives an empty
    result, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle have at least one word"
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(document_id().alias("doc_id"), "text")
    shingle_stats = ShingleStats(texts, similarity, frequency_bits)
    equal_sets = materialize_keys(shingle_stats.equal_sets(), "equal-sets")
    doc_stats = equal_sets.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"),
        F.min("representative").alias("representative"),
        F.max("copies").alias("copies"),
        F.sum("n_rows").alias("n_rows"),
        expr("bool_or(doc_id <=> representative)").alias("represents"),
    )
    duplicate_ids = IdSet(doc_stats.where("NOT represents").select("doc_id"))

    levels, frequent_level = shingle_stats.frequency_levels()
    levels = docs.sparkSession.sparkContext.broadcast(levels)
    groups = build_prefix_groups(
        texts, duplicate_ids, similarity, levels, frequent_level
    )
    members = assign_blocks(materialize_keys(groups, "groups"), block_shingles)
    members = materialize_keys(members, "blocks")
    candidates = filter_by_ids(texts, members.select("doc_id")).distinct()
    candidates = candidates.join(doc_stats.select("doc_id", "copies"), "doc_id")
    pending = members.where("blocks > 1 AND NOT is_hub")
    if needs_second_pass := not pending.isEmpty():
        # Materialize the texts because both passes read them and filtering the corpus is expensive.
        candidates = materialize_keys(candidates, "candidates")

    def compute_forest(tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.join(candidates, "doc_id")
        return materialize(
            join_tiles(tiles_with_text, similarity, levels, count_links), "links"
        )

    forest = compute_forest(build_intra_block_tiles(members))
    roots = _merge_components(
        equal_sets.selectExpr("doc_id", "representative AS root"), forest
    )
    if needs_second_pass:
        pending = _with_root(pending, roots.limit(0) if count_links else roots)
        new_edges = compute_forest(
            build_cross_block_tiles(materialize_keys(pending, "unmet"), block_shingles)
        )
        forest = forest.union(new_edges)
        roots = roots if new_edges.isEmpty() else _merge_components(roots, new_edges)

    columns = ["doc_id", "n_shingles", "root AS component_id", "n_rows"]
    if count_links:
        link_counts = (
            forest.groupBy("doc_id").sum("links").toDF("representative", "links")
        )
        doc_stats = join_aggregate(doc_stats, link_counts, ["representative"], "left")
        columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
    return _with_root(doc_stats, roots).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum-id row of each ``jaccard_classes`` component.

    Rows are returned unchanged. If several rows share that id, one with the smallest text in sort
    order is kept. Blank texts are never treated as near-duplicates.
    """
    components = jaccard_classes(docs, shingle_words, threshold)
    duplicates = materialize_keys(
        components.where("doc_id != component_id OR n_rows > 1"), "duplicates"
    )
    unique_docs = exclude_by_ids(docs, duplicates.select("doc_id"))
    repeated_ids = duplicates.where("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    tied_rows = filter_by_ids(docs, repeated_ids).select(
        document_id().alias("id"),
        struct("text").alias("order"),
        struct("*").alias("row"),
    )
    return unique_docs.union(
        tied_rows.groupBy("id").agg(min_by("row", "order").alias("row")).select("row.*")
    )


def _merge_components(known: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge two (``doc_id``, ``root``) edge sets and map non-root ids to their minimum-id root."""
    edges = known.select("doc_id", "root").union(new_edges.select("doc_id", "root"))
    components = connected_components(edges.where("root < doc_id").toDF("node", "root"))
    return components.toDF("doc_id", "root")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
