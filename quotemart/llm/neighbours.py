"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

Centroids are fitted on a bounded sample, and each vector is assigned to the inverted list of its
nearest centroid. The number of lists to probe is calibrated by running an exact search over all
vectors for a sample of queries. Lists are packed into segments of bounded size, with oversized
lists split across several. Each task scans one segment for a block of the queries that probe it
(``dimension_scan``), and Spark merges the results into the top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quotemart.llm.dimension_scan import (
    TopK,
    DimensionScan,
    InvertedLists,
    Vectors,
    fit_centroids,
    assign_to_centroids,
)
from quotemart.llm.frames import BROADCAST_IDS, sample_by_hash, broadcast_if_small
from quotemart.llm.words import RaggedArray, splitmix64, concat_ranges
from quotemart.sources.inputs import literal_rows
from quotemart.sources.scratch import materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for building and searching the index.

    The probe count is calibrated on ``trial_queries`` sampled queries so that the probed lists
    contain a ``list_recall`` fraction of their true neighbours. ``sample_numbers`` caps the total
    number of vector components in the centroid training sample. Each task processes about
    ``segment_rows`` vectors and ``block_queries`` queries.
    """

    list_recall: float = 0.97
    trial_queries: int = 256
    error_rate: float = 0.002
    block_dimensions: int = 16
    sample_numbers: int = 1 << 23
    segment_rows: int = 16_384
    block_queries: int = 4_096
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Both DataFrames need ``vec_id`` and ``embedding``. A vector with the query's own id is excluded.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by ascending id. A query with fewer than ``k`` candidates gets all of them.

    Rows are dropped if the id is null, or if the embedding is null, empty, all zeros or contains a
    null or non-finite value. Short vectors are zero-padded. Duplicate ids are deduplicated, keeping
    the lexicographically largest vector. If either input is empty, so is the result. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    vectors, queries = (
        materialize(_clean_vectors(df), "vectors") for df in (vectors, queries)
    )
    num_vectors, max_vector_dim = vectors.agg(
        count("*"), F.max(F.size("embedding"))
    ).first()
    max_query_dim = queries.agg(F.max(F.size("embedding"))).first()[0]
    if not (num_vectors and max_query_dim):
        return _rank_top_k(literal_rows(vectors.sparkSession, [], _NEIGHBOUR_SCHEMA), k)

    dimensions = max(max_vector_dim, max_query_dim)
    index = _build_ivf_index(vectors, queries, num_vectors, dimensions, k, config)
    scan = DimensionScan(
        dimensions, config.block_dimensions, config.error_rate, config.seed
    )

    def scan_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        tile_queries = _to_vectors(query_table, dimensions)
        list_ids = vector_table["list"].to_numpy()
        tile_vectors = _to_vectors(vector_table, dimensions)
        probed = index.probed(tile_queries.values, k)
        return _to_arrow_table(
            tile_queries, scan.search(tile_queries, probed, tile_vectors, list_ids, k)
        )

    tiled_dfs = _build_tiles(vectors, queries, index, k, config)
    query_groups, vector_groups = (df.groupBy("segment", "block") for df in tiled_dfs)
    return _rank_top_k(
        query_groups.cogroup(vector_groups).applyInArrow(scan_tile, _NEIGHBOUR_SCHEMA),
        k,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding").where(is_valid).dropna()
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _build_ivf_index(
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    dimensions: int,
    k: int,
    config: SearchConfig,
) -> InvertedLists:
    def collect_sample(df: DataFrame, max_rows: int) -> Vectors:
        sampled_df = sample_by_hash(df, "vec_id", max_rows, config.seed)
        return _to_vectors(sampled_df.toArrow(), dimensions)

    training_set = collect_sample(
        vectors,
        min(64 * math.isqrt(num_vectors), config.sample_numbers // dimensions + 1),
    )
    centroids = fit_centroids(
        training_set.values,
        min(math.isqrt(num_vectors), len(training_set.ids) // 16 + 1),
    )

    @arrow_udf("long")
    def list_id_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            assign_to_centroids(_to_matrix(embeddings, dimensions), centroids)
        )

    list_ids, list_sizes = (
        vectors.groupBy(list_id_udf("embedding")).count().toArrow().columns
    )
    list_sizes = np.bincount(
        list_ids.to_numpy(), list_sizes.to_numpy(), len(centroids)
    ).astype(np.int64)

    trial_queries = collect_sample(queries, config.trial_queries)
    ground_truth = broadcast(
        materialize(_exact_neighbours(vectors, trial_queries, k), "true-neighbours")
    )
    neighbour_lists = (
        vectors.join(ground_truth, "vec_id")
        .select("query_id", list_id_udf("embedding"))
        .collect()
    )
    centroid_scores = dict(
        zip(trial_queries.ids.tolist(), trial_queries.values @ centroids.T)
    )
    list_ranks = [
        np.count_nonzero(centroid_scores[qid] >= centroid_scores[qid][list_id])
        for qid, list_id in neighbour_lists
    ]
    num_probes = math.ceil(np.quantile(list_ranks or [1], config.list_recall))
    return InvertedLists(centroids, list_sizes, num_probes)


def _exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Compute the exact top ``k`` for a small set of queries in a single brute-force scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopK(len(queries.ids), k)
        for batch in batches:
            for start in range(0, len(batch), 512):
                chunk = _to_vectors(batch[start : start + 512], queries.values.shape[1])
                scores = queries.values @ chunk.values.T
                not_self = queries.ids[:, None] != chunk.ids
                query_idx, vector_idx = np.nonzero(
                    not_self & (scores >= top_k.scores[:, -1:])
                )
                top_k.offer(
                    query_idx, chunk.ids[vector_idx], scores[query_idx, vector_idx]
                )
        yield from _to_arrow_table(queries, top_k).to_batches()

    return _rank_top_k(vectors.mapInArrow(scan_partition, _NEIGHBOUR_SCHEMA), k)


def _build_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    index: InvertedLists,
    k: int,
    config: SearchConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the vectors, each keyed by tile (``segment``, ``block``)."""
    starts, spans = _pack_lists(index.sizes, config.segment_rows)
    dimensions = index.centroids.shape[1]

    @arrow_udf("array<long>")
    def probed_segments_udf(embeddings: pa.Array) -> pa.Array:
        probed = index.probed(_to_matrix(embeddings, dimensions), k)
        segments = [
            np.unique(concat_ranges(starts[list_ids], spans[list_ids]))
            for list_ids in probed
        ]
        return pa.array(segments, pa.list_(pa.int64()))

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = _to_vectors(batch, dimensions)
            list_ids = assign_to_centroids(values, index.centroids)
            segments = (
                starts[list_ids]
                + splitmix64(ids.view(np.uint64)).view(np.int64) % spans[list_ids]
            )
            names = [*batch.column_names, "list", "segment"]
            yield pa.record_batch([*batch.columns, list_ids, segments], names)

    routed_queries = queries.withColumn(
        "segment", explode(probed_segments_udf("embedding"))
    )
    num_blocks = ceil(count("*") / config.block_queries).alias("blocks")
    block_counts = materialize(
        routed_queries.groupBy("segment").agg(num_blocks), "query-blocks"
    )
    block_counts = broadcast_if_small(block_counts, BROADCAST_IDS)
    assigned_vectors = vectors.mapInArrow(
        assign_segments, f"{vectors.schema.toDDL()}, list long, segment long"
    )
    query_block = pmod(xxhash64("vec_id"), "blocks").alias("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    return (
        routed_queries.join(block_counts, "segment").select(
            *routed_queries.columns, query_block
        ),
        assigned_vectors.join(block_counts, "segment").select(
            *assigned_vectors.columns, all_blocks
        ),
    )


def _pack_lists(
    list_sizes: np.ndarray, segment_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack inverted lists into segments, returning each list's first segment and segment count.

    Only lists larger than ``segment_rows`` span multiple segments.
    """
    spans = np.maximum(-(-list_sizes // segment_rows), 1)
    starts = []
    num_segments = 0
    remaining_capacity = -1
    for size, span in zip(list_sizes.tolist(), spans.tolist()):
        if size > remaining_capacity:
            num_segments = num_segments + span
            remaining_capacity = segment_rows
        starts.append(num_segments - span)
        remaining_capacity -= size
    return np.array(starts), spans


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_vectors(table: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
    return Vectors(
        table["vec_id"].to_numpy(), _to_matrix(table["embedding"], dimensions)
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    components = RaggedArray.from_arrow(embeddings)
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < components.sizes[:, None]] = components.values
    return matrix


def _to_arrow_table(queries: Vectors, top_k: TopK) -> pa.Table:
    query_idx, rank_idx = np.nonzero(top_k.scores > -np.inf)
    columns = [
        queries.ids[query_idx],
        top_k.ids[query_idx, rank_idx],
        top_k.scores[query_idx, rank_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
