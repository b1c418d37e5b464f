"""Two-pass partitioning of a Jaccard join's candidate groups into tiles of bounded size.

Each group is hash-partitioned into blocks. The first pass joins each block with itself and with the
group's hubs (its most representative documents). This fully covers single-block groups and connects
a cluster of near-duplicates at linear cost. The second pass compares the remaining cross-block
pairs, skipping those already in the same component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from quotemart.llm.prefix_filter import JaccardSimilarity, Tile
from quotemart.llm.words import RaggedArray
from quotemart.operators.frames import join_aggregate

# Approximate maximum number of documents per block, regardless of their length.
BLOCK_DOCUMENTS = 1024
HUBS = 8


def assign_blocks(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Add each member's ``block``, its group's number of ``blocks``, and ``is_hub``."""
    group_counts = groups.groupBy("anchor").agg(
        count("*").alias("members"),
        _num_blocks(lit(True), block_shingles).alias("blocks"),
    )
    hub_window = Window.partitionBy("anchor").orderBy(size("owned").desc(), "doc_id")
    members = join_aggregate(
        groups, group_counts.where("members > 1"), ["anchor"]
    ).drop("members")
    hubs = (
        members.where("blocks > 1")
        .select("anchor", "doc_id", row_number().over(hub_window).alias("place"))
        .where(col("place") <= HUBS)
    )
    block_cols = {"block": _hash_to_block(col("blocks")), "is_hub": isnotnull("place")}
    return (
        members.join(hubs, ["anchor", "doc_id"], "left")
        .withColumns(block_cols)
        .drop("place")
    )


def build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's hubs to every tile.

    Hubs are compared with each other only in the first tile.
    """
    block_ids = expr("if(is_hub, sequence(0, blocks - 1), array(block))")
    return members.withColumn("low", explode(block_ids)).selectExpr(
        *("anchor", "low", "low AS high", "doc_id", "owned"),
        "doc_id AS root",
        "array(if(is_hub AND low > 0, 0L, NULL)) AS circles",
    )


def build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles for cross-block pairs. ``members`` must exclude hubs and have a ``root`` column.

    Members of a group's largest component (its most frequent root) are already connected, so no
    tiles are built for pairs among them.
    """
    root_counts = members.groupBy("anchor", "root").count()
    main_roots = root_counts.groupBy("anchor").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    members = join_aggregate(members, main_roots, ["anchor"])
    in_main_component = col("root") == col("main")
    block_counts = members.groupBy("anchor").agg(
        _num_blocks(~in_main_component, block_shingles).alias("open"),
        _num_blocks(in_main_component, block_shingles).alias("settled"),
    )
    main_block_id = col("open") + _hash_to_block(col("settled"))
    block_id = when(in_main_component, main_block_id).otherwise(
        _hash_to_block(col("open"))
    )
    num_tiles = col("open") + when(in_main_component, 0).otherwise(col("settled"))
    return (
        join_aggregate(members, block_counts.where("open > 0"), ["anchor"])
        .withColumn("side", block_id)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .selectExpr(
            *("anchor", "least(side, other) AS low", "greatest(side, other) AS high"),
            *(
                "doc_id",
                "owned",
                "root",
                "array(block, nullif(side, other)) AS circles",
            ),
        )
    )


def join_tiles(
    tiles: DataFrame,
    similarity: JaccardSimilarity,
    levels: Broadcast,
    count_links: bool,
) -> DataFrame:
    """Run the similarity join within each tile.

    Returns one row per tile and matched document, with the minimum ``root`` it is connected to and
    its match count in ``links``.

    ``tiles`` must also have ``text`` and ``copies`` columns. ``circles`` holds exclusion keys: two
    rows with the same value at any position are skipped, because another tile covers that pair.
    Unless ``count_links`` is set, pairs already known to be connected are skipped as well.
    """

    def join_tile(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        copies = table["copies"].to_numpy()
        exclusion_keys = RaggedArray.from_arrow(table["circles"]).values.reshape(
            len(ids), -1
        )
        roots = table["root"].to_numpy().copy()
        link_counts = np.zeros(len(ids), np.int64)
        owned_shingles = RaggedArray.from_arrow(table["owned"])
        tile = Tile(
            similarity.sets(table["text"].combine_chunks()), levels.value, similarity
        )
        for row in range(len(ids)):
            is_distinct = ids != ids[row] if count_links else roots != roots[row]
            # Nulls are converted to NaN, and NaN != NaN, so a null key never excludes a pair.
            is_candidate = is_distinct & (exclusion_keys != exclusion_keys[row]).all(
                axis=1
            )
            matches = tile.larger_partners(
                row, is_candidate, owned_shingles.of(row).view(np.uint64)
            )
            if len(matches):
                link_counts[row] += copies[matches].sum()
                link_counts[matches] += copies[row]
                merged_roots = np.append(roots[matches], roots[row])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return pa.table({"doc_id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    by_tile = tiles.groupBy("anchor", "low", "high")
    return by_tile.applyInArrow(join_tile, "doc_id long, root long, links long")


def _num_blocks(condition: Column, block_shingles: int) -> Column:
    load = when(condition, greatest("size", lit(block_shingles // BLOCK_DOCUMENTS)))
    return least(ceil(F.sum(load) / block_shingles), count(load))


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)
