"""Assign documents to size-balanced shards by range partitioning on a size-weighted sample.

Records are ordered by a key and split into ranges much smaller than a shard. The exact size of each
range is then computed, and oversized ranges are resampled and split again. Shards are built from
consecutive ranges, so sampling error does not affect shard sizes. Slots are numbered per range, so
no task sorts a whole shard. Only range boundaries and per-range totals are collected to the driver.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from quotemart.llm.frames import document_id, unique_column_name, uniform
from quotemart.sources.scratch import materialize

SAMPLES_PER_RANGE = 16
# A range is oversized when it exceeds this multiple of the target size.
MAX_SKEW_FACTOR = 3
# Maximum subranges per range in one pass. This bounds the sample that a single task sorts.
MAX_FAN_OUT = 4096
# Cap on the planned number of ranges. Ranges grow beyond ``range_bytes`` to stay within it.
MAX_RANGES = 1 << 17

_MIN_TIEBREAKER = -(1 << 63)


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes plus one separator byte. Null text has size 1."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    ranges_per_shard: int = 128,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous zero-based index within the shard.

    Shards and slots are ordered by ``key``, an integer or string column, with nulls first. The
    default is a hash of the text, which randomises the order and keeps duplicate texts adjacent.
    Rows with the same key share a shard unless their total size exceeds a range, in which case
    they are split by id. Each shard is within three ranges, or one oversized document, of the mean
    ``stored_size`` per shard.

    Null and empty texts count as one byte. Documents are never split, so small inputs can leave
    shards empty. Null ids are allowed. Rows with the same id and key get consecutive slots. Empty
    input returns an empty result, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = xxhash64("text") if key is None else key
    position = struct(key.alias("key"), xxhash64(document_id()).alias("tie"))
    keys_df = docs.select(position.alias("position"), stored_size().alias("size"))
    keys_df = materialize(keys_df, "shard-keys")
    total_bytes = keys_df.agg(F.sum("size")).first()[0] or 0
    target = max(
        min(total_bytes / (num_shards * ranges_per_shard), range_bytes),
        total_bytes / MAX_RANGES,
        1,
    )
    boundaries, range_stats = _compute_range_partitions(keys_df, total_bytes, target)

    position_col = unique_column_name(docs, "position")
    range_col = unique_column_name(docs, "range")
    assignments = _array_literal(
        _assign_ranges_to_shards(range_stats, num_shards, total_bytes),
        "struct<shard: int, first_slot: long>",
    )
    assignment = get(assignments, col(range_col))
    rank = row_number().over(Window.partitionBy(range_col).orderBy(position_col))
    return (
        docs.withColumn(position_col, position)
        .withColumn(range_col, boundaries.range_of(col(position_col)))
        .withColumns(
            {"shard": assignment["shard"], "slot": assignment["first_slot"] + rank - 1}
        )
        .drop(position_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _RangeBoundaries:
    """The (key, tie) lower bounds of the ranges. Range 0 precedes the first boundary."""

    position_type: str
    positions: frozenset[tuple] = frozenset()

    def range_of(self, position: Column) -> Column:
        """Return the range index by binary search: the number of boundaries <= ``position``."""
        sorted_positions = sorted(
            self.positions, key=lambda pos: (pos[0] is not None, pos)
        )
        records = [{"key": key, "tie": tie} for key, tie in sorted_positions]
        boundaries = _array_literal(records, self.position_type)
        steps = [
            1 << power for power in reversed(range(len(sorted_positions).bit_length()))
        ]

        def search_step(index: Column, step: Column) -> Column:
            can_advance = try_element_at(boundaries, index + step) <= position
            return when(can_advance, index + step).otherwise(index)

        return aggregate(_array_literal(steps, "int"), lit(0), search_step)


def _compute_range_partitions(
    keys_df: DataFrame, total_bytes: int, target: float
) -> tuple[_RangeBoundaries, list[Row]]:
    """Split oversized ranges until none remain or can be split. Return boundaries and totals."""
    boundaries = _RangeBoundaries(keys_df.schema["position"].dataType.simpleString())
    ranged_df = keys_df.withColumn("range", lit(0))
    oversized = {0: total_bytes}
    for attempt in count():
        existing = boundaries.positions
        sampled = _sample_boundaries(ranged_df, oversized, target, seed=attempt)
        boundaries = _RangeBoundaries(boundaries.position_type, existing | sampled)
        ranged_df = keys_df.withColumn("range", boundaries.range_of(col("position")))
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
        range_stats = sorted(stats_df.collect())
        oversized = {
            r.range: r.bytes
            for r in range_stats
            if r.bytes > MAX_SKEW_FACTOR * target and r.rows > 1
        }
        if not oversized or sampled <= existing:
            return boundaries, range_stats


def _sample_boundaries(
    ranged_df: DataFrame, oversized: dict[int, int], target: float, seed: int
) -> set[tuple]:
    """Return the weighted quantiles of a size-weighted sample of each oversized range."""
    subrange_sizes = [
        max(target, oversized[index] / MAX_FAN_OUT) if index in oversized else None
        for index in range(max(oversized) + 1)
    ]
    sample_interval = col("piece_size") / SAMPLES_PER_RANGE
    sample_df = (
        ranged_df.withColumn(
            "piece_size", get(_array_literal(subrange_sizes, "double"), col("range"))
        )
        .where(uniform(col("position"), seed) * sample_interval < col("size"))
        .groupBy("range", "piece_size", "position")
        .agg(F.sum(greatest("size", ceil(sample_interval))).alias("weight"))
    )
    range_window = Window.partitionBy("range")
    midpoint = (
        F.sum("weight").over(range_window.orderBy("position")) - col("weight") / 2
    )
    key_weight = F.sum("weight").over(
        range_window.orderBy("position.key").rangeBetween(0, 0)
    )
    tiebreaker = when(key_weight > col("piece_size"), col("position.tie"))
    quantiles_df = sample_df.select(
        "range",
        floor(midpoint / col("piece_size")).alias("piece"),
        struct(
            "position.key", tiebreaker.otherwise(_MIN_TIEBREAKER).alias("tie")
        ).alias("start"),
    )
    boundaries_df = quantiles_df.groupBy("range", "piece").agg(
        F.min("start").alias("start")
    )
    return {tuple(row) for row in boundaries_df.select("start.*").collect()}


def _assign_ranges_to_shards(
    range_stats: list[Row], num_shards: int, total_bytes: int
) -> list[dict | None]:
    """Map each range index to the shard containing its byte midpoint and its first slot there."""
    assignments: dict[int, dict] = {}
    rows_per_shard: Counter[int] = Counter()
    byte_offset = 0
    for stats in range_stats:
        shard = num_shards * (2 * byte_offset + stats.bytes) // (2 * total_bytes)
        assignments[stats.range] = {"shard": shard, "first_slot": rows_per_shard[shard]}
        rows_per_shard[shard] += stats.rows
        byte_offset += stats.bytes
    return [assignments.get(index) for index in range(max(assignments, default=-1) + 1)]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array from one JSON literal to avoid thousands of ``lit(...)`` expressions."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
