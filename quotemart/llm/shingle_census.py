"""Compute shingle frequencies and find identical shingle sets for the Jaccard join in one scan."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from quotemart.llm.prefix_filter import JaccardSimilarity, frequency_bucket
from quotemart.llm.words import split_batches
from quotemart.operators.frames import join_aggregate
from quotemart.sources.scratch import materialize

# Number of slices the frequency table is split into for aggregation.
NUM_SLICES = 256
# Document frequency above which a shingle is considered high-frequency.
CROWD = 1000

# Each row holds either a summary of one document's shingle set or one slice of a task's counts.
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "slice": pa.int32(),
        "counts": pa.binary(),
    }
)


class ShingleStats:
    """Shingle counts in ``2**bits`` hash buckets, plus a digest of each document's shingle set."""

    def __init__(self, texts_df: DataFrame, similarity: JaccardSimilarity, bits: int):
        self.cells = max(1 << bits, NUM_SLICES)
        count_fn = partial(_count_shingles, similarity, self.cells)
        self._rows = materialize(
            texts_df.mapInArrow(count_fn, from_arrow_schema(_OUTPUT_SCHEMA)), "census"
        )

    def equal_sets(self) -> DataFrame:
        """Return each ``doc_id`` with its shingle set ``size`` and its row count.

        For non-empty sets, ``copies`` is the number of ids with an identical set and
        ``representative`` is the smallest of those ids.
        """
        members_df = (
            self._rows.where(isnotnull("doc_id"))
            .groupBy("doc_id", "size", "digest")
            .agg(count("*").alias("n_rows"))
        )
        groups_df = (
            members_df.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("representative"), count("*").alias("copies"))
        )
        return join_aggregate(members_df, groups_df, ["digest"], "left").drop("digest")

    def frequency_levels(self) -> tuple[np.ndarray, float]:
        """Return the bucket counts on a 16-bit log scale, and the high-frequency threshold.

        Many rare shingles collide in every bucket, so counts are measured against that baseline.
        """
        slices_df = self._rows.where(isnotnull("slice")).select("slice", "counts")
        merge_fn = partial(_merge_counts, self.cells)
        totals_df = slices_df.repartition("slice").mapInArrow(
            merge_fn, "slice long, counts binary"
        )
        table = np.zeros((NUM_SLICES, self.cells // NUM_SLICES), np.float32)
        for slice_id, counts in totals_df.collect():
            table[slice_id] = np.frombuffer(counts, np.float32)

        def to_log_scale(counts: np.ndarray) -> np.ndarray:
            return 1024 * np.log2(counts - table.min() + 1)

        median_count = np.median(table)
        threshold = to_log_scale(median_count + 6 * np.sqrt(median_count) + CROWD)
        return to_log_scale(table.ravel()).astype(np.uint16), float(threshold)


def _count_shingles(
    similarity: JaccardSimilarity, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(cells, np.uint32)
    for batch in split_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        np.add.at(counts, frequency_bucket(shingle_sets.values, cells), np.uint32(1))
        digests = [
            hashlib.blake2b(shingle_sets.values[start:end], digest_size=16).digest()
            for start, end in pairwise(shingle_sets.bounds.tolist())
        ]
        yield _rows(
            len(batch), doc_id=batch["doc_id"], size=shingle_sets.sizes, digest=digests
        )
    if counts.any():
        compressed = [
            pa.compress(slice_counts, "zstd", asbytes=True)
            for slice_counts in np.split(counts, NUM_SLICES)
        ]
        yield _rows(NUM_SLICES, slice=range(NUM_SLICES), counts=compressed)


def _rows(num_rows: int, **columns) -> pa.RecordBatch:
    all_columns = {
        name: columns.get(name, [None] * num_rows) for name in _OUTPUT_SCHEMA.names
    }
    return pa.RecordBatch.from_pydict(all_columns, _OUTPUT_SCHEMA)


def _merge_counts(
    cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, compressed in zip(batch["slice"].to_pylist(), batch["counts"]):
            buffer = pa.decompress(
                compressed.as_buffer(), 4 * cells // NUM_SLICES, "zstd"
            )
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                buffer, np.uint32
            ).astype(np.int64)
    for slice_id, total in totals.items():
        yield pa.record_batch(
            {"slice": [slice_id], "counts": [total.astype(np.float32).tobytes()]}
        )
