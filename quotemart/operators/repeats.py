"""Folding a log's repeated rows where they are read, before anything is shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from quotemart.schemas import EXTRACTED_AT
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 32 << 20


def deduplicate_with_all_timestamps(
    log: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Rows of one chunk that differ only in their stamp as one row, with an array of the stamps.

    An aggregate would deal the rows by all of their columns. This leaves the key of the shuffle to
    the caller, who must still expect repeats from different chunks.
    """
    schema = log.withColumn(EXTRACTED_AT, array(EXTRACTED_AT)).schema
    return _aggregate_chunks(log, "list", schema, chunk_bytes)


def deduplicate_with_latest_timestamp(
    log: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """As ``with_all_stamps``, but each row keeps only the newest of its stamps."""
    return _aggregate_chunks(log, "max", log.schema, chunk_bytes)


def _aggregate_chunks(
    log: DataFrame, aggregate: str, schema: StructType, chunk_bytes: int
) -> DataFrame:
    content = [name for name in log.columns if name != EXTRACTED_AT]
    names = log.columns

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            rows = chunk.group_by(content, use_threads=False).aggregate(
                [(EXTRACTED_AT, aggregate)]
            )
            rows = rows.rename_columns({f"{EXTRACTED_AT}_{aggregate}": EXTRACTED_AT})
            yield from rows.select(names).to_batches()

    return log.mapInArrow(fold, schema.toNullable())


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= chunk_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
