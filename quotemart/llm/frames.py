"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from quotemart.sources.scratch import materialize_keys

# A hash table of this many ids or id bitmasks takes about 100 MB.
BROADCAST_IDS = 2_000_000


def document_id() -> Column:
    """Return ``doc_id``, replacing nulls with a surrogate key (>= 2**62) hashed from the text."""
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2).bitwiseOR(1 << 62)
    return coalesce(col("doc_id").cast("long"), surrogate_id)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Triggers a count, so ``df`` should be narrow and already materialised.
    """
    return broadcast(df) if df.count() <= max_rows else df


class IdSet:
    """A set of ids, built from a single-column DataFrame, for semi- and anti-join filtering.

    Ids are packed into one 64-bit mask per block of 64 consecutive values. ``is_broadcast`` is true
    if there are few enough masks to broadcast, which avoids shuffling the filtered rows. This holds
    for any two million ids, and for any subset of about 128 million consecutive ids.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("id")
        blocks = self._ids.groupBy(shiftright("id", 6).alias("run"))
        masks_df = blocks.agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS mask"))
        self._masks = materialize_keys(masks_df, "ids")
        self.is_broadcast = self._masks.count() <= BROADCAST_IDS

    def pick_from(self, rows: DataFrame, row_id: Column) -> DataFrame:
        return self._filter(rows, row_id, "left_semi")

    def remove_from(self, rows: DataFrame, row_id: Column) -> DataFrame:
        return self._filter(rows, row_id, "left_anti")

    def _filter(self, rows: DataFrame, row_id: Column, how: str) -> DataFrame:
        id_col, block_col, mask_col = (
            unique_column_name(rows, name) for name in ("listed", "run", "mask")
        )
        if not self.is_broadcast:
            return rows.join(self._ids.toDF(id_col), row_id == col(id_col), how)
        bit = getbit(mask_col, row_id.bitwiseAND(63).cast("int"))
        join_condition = (shiftright(row_id, 6) == col(block_col)) & (bit == 1)
        return rows.join(
            broadcast(self._masks.toDF(block_col, mask_col)), join_condition, how
        )


def filter_by_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in the single-column DataFrame ``ids``."""
    return IdSet(ids).pick_from(docs_df, document_id())


def exclude_by_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in the single-column DataFrame ``ids``."""
    return IdSet(ids).remove_from(docs_df, document_id())


def sample_by_hash(
    rows: DataFrame, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hash of ``key``, regardless of partitioning.

    Rows are pre-filtered by hash so that the final task never sees many more than ``max_rows``.
    """
    hash_value = uniform(col(key), seed)
    fraction = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(hash_value < fraction)
        .orderBy(hash_value, *rows.columns)
        .limit(max_rows)
    )


def uniform(key: Column, seed: int) -> Column:
    """Hash each key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring null ids and non-binary labels."""
    label = col(label_col).cast("int")
    valid_df = labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))
