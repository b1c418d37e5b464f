"""Merge-on-read tables that a stream updates incrementally with each micro-batch's changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemart.session import cached
from quotemart.sources.tables import Partitioning, Schema

# One day of micro-batches at a 15-minute trigger interval.
COMPACTION_INTERVAL = 96
# Lookups of up to this many values use an IN filter, which enables Parquet predicate pushdown.
_MAX_FILTER_VALUES = 256


class LiveTable:
    """A view ``name`` over the changelog table ``name_changes``, which has a partition per update.

    Each update contains all rows for the keys it affects, and the view returns the rows from each
    key's latest update. Every ``compact_every`` updates, the current rows are compacted into a
    single partition sorted by ``key``.
    """

    def __init__(
        self,
        schema: Schema,
        name: str,
        key: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.schema = schema
        self.name = name
        self.key = tuple(key)
        self.compact_every = compact_every
        self.changes = schema.table(f"{name}_changes")

    def read(self) -> DataFrame:
        return self.schema.spark.table(f"{self.schema.name}.{self.name}")

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``df`` on ``join_keys``, a prefix of the table's key."""
        current_df = self.read()
        filter_values = df.select(join_keys[0]).distinct().take(_MAX_FILTER_VALUES + 1)
        if len(filter_values) <= _MAX_FILTER_VALUES:
            current_df = current_df.where(
                col(join_keys[0]).isin([value for (value,) in filter_values])
            )
        return current_df.join(df.select(*join_keys), list(join_keys), "left_semi")

    def update(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the written rows."""
        versions = (
            list(map(int, self.changes.partitions())) if self.changes.exists() else []
        )
        if len(versions) > self.compact_every:
            self._write(
                self.read(), Partitioning("change", str(max(versions)), self.key), None
            )
        next_version = str(max(versions, default=0) + 1)
        self._write(df, Partitioning("change", next_version), [] if versions else None)
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY change DESC)"
        )
        latest_sql = (
            f"(SELECT *, {rank_expr} AS age FROM {self.changes.name}) WHERE age = 1"
        )
        self.schema.create_view(
            self.name, f"SELECT * EXCEPT (change, age) FROM {latest_sql}"
        )
        return self.changes.read([next_version])

    def fold(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``df`` with the stored rows for its keys, then upsert and return the result.

        ``df`` must already be in merged form. If ``merge_fn`` is order-independent and idempotent
        (such as min, max or set union), so are the table updates, and batches are safe to replay.
        """
        if not self.changes.exists():
            return self.update(df)
        with cached(df):
            return self.update(merge_fn(df.unionByName(self.matching(df, self.key))))

    def _write(
        self, df: DataFrame, partitioning: Partitioning, partitions: list[str] | None
    ) -> None:
        self.schema.table(f"{self.name}_changes", partitioning).write(
            df, partitions
        ).publish()
