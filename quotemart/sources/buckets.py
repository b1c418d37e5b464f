"""Bucketed Parquet files, for shuffle-free joins, aggregations and windows on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemart.sources.files import COMPRESSION


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, keyed on ``order[0]`` and sorted by all ``order`` columns."""

    order: tuple[str, ...]
    count: int

    @classmethod
    def as_shuffled(cls, spark: SparkSession, order: Iterable[str]) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition.

        Data that is already shuffled by the bucket key then produces one file per bucket.
        """
        return cls(tuple(order), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def clause(self) -> str:
        """Return the bucketing clause for a table's DDL."""
        sort_columns = ", ".join(self.order)
        return f"CLUSTERED BY ({self.order[0]}) SORTED BY ({sort_columns}) INTO {self.count} BUCKETS"

    def write(self, rows: DataFrame, folder: str, **options: str) -> DataFrame:
        """Write rows already partitioned by the bucket key to a new folder and read them back.

        Spark only supports bucketed writes to named tables, so this uses a temporary external
        table, whose files remain after it is dropped.
        """
        spark = rows.sparkSession
        table_name = f"buckets_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.count, self.order[0]).sortBy(*self.order)
        writer.saveAsTable(
            table_name, "parquet", path=folder, compression=COMPRESSION, **options
        )
        try:
            return spark.table(table_name).select(*rows.columns)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
