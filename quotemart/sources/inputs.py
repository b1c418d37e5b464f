"""Batch and streaming readers for landed API responses and raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemart.schemas import RESPONSES
from quotemart.session import run_concurrently
from quotemart.sources.feeds import FEEDS, Feed
from quotemart.sources.files import Folder
from quotemart.sources.logs import ParquetLog

_STREAM_OPTIONS = {
    # Split a backlog into micro-batches of bounded size. No data is skipped.
    "maxBytesPerTrigger": str(64 << 30),
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed API responses, one per row, from Parquet, ORC or JSON Lines files."""
    reader = spark.read.format(file_format).schema(RESPONSES).option("mode", "FAILFAST")
    return repartition_if_small(reader.load(path))


def parquet_path(location: str, table_name: str) -> str:
    """Return the path of a table stored as a plain Parquet file or folder."""
    return f"{location}/{table_name}.parquet"


def read_raw_or_empty(
    spark: SparkSession, location: str, feed: Feed, all_fields: bool = False
) -> DataFrame:
    """Read a snapshot of a feed's raw log under ``location``; empty if nothing has been loaded.

    The result uses the feed's declared schema, with nulls for fields the API never sent. With
    ``all_fields``, it uses the stored schema instead.
    """
    raw_log = ParquetLog(spark, location, feed.table)
    if not raw_log.paths():
        return literal_rows(spark, [], feed.schema)
    return raw_log.read((raw_log.schema() if all_fields else None) or feed.schema)


def read_raw(
    spark: SparkSession, location: str, feed: Feed, all_fields: bool = False
) -> DataFrame:
    """Like ``read_raw_or_empty``, but raise an error if ``location`` has no raw tables at all."""
    if not any(
        ParquetLog(spark, location, known_feed.table).paths() for known_feed in FEEDS
    ):
        raise FileNotFoundError(f"there are no raw tables at {location}")
    return read_raw_or_empty(spark, location, feed, all_fields)


def read_raw_tables(
    spark: SparkSession, location: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables into a dict keyed by table name."""
    return {feed.table: read_raw(spark, location, feed) for feed in feeds}


def copy_raw_tables(
    spark: SparkSession, source: str, raw_location: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Seed ``raw_location`` by copying the raw tables at ``source`` as its first batch."""

    def copy_table(feed: Feed) -> None:
        raw = read_raw(spark, source, feed, all_fields=True)
        ParquetLog(spark, raw_location, feed.table).append(raw, "copy")

    run_concurrently(spark, *(partial(copy_table, feed) for feed in feeds))


def read_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files as a stream, passing ``options`` to Spark's file source."""
    if Folder(spark, path).is_file():
        # The file source only accepts a directory or glob, so express a single file as a glob.
        parent, sep, filename = path.rpartition("/")
        path = f"{parent}{sep}{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .options(**_STREAM_OPTIONS | options)
        .parquet(path)
    )


def read_raw_stream(
    spark: SparkSession, location: str, feed: Feed, **options: str
) -> DataFrame:
    """Stream a feed's raw log: the same files that ``read_raw`` reads, plus any added later."""
    path_glob = ParquetLog(spark, location, feed.table).pattern()
    return read_stream(
        spark, path_glob, feed.schema, recursiveFileLookup="true", **options
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
