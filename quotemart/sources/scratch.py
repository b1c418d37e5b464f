"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotemart.sources.buckets import BucketSpec
from quotemart.sources.files import Folder

_PARTITIONS_PER_KEY_FILE = 16

# Only Spark reads scratch files, so they can use encodings that some Parquet readers don't support.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, kept until the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    Folder(spark, path).create_until_exit()
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    Use this for results shared by several branches of a plan: they are computed once, each branch
    benefits from column pruning, and losing an executor causes no recomputation.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_buckets(
    rows: DataFrame, purpose: str, sort_columns: Iterable[str]
) -> DataFrame:
    """Materialize rows already hash-partitioned by the first sort column, keeping them bucketed."""
    spark = rows.sparkSession
    path = Folder(spark, f"{create_scratch_folder(spark, purpose)}/rows").uri()
    return BucketSpec.as_shuffled(spark, sort_columns).write(
        rows, path, **_DELTA_ENCODING_OPTIONS
    )


def materialize_keys(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize IDs or other narrow rows, coalescing them to avoid small files.

    Shuffle partitions are sized for full records and would yield thousands of kilobyte-sized files.
    """
    spark = rows.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_KEY_FILE
    )
    return materialize(
        rows.coalesce(max(num_files, spark.sparkContext.defaultParallelism)), purpose
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
