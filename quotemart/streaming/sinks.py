"""Helpers for starting checkpointed streaming queries and reading their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemart.sources.files import Folder
from quotemart.sources.logs import ParquetLog
from quotemart.sources.tables import Schema


def start(
    writer: DataStreamWriter, destination: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. Without an ``interval``, it processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{destination}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, Schema, str], None],
    destination: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, schema, batch_name)`` per micro-batch."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        schema = Schema(batch_df.sparkSession, destination, name)
        process_batch(batch_df, schema, _make_batch_name(batch_df, batch_id))
        schema.save()

    return start(writer.foreachBatch(run_batch), destination, name, interval)


def require_same_source(source: ParquetLog, destination: str) -> None:
    """Raise if the source log has been replaced, since the output still reflects its old rows."""
    checkpoints = Folder(source.spark, f"{destination}/_checkpoints")
    if not checkpoints.has(source.name):
        checkpoints.create_text(source.name, source.pattern())
    elif (saved_pattern := checkpoints.read_text(source.name)) != source.pattern():
        raise ValueError(
            f"{destination} was filled from {saved_pattern}; start at a new destination"
        )


def read_result(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Read the current output of the named streaming job."""
    schema = Schema(spark, destination, name)
    schema.refresh()
    return spark.table(f"{schema.name}.{name}")


def _make_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays and unique across checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"
