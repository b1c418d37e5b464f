"""Streaming queries, each run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from quotemart.operators.frames import union_with_tag
from quotemart.operators.responses import is_accepted
from quotemart.queries.common import RESPONSES_TABLE, read_staged_companies
from quotemart.schemas import EXTRACTED_AT, RESPONSES
from quotemart.sources.feeds import DAILY, FEEDS
from quotemart.sources.inputs import (
    parquet_path,
    read_raw_or_empty,
    read_raw_stream,
    read_stream,
)
from quotemart.sources.scratch import create_scratch_folder
from quotemart.streaming import prices, responses
from quotemart.streaming.sinks import read_result


def _read_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_stream(spark, folder, DAILY)


def _read_response_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, parquet_path(folder, RESPONSES_TABLE), RESPONSES)


def stream_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw stream into a price fact table, applying corrections however late they are."""
    destination = create_scratch_folder(spark, "live")
    prices.upsert_prices(
        _read_price_stream(spark, folder), destination
    ).awaitTermination()
    return read_result(spark, destination, prices.LIVE_PRICES)


def stream_ticker_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a scorecard of the latest session and metrics for each ticker."""
    destination = create_scratch_folder(spark, "live")
    query = prices.maintain_scorecard(
        _read_price_stream(spark, folder),
        read_staged_companies(spark, folder),
        destination,
    )
    query.awaitTermination()
    return read_result(spark, destination, prices.SCORECARD)


def stream_restated_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions that were received with more than one distinct close."""
    destination = create_scratch_folder(spark, "live")
    query = prices.track_restatements(_read_price_stream(spark, folder), destination)
    query.awaitTermination()
    return read_result(spark, destination, prices.RESTATED_SESSIONS)


def stream_bar_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per raw bar and violated rule as bars arrive."""
    destination = create_scratch_folder(spark, "live")
    prices.emit_alerts(
        _read_price_stream(spark, folder), destination
    ).awaitTermination()
    return spark.read.parquet(f"{destination}/{prices.BAR_ALERTS}")


def stream_load_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load responses exactly once, then count responses and loaded rows per table and symbol."""
    raw_location = create_scratch_folder(spark, "raw")
    responses.load_continuously(
        _read_response_stream(spark, folder), raw_location
    ).awaitTermination()
    tables = {
        feed.table: read_raw_or_empty(spark, raw_location, feed) for feed in FEEDS
    }
    calls = read_result(spark, raw_location, responses.LOADED_CALLS)
    return (
        calls.unionByName(
            union_with_tag(tables, "table_name"), allowMissingColumns=True
        )
        .groupBy("table_name", "symbol")
        .agg(
            count_if(is_accepted()).alias("accepted"),
            count_if(~is_accepted()).alias("rejected"),
            count(EXTRACTED_AT).alias("rows_landed"),
            F.max(EXTRACTED_AT).alias("newest_extracted_at"),
        )
    )


def stream_extract_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count API calls, refusals and failures per hour and endpoint."""
    destination = create_scratch_folder(spark, "live")
    responses.track_health(
        _read_response_stream(spark, folder), destination
    ).awaitTermination()
    return read_result(spark, destination, responses.EXTRACT_HEALTH)


def stream_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of rejected responses within a loader run."""
    destination = create_scratch_folder(spark, "live")
    responses.detect_bursts(
        _read_response_stream(spark, folder), destination
    ).awaitTermination()
    return read_result(spark, destination, responses.FAILURE_BURSTS)
