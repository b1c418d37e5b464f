"""Input readers and fixed run timestamps shared by the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators import marts
from quotemart.operators.metrics import with_metrics
from quotemart.operators.models import PRICE_FACT
from quotemart.operators.staging import (
    filter_extracted_before,
    stage_companies,
    stage_prices,
)
from quotemart.plans.facts import get_fact_table, merge_price_log
from quotemart.sources.feeds import DAILY, OVERVIEW
from quotemart.sources.inputs import parquet_path, read_raw, read_responses
from quotemart.sources.scratch import create_scratch_folder
from quotemart.sources.tables import Schema, Table

RESPONSES_TABLE = "api_responses"

# Run timestamps are fixed to keep query results reproducible.
EARLIER_RUN_AT = datetime(2026, 6, 25, tzinfo=timezone.utc)
RUN_AT = datetime(2026, 6, 28, 12, tzinfo=timezone.utc)

# Daily partitions are only worthwhile once a single session has enough data to fill a file.
FACT_GRAIN = "month"


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed API responses in ``folder``."""
    return read_responses(spark, parquet_path(folder, RESPONSES_TABLE))


def read_staged_bars(
    spark: SparkSession, folder: str, fold_first: bool = False
) -> DataFrame:
    """Read and stage the raw daily price log in ``folder``."""
    return stage_prices(read_raw(spark, folder, DAILY), fold_first=fold_first)


def read_staged_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Read and stage the raw company profile log in ``folder``."""
    return stage_companies(read_raw(spark, folder, OVERVIEW))


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalized report lazily, so that Spark can prune unused columns."""
    return marts.ticker_report(
        with_metrics(read_staged_bars(spark, folder)),
        read_staged_companies(spark, folder),
    )


def create_scratch_schema(spark: SparkSession) -> Schema:
    """Create an empty schema in scratch space."""
    return Schema(spark, create_scratch_folder(spark, "tables"), "scratch")


def scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a scratch table that has not been written yet."""
    return create_scratch_schema(spark).table(name)


def scratch_fact(spark: SparkSession, name: str, grain: str = FACT_GRAIN) -> Table:
    """Return a handle to a date-partitioned scratch table that has not been written yet."""
    return get_fact_table(create_scratch_schema(spark), name, grain)


def build_merged_fact(spark: SparkSession, folder: str) -> Table:
    """Build a new price fact table by merging the earlier run and then the current run."""
    raw = read_raw(spark, folder, DAILY)
    fact = scratch_fact(spark, PRICE_FACT)
    merge_price_log(fact, filter_extracted_before(raw, EARLIER_RUN_AT), EARLIER_RUN_AT)
    return merge_price_log(fact, raw, RUN_AT)
