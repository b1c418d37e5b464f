"""Nightly job: load the day's API responses, then build, validate and publish the marts."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from quotemart.functions.clock import to_utc
from quotemart.plans.build import BuildResult, FactOptions, build_marts
from quotemart.plans.load import load_responses
from quotemart.quality.gate import Severities
from quotemart.sources.feeds import DAILY, OVERVIEW
from quotemart.sources.inputs import read_responses
from quotemart.sources.logs import ParquetLog

log = logging.getLogger(__name__)

# Weekly responses repeat decades of history and are loaded on their own schedule.
NIGHTLY_FEEDS = (DAILY, OVERVIEW)


def load_nightly_responses(
    spark: SparkSession,
    responses_path: str,
    raw_location: str,
    run_at: datetime,
    file_format: str = "parquet",
) -> None:
    """Load the nightly batch identified by ``run_at``, skipping it if already loaded."""
    batch_id = f"night-{to_utc(run_at).isoformat()}"
    if all(
        ParquetLog(spark, raw_location, feed.table).has(batch_id)
        for feed in NIGHTLY_FEEDS
    ):
        log.info("%s is loaded already", batch_id)
        return
    responses = read_responses(spark, responses_path, file_format)
    load_responses(responses, raw_location, NIGHTLY_FEEDS, batch_id)


def run_nightly(
    spark: SparkSession,
    responses_path: str,
    raw_location: str,
    destination: str,
    run_at: datetime,
    severities: Severities | None = None,
    fact_options: FactOptions = FactOptions(),
    hold_back_faulty: bool = False,
    file_format: str = "parquet",
    target: str | None = None,
) -> BuildResult:
    """Run the nightly job. Safe to retry with the same ``run_at`` after a failure at any step."""
    load_nightly_responses(spark, responses_path, raw_location, run_at, file_format)
    return build_marts(
        spark,
        raw_location,
        destination,
        run_at,
        severities,
        fact_options,
        hold_back_faulty,
        target,
    )
