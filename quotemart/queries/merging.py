"""Incremental fact table maintenance, shown by replaying past runs from the append-only log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemart.operators.changes import merge_preview
from quotemart.operators.models import PERFORMANCE, PRICE_FACT
from quotemart.operators.staging import (
    filter_extracted_before,
    filter_extracted_since,
    stage_prices,
)
from quotemart.plans.facts import (
    merge_price_log,
    refresh_performance,
    repair_price_fact,
    retract,
)
from quotemart.queries.common import (
    EARLIER_RUN_AT,
    RUN_AT,
    read_staged_bars,
    scratch_fact,
    build_merged_fact,
)
from quotemart.sources.feeds import DAILY
from quotemart.sources.inputs import read_raw
from quotemart.streaming.prices import find_rule_violations

REPAIR_AT = datetime(2026, 6, 29, tzinfo=timezone.utc)


def incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price fact after an initial load and one merge with a three-day lookback."""
    return build_merged_fact(spark, folder).read()


def lookback_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the incremental merge: inserts, updates, rewrites and rows outside the lookback."""
    raw = read_raw(spark, folder, DAILY)
    return merge_preview(
        stage_prices(raw), stage_prices(filter_extracted_before(raw, EARLIER_RUN_AT))
    )


def fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged price fact after backfilling the bars missed by the lookback window."""
    fact = build_merged_fact(spark, folder)
    return repair_price_fact(fact, read_staged_bars(spark, folder), REPAIR_AT).read()


def performance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the performance mart after rewriting the trailing sessions affected by new rows."""
    raw = read_raw(spark, folder, DAILY)
    mart = scratch_fact(spark, PERFORMANCE)
    refresh_performance(
        mart, stage_prices(filter_extracted_before(raw, EARLIER_RUN_AT)), EARLIER_RUN_AT
    )
    refresh_performance(
        mart, stage_prices(filter_extracted_since(raw, EARLIER_RUN_AT)), RUN_AT
    )
    return mart.read()


def retract_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price fact after retracting extracts with bars dated after the extraction date."""
    raw = read_raw(spark, folder, DAILY)
    fact = merge_price_log(scratch_fact(spark, PRICE_FACT), raw, RUN_AT)
    future_dated_bars = find_rule_violations(raw).where(col("rule") == "future_date")
    return retract(fact, raw, future_dated_bars, REPAIR_AT).read()
