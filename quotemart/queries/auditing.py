"""Change history and point-in-time queries over the append-only raw logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemart.operators import history, indices
from quotemart.operators.metrics import daily_returns
from quotemart.operators.staging import price_observations, profile_observations
from quotemart.operators.timeline import Timeline
from quotemart.operators.trends import adjust_for_splits
from quotemart.plans.stage import quarantine
from quotemart.queries.common import (
    read_staged_bars,
    create_scratch_schema,
    scratch_table,
)
from quotemart.schemas import BAR_KEY
from quotemart.session import run_concurrently
from quotemart.sources.feeds import DAILY, OVERVIEW
from quotemart.sources.inputs import read_raw
from quotemart.sources.scratch import materialize


def _read_price_observations(spark: SparkSession, folder: str) -> DataFrame:
    return price_observations(read_raw(spark, folder, DAILY))


def _build_session_timeline(spark: SparkSession, folder: str) -> Timeline:
    """Size the timeline by extracts per symbol, since a session appears at most once per extract."""
    return history.SESSION_TIMELINE.fitted_to(
        read_raw(spark, folder, DAILY), ["symbol"]
    )


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find every change the API made to a previously reported bar."""
    observations = price_observations(
        read_raw(spark, folder, DAILY), only_reworded=True
    )
    return history.find_restatements(
        observations, _build_session_timeline(spark, folder)
    )


def restatement_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the age distribution of restatements, to help size the merge lookback window."""
    return history.restatement_ages(price_restatements(spark, folder))


def raw_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the daily log to one row per bar version and quarantine unparseable rows."""
    raw = read_raw(spark, folder, DAILY)
    compacted_table = scratch_table(spark, "bar_versions")
    observations = price_observations(raw, fold_first=True)
    versions = history.build_bar_versions(
        observations, _build_session_timeline(spark, folder)
    )
    run_concurrently(
        spark,
        partial(compacted_table.replace, versions),
        partial(quarantine, raw, DAILY, create_scratch_schema(spark)),
    )
    return compacted_table.read()


def signals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend signal as of each extract, and whether later data reversed it."""
    return history.signals_as_known(_read_price_observations(spark, folder))


def _build_company_versions(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder, OVERVIEW)
    timeline = history.TICKER_TIMELINE.fitted_to(raw, ["symbol"])
    return history.build_company_versions(profile_observations(raw), timeline)


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write company profiles as a Type 2 slowly changing dimension and return the stored rows."""
    return (
        scratch_table(spark, "company_history")
        .replace(_build_company_versions(spark, folder))
        .read()
    )


def bars_with_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each bar to the company profile known as of its trade date."""
    return history.with_profile_as_of(
        read_staged_bars(spark, folder), _build_company_versions(spark, folder)
    ).select(
        *BAR_KEY,
        "close_price",
        col("profile.version").alias("profile_version"),
        col("profile.valid_from").alias("profile_valid_from"),
        "profile.company_name",
        "profile.sector",
        "profile.currency",
        "profile.market_cap",
    )


def profile_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find all field-level profile changes between consecutive extracts."""
    raw = read_raw(spark, folder, OVERVIEW, all_fields=True)
    return history.detect_field_changes(raw, history.SYMBOL_TIMELINE.fitted_to(raw))


def sector_index_members(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sector index constituents, weighted by market caps known before the month."""
    return indices.compute_monthly_constituents(
        read_staged_bars(spark, folder), _build_company_versions(spark, folder)
    )


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price index per sector and currency, rebalanced monthly without look-ahead bias."""
    adjusted_bars = materialize(
        adjust_for_splits(daily_returns(read_staged_bars(spark, folder))), "adjusted"
    )
    constituents = indices.compute_monthly_constituents(
        adjusted_bars, _build_company_versions(spark, folder)
    )
    return indices.compute_index_levels(
        materialize(constituents, "members"), adjusted_bars
    )
