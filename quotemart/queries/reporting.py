"""Queries for dashboards, long-horizon rollups and data coverage."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators import (
    calendar,
    dashboard,
    horizons,
    marts,
    metrics,
    rollups,
    sketches,
)
from quotemart.operators.staging import stage_weekly_prices
from quotemart.plans.stage import quarantine
from quotemart.queries.common import (
    read_staged_bars,
    read_staged_companies,
    report,
    create_scratch_schema,
)
from quotemart.sources.feeds import DAILY, WEEKLY
from quotemart.sources.inputs import read_raw, read_raw_tables
from quotemart.sources.scratch import materialize

log = logging.getLogger(__name__)

CHART_SECTORS = ("TECHNOLOGY", "FINANCIAL SERVICES", "HEALTHCARE")


def latest_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's close, return, volatility and trend for the latest market session."""
    recent_metrics = metrics.with_metrics(
        metrics.get_latest_bars(read_staged_bars(spark, folder))
    )
    return dashboard.latest_scorecard(
        marts.ticker_report(recent_metrics, read_staged_companies(spark, folder))
    )


def trend_series(
    spark: SparkSession,
    folder: str,
    days: int = 30,
    sectors: Sequence[str] = CHART_SECTORS,
) -> DataFrame:
    """Return recent closes and moving averages in the given sectors, for the dashboard chart."""
    return dashboard.trend_series(report(spark, folder), days, sectors)


def market_cap_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's market cap from the report, in the company's own currency."""
    return dashboard.market_caps(report(spark, folder))


def sector_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate breadth, trend, returns and typical volatility by sector, currency and session."""
    return dashboard.sector_summary(report(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and losers for each session."""
    return dashboard.top_movers(report(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up to one bar per ticker and calendar month, with its return. Log volume overflows."""
    monthly = materialize(
        rollups.monthly_bars(read_staged_bars(spark, folder)), "months"
    )
    if overflow_count := monthly.where("volume_overflows").count():
        log.error("%d monthly volumes exceed 64 bits and show as null", overflow_count)
    return monthly.drop("volume_overflows")


def staged_weekly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid bar per ticker and week; quarantine invalid rows."""
    raw = read_raw(spark, folder, WEEKLY)
    quarantine(raw, WEEKLY, create_scratch_schema(spark))
    return stage_weekly_prices(raw)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 10- and 40-week moving averages, 52-week volatility and the long-term trend."""
    return metrics.weekly_trend(stage_weekly_prices(read_raw(spark, folder, WEEKLY)))


def weekly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each weekly bar against the daily bars for the same week."""
    weekly_bars = stage_weekly_prices(read_raw(spark, folder, WEEKLY))
    return rollups.reconcile_weeks(weekly_bars, read_staged_bars(spark, folder))


def long_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's daily closes and earlier weekly closes, tagged with the source feed."""
    weekly_bars = stage_weekly_prices(read_raw(spark, folder, WEEKLY))
    return horizons.build_extended_history(read_staged_bars(spark, folder), weekly_bars)


def trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's trailing return over seven horizons, from one month to ten years."""
    return horizons.trailing_returns(long_price_history(spark, folder))


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges to backfill: trading days on which a ticker has no bar."""
    return calendar.find_missing_sessions(read_staged_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and month."""
    return sketches.estimate_return_quantiles(report(spark, folder))


def approx_raw_log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duplication in the raw price logs, per month and overall."""
    return sketches.profile_price_logs(read_raw_tables(spark, folder, (DAILY, WEEKLY)))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's heavy hitters: over-fetched symbols that dominate the raw daily log."""
    return sketches.find_heavy_hitters(read_raw(spark, folder, DAILY))
