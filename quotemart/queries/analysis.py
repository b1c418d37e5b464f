"""Trend, risk and correlation analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemart.operators import (
    backtests,
    peers,
    similarity,
    smoothing,
    trends,
    valuation,
)
from quotemart.operators.market import build_return_series, compute_risk_profiles
from quotemart.operators.metrics import daily_returns, rolling_windows
from quotemart.queries.common import read_staged_bars, read_staged_companies, report
from quotemart.sources.feeds import OVERVIEW
from quotemart.sources.inputs import read_raw


def trend_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find crossovers of the 30- and 50-session moving averages, with the subsequent price move."""
    return trends.find_crossovers(rolling_windows(read_staged_bars(spark, folder)))


def trend_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's continuous uptrend and downtrend periods."""
    return trends.find_trend_periods(rolling_windows(read_staged_bars(spark, folder)))


def trend_following_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest holding each ticker only during uptrends against buy-and-hold."""
    return backtests.backtest_trend_following(
        rolling_windows(read_staged_bars(spark, folder))
    )


def value_at_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often losses exceeded the 99% value at risk implied by the published volatility."""
    return backtests.backtest_value_at_risk(report(spark, folder))


def exponential_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted averages and volatility, which lag less than fixed windows."""
    return smoothing.exponential_trend(daily_returns(read_staged_bars(spark, folder)))


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return closes and returns adjusted for likely stock splits."""
    return trends.adjust_for_splits(daily_returns(read_staged_bars(spark, folder)))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and whether the price recovered."""
    return trends.max_drawdown(read_staged_bars(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's beta, alpha and R-squared against the market."""
    profiles = compute_risk_profiles(read_staged_bars(spark, folder))
    return profiles.select("ticker", "observations", "beta", "alpha", "r_squared")


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's top five industry peers by return correlation."""
    return peers.correlated_peers(
        build_return_series(read_staged_bars(spark, folder)),
        read_staged_companies(spark, folder),
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers with highly correlated returns, such as the share classes of a company."""
    return peers.comovement_groups(
        build_return_series(read_staged_bars(spark, folder)),
        read_staged_companies(spark, folder),
    )


def approx_similar_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of tickers with nearly identical returns across the whole market."""
    return similarity.find_similar_pairs(
        build_return_series(read_staged_bars(spark, folder))
    )


def peer_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each company's valuation multiples, margins and growth with its industry peers."""
    raw = read_raw(spark, folder, OVERVIEW, all_fields=True)
    return valuation.with_peer_stats(
        valuation.get_current_metrics(raw, read_staged_companies(spark, folder))
    )
