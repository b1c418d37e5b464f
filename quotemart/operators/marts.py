"""Transformations that build the four published mart tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, struct

from quotemart.functions.clock import timestamp_literal
from quotemart.functions.prices import trend_label
from quotemart.functions.rows import surrogate_key
from quotemart.schemas import (
    BAR_KEY,
    BAR_VALUES,
    EXTRACTED_AT,
    LOADED_AT,
    METRICS,
    PRICES,
    PROFILE,
    TREND_FLAG,
)

PRICE_KEY = "daily_price_key"
PERFORMANCE_COLUMNS = (*BAR_KEY, *PRICES, "daily_return", *METRICS, "volume")


def build_company_dimension(
    companies_df: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Return each ticker's current profile with ``run_at`` (default: now) as its load timestamp."""
    return companies_df.withColumn(LOADED_AT, timestamp_literal(run_at))


def with_price_key(bars_df: DataFrame) -> DataFrame:
    """Prepend a surrogate key based only on ticker and date, so it is stable under restatements."""
    return bars_df.select(surrogate_key(*BAR_KEY).alias(PRICE_KEY), "*")


def build_price_fact(bars_df: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Build the price fact table by adding a surrogate key and load timestamp to the bars."""
    return with_price_key(bars_df).withColumn(LOADED_AT, timestamp_literal(run_at))


def build_performance_fact(
    rolling_df: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Build the main mart: price, return, averages, volatility and trend per ticker and session."""
    return rolling_df.select(
        *PERFORMANCE_COLUMNS, EXTRACTED_AT, timestamp_literal(run_at).alias(LOADED_AT)
    )


def latest_session_date(bars_df: DataFrame) -> Column:
    """Return the latest trade date across all tickers as a scalar subquery.

    The subquery deliberately reads the same staging rows and columns as a join on ticker. If the
    bars aren't materialized, Spark can then reuse the staging shuffles instead of rescanning the
    log.
    """
    max_trade_date = F.max(struct("trade_date", EXTRACTED_AT))["trade_date"]
    return bars_df.where(isnotnull("ticker")).agg(max_trade_date).scalar()


def ticker_report(
    performance_df: DataFrame, companies_df: DataFrame, latest_date: date | None = None
) -> DataFrame:
    """Build the denormalized dashboard table: performance, profile, trend label and recency.

    Tickers without a profile are dropped, but their sessions still count towards the latest date.
    The dimension grows with the number of tickers, so Spark picks the join strategy from its
    runtime size. Passing ``latest_date`` avoids an extra scan of ``performance_df``.
    """
    reference_date = (
        lit(latest_date) if latest_date else latest_session_date(performance_df)
    )
    days_from_latest = datediff(reference_date, "trade_date").cast("bigint")
    return (
        performance_df.withColumn("days_from_latest", days_from_latest)
        .join(companies_df.select("ticker", *PROFILE), "ticker")
        .select(
            "ticker",
            *PROFILE,
            "trade_date",
            *BAR_VALUES,
            "daily_return",
            *METRICS,
            trend_label(col(TREND_FLAG)).alias("trend_label"),
            (col("days_from_latest") == 0).alias("is_latest_session"),
            "days_from_latest",
        )
    )
