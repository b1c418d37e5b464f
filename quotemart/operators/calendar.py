"""Infer the trading calendar from price bars and detect gaps in each ticker's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lead,
    when,
)

from quotemart.functions.windows import (
    ticker_window,
    preceding_window,
    cumulative_window,
)
from quotemart.schemas import BAR_KEY
from quotemart.sources.scratch import materialize


def _with_lag_and_lead(bars: DataFrame) -> DataFrame:
    return bars.select(
        *BAR_KEY,
        lag("trade_date").over(ticker_window()).alias("previous_date"),
        lead("trade_date").over(ticker_window()).isNull().alias("is_last"),
    )


def _build_trading_calendar(sessions_df: DataFrame) -> DataFrame:
    """Return one row per date with a bar, with running market day counts and adjacent market days.

    The row count is bounded by the number of dates, so unpartitioned windows and broadcasting are
    safe.
    """
    daily_counts_df = sessions_df.groupBy("trade_date").agg(
        count("*").alias("trading"),
        count_if(isnull("previous_date")).alias("starting"),
        count_if("is_last").alias("ending"),
    )
    date_window = Window.orderBy("trade_date")
    following_window = preceding_window(Window.orderBy(desc("trade_date")))
    num_listed = F.sum(col("starting") - col("ending")).over(
        cumulative_window(date_window)
    ) + col("ending")
    return daily_counts_df.withColumn(
        "market_day", when(2 * col("trading") > num_listed, col("trade_date"))
    ).select(
        "trade_date",
        count("market_day")
        .over(preceding_window(date_window))
        .alias("market_days_before"),
        count("market_day")
        .over(cumulative_window(date_window))
        .alias("market_days_through"),
        F.max("market_day")
        .over(preceding_window(date_window))
        .alias("previous_market_day"),
        F.min("market_day").over(following_window).alias("next_market_day"),
    )


def find_missing_sessions(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive market days missing between a ticker's first and last bar.

    A market day is a date on which more than half of the tickers whose history spans it have a bar.
    Gaps are derived from adjacent bars, which avoids cross joining tickers with the calendar.
    """
    sessions_df = materialize(_with_lag_and_lead(bars), "sessions")
    calendar_df = _build_trading_calendar(sessions_df)
    before_gap_df = calendar_df.select(
        col("trade_date").alias("previous_date"),
        "market_days_through",
        "next_market_day",
    )
    after_gap_df = calendar_df.select(
        "trade_date", "market_days_before", "previous_market_day"
    )
    num_missing = col("market_days_before") - col("market_days_through")
    # Gaps-and-islands key: gaps separated only by bars on non-market days share it and are merged.
    gap_id = col("market_days_before") - F.sum(num_missing).over(
        cumulative_window(ticker_window())
    )
    return (
        sessions_df.join(broadcast(before_gap_df), "previous_date")
        .join(broadcast(after_gap_df), "trade_date")
        .where(num_missing > 0)
        .withColumn("hole", gap_id)
        .groupBy("ticker", "hole")
        .agg(
            F.min("next_market_day").alias("first_missing"),
            F.max("previous_market_day").alias("last_missing"),
            F.sum(num_missing).alias("sessions_missing"),
        )
        .drop("hole")
    )
