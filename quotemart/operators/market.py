"""Per-ticker return series and risk metrics relative to the market."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from quotemart.functions.prices import SESSIONS_PER_YEAR, is_valid_return
from quotemart.operators.metrics import filter_valid_returns, with_returns
from quotemart.sources.scratch import materialize

# Minimum number of returns needed for meaningful per-ticker statistics.
MIN_OBSERVATIONS = 60


def build_return_series(bars_df: DataFrame) -> DataFrame:
    """Collect each ticker's valid ``returns`` and their epoch ``days`` into date-ordered arrays.

    The arrays hold at most one entry per date, so their size doesn't grow with the ticker count.
    """
    return_struct = struct(unix_date("trade_date").alias("day"), "daily_return")
    valid_returns = collect_list(when(is_valid_return("daily_return"), return_struct))
    return (
        with_returns(bars_df)
        .groupBy("ticker")
        .agg(sort_array(valid_returns).alias("entries"))
        .select(
            "ticker",
            col("entries.day").alias("days"),
            col("entries.daily_return").alias("returns"),
        )
    )


def filter_non_constant_series(
    series_df: DataFrame, min_observations: int
) -> DataFrame:
    """Keep series with at least ``min_observations`` returns that are not all equal."""
    is_non_constant = array_min("returns") < array_max("returns")
    return series_df.where((size("returns") >= min_observations) & is_non_constant)


def filter_nonzero_series(series_df: DataFrame, min_observations: int) -> DataFrame:
    """Keep series with at least ``min_observations`` returns that are not all zero."""
    has_nonzero_return = (array_min("returns") < 0) | (array_max("returns") > 0)
    return series_df.where((size("returns") >= min_observations) & has_nonzero_return)


def compute_risk_profiles(
    bars_df: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each ticker's annualised return, volatility and OLS regression on the market.

    The market return is the equal-weighted mean of all valid returns on a date. It has only one
    row per date, so it is safe to broadcast regardless of the number of tickers.
    """
    returns_df = materialize(filter_valid_returns(bars_df), "returns")
    ticker_return = col("daily_return")
    market_return = col("market_return")
    # Average as decimals so the result doesn't depend on the merge order of partial aggregates.
    mean_return = avg(ticker_return.cast("decimal(20,20)")).cast("double")
    market_returns_df = returns_df.groupBy("trade_date").agg(
        mean_return.alias("market_return")
    )
    market_varies = F.min(market_return) < F.max(market_return)
    ticker_varies = F.min(ticker_return) < F.max(ticker_return)
    beta = when(
        market_varies,
        when(ticker_varies, regr_slope(ticker_return, market_return)).otherwise(0.0),
    )
    return (
        returns_df.join(broadcast(market_returns_df), "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            (avg(ticker_return) * SESSIONS_PER_YEAR).alias("annual_return"),
            (stddev_samp(ticker_return) * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            beta.alias("beta"),
            (avg(ticker_return) - beta * avg(market_return)).alias("alpha"),
            when(
                market_varies & ticker_varies, regr_r2(ticker_return, market_return)
            ).alias("r_squared"),
        )
        .where(col("observations") >= min_observations)
    )
