"""Backtests of the published signals. Each signal is applied with a one-session lag."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expm1, lag, log1p, trunc, when

from quotemart.functions.prices import SESSIONS_PER_YEAR, is_valid_return
from quotemart.functions.windows import ticker_window
from quotemart.schemas import TREND_FLAG, VOLATILITY


def backtest_trend_following(rolling_df: DataFrame) -> DataFrame:
    """Compare each ticker's return when held only in uptrends with its buy-and-hold return.

    Both cover the same sessions: those whose previous session has a known trend, excluding likely
    splits and data errors. Transaction costs are ignored.
    """
    is_invested = col("invested")
    log_return = log1p("daily_return")
    return (
        rolling_df.withColumn("invested", lag(TREND_FLAG).over(ticker_window()))
        .where(is_invested.isNotNull() & is_valid_return("daily_return"))
        .groupBy("ticker")
        .agg(
            count("*").alias("sessions"),
            count_if(is_invested).alias("sessions_invested"),
            expm1(F.sum(when(is_invested, log_return).otherwise(0.0))).alias(
                "trend_return"
            ),
            expm1(F.sum(log_return)).alias("hold_return"),
        )
    )


def backtest_value_at_risk(report_df: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Count value-at-risk (VaR) breaches per sector and month, using prior-session volatility.

    The VaR limit assumes normally distributed returns. If it is well calibrated, ``breach_rate``
    is about ``1 - confidence``; a higher rate shows how far volatility understates the risk.
    """
    var_multiplier = NormalDist().inv_cdf(confidence) / math.sqrt(SESSIONS_PER_YEAR)
    loss = -col("daily_return")
    var_limit = col("limit")
    return (
        report_df.withColumn(
            "limit", lag(VOLATILITY).over(ticker_window()) * var_multiplier
        )
        .where(var_limit.isNotNull() & is_valid_return("daily_return"))
        .groupBy("sector", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("observations"),
            count_if(loss > var_limit).alias("breaches"),
        )
        .withColumn("breach_rate", col("breaches") / col("observations"))
    )
