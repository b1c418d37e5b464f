"""Dashboard queries over the denormalized ticker report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    row_number,
    try_divide,
    when,
)

from quotemart.functions.prices import is_valid_return
from quotemart.functions.rows import all_of
from quotemart.operators.medians import exact_median
from quotemart.schemas import MA_30, MA_50, UPTREND, VOLATILITY
from quotemart.sources.scratch import materialize


def latest_scorecard(report_df: DataFrame) -> DataFrame:
    """Return key metrics for each company that has a bar in the market's latest session."""
    return report_df.where("is_latest_session").select(
        "ticker",
        "company_name",
        "sector",
        "trade_date",
        "close_price",
        "daily_return",
        VOLATILITY,
        "trend_label",
    )


def trend_series(
    report_df: DataFrame, lookback_days: int, sectors: Sequence[str]
) -> DataFrame:
    """Return close prices, moving averages and volatility for the given sectors.

    Includes sessions up to ``lookback_days`` days before the latest session.
    """
    condition = (col("days_from_latest") <= lookback_days) & col("sector").isin(
        *sectors
    )
    return report_df.where(condition).select(
        "ticker",
        "sector",
        "trade_date",
        "days_from_latest",
        "close_price",
        MA_30,
        MA_50,
        VOLATILITY,
        "trend_label",
    )


def market_caps(report_df: DataFrame) -> DataFrame:
    """Return each company's market cap.

    The report repeats the value for every session, so it must not be summed.
    """
    return report_df.groupBy("ticker", "sector", "currency").agg(
        F.max("market_cap").alias("market_cap")
    )


def top_movers(report_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per session, excluding likely splits and data errors.

    Spark pushes the rank limit below the shuffle, so no task receives all rows of a session.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    return (
        report_df.where(is_valid_return(daily_return) & (daily_return != 0))
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "trade_date",
            "side",
            "position",
            "ticker",
            "company_name",
            "sector",
            "close_price",
            "daily_return",
        )
    )


def sector_summary(report_df: DataFrame) -> DataFrame:
    """Aggregate breadth, trend, mean returns and median volatility per sector and session.

    Also groups by currency, because market caps in different currencies are not comparable
    as weights.
    """
    keys = ["sector", "currency", "trade_date"]
    members_df = materialize(
        report_df.select(
            *keys,
            (col("trend_label") == UPTREND).alias("in_uptrend"),
            when(is_valid_return("daily_return"), col("daily_return")).alias("move"),
            when(col("market_cap") > 0, col("market_cap").cast("double")).alias(
                "weight"
            ),
            VOLATILITY,
        ),
        "sector-members",
    )
    daily_return = col("move")
    weight = col("weight")
    weighted_return = try_divide(
        F.sum(daily_return * weight), F.sum(when(daily_return.isNotNull(), weight))
    )
    totals_df = members_df.groupBy(*keys).agg(
        count("*").alias("tickers"),
        count_if("in_uptrend").alias("uptrend_tickers"),
        count_if(daily_return > 0).alias("advancers"),
        count_if(daily_return < 0).alias("decliners"),
        avg(daily_return).alias("mean_return"),
        weighted_return.alias("cap_weighted_return"),
    )
    medians_df = exact_median(members_df, keys, VOLATILITY)
    join_condition = all_of(
        col(f"totals.{key}").eqNullSafe(col(f"medians.{key}")) for key in keys
    )
    return (
        totals_df.alias("totals")
        .join(medians_df.alias("medians"), join_condition, "left")
        .select("totals.*", col("median").alias("median_volatility"))
    )
