"""Trailing returns over months and years, using daily history backfilled from the weekly feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from quotemart.functions.prices import fractional_change
from quotemart.operators.frames import union_with_tag
from quotemart.schemas import BAR_KEY

HORIZON_MONTHS = (1, 3, 6, 12, 36, 60, 120)


def build_extended_history(
    daily_bars_df: DataFrame, weekly_bars_df: DataFrame
) -> DataFrame:
    """Backfill each ticker's daily closes with earlier weekly closes, tagged by ``feed``.

    Only positive closes are kept.
    """
    feeds = {"daily": daily_bars_df, "weekly": weekly_bars_df}
    closes_df = union_with_tag(feeds, "feed").select(*BAR_KEY, "close_price", "feed")
    is_daily = col("feed") == "daily"
    first_daily_date = F.min(when(is_daily, col("trade_date"))).over(
        Window.partitionBy("ticker")
    )
    return (
        closes_df.where(col("close_price") > 0)
        .withColumn(
            "_covered", coalesce(col("trade_date") >= first_daily_date, lit(False))
        )
        .where(is_daily | ~col("_covered"))
        .drop("_covered")
    )


def trailing_returns(
    history_df: DataFrame, horizon_months: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute the trailing return per ticker and horizon.

    Each return ends at the ticker's last close and starts at the latest close at least one horizon
    earlier. All horizons are computed in one aggregation that reuses the history's partitioning.
    """
    close_struct = struct("trade_date", "close_price", "feed")

    def build_horizon_struct(months: int) -> Column:
        is_on_or_before_cutoff = col("trade_date") <= add_months("end_date", -months)
        start = F.max(when(is_on_or_before_cutoff, close_struct))
        return struct(lit(months).alias("months"), start.alias("start"))

    return (
        history_df.withColumn(
            "end_date", F.max("trade_date").over(Window.partitionBy("ticker"))
        )
        .groupBy("ticker", "end_date")
        .agg(
            max_by("close_price", "trade_date").alias("end_close"),
            array(*map(build_horizon_struct, horizon_months)).alias("horizons"),
        )
        .select("*", inline("horizons"))
        .select(
            "ticker",
            "months",
            "end_date",
            "end_close",
            col("start.trade_date").alias("start_date"),
            col("start.close_price").alias("start_close"),
            col("start.feed").alias("start_feed"),
        )
        .withColumn(
            "trailing_return", fractional_change(col("start_close"), col("end_close"))
        )
    )
