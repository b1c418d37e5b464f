"""Daily bars rolled up to longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    lag,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from quotemart.functions.prices import fractional_change
from quotemart.functions.rows import all_of
from quotemart.schemas import BAR_VALUES, RAW_BAR_VALUES


def _total_volume(name: str) -> tuple[Column, Column]:
    """Return the total volume aliased as ``name`` (null on 64-bit overflow) and an overflow flag."""
    decimal_sum = F.sum(col("volume").cast("decimal(19,0)"))
    bigint_sum = decimal_sum.try_cast("bigint")
    return bigint_sum.alias(name), (
        decimal_sum.isNotNull() & bigint_sum.isNull()
    ).alias("volume_overflows")


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and calendar month, with the month-over-month return.

    ``volume_overflows`` distinguishes a 64-bit overflow from a month with no volume data.
    """

    def date_if_present(name: str) -> Column:
        return when(isnotnull(name), col("trade_date"))

    monthly = bars.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("sessions"),
        min_by("open_price", date_if_present("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", date_if_present("close_price")).alias("close_price"),
        *_total_volume("volume"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = lag("month_start").over(ticker_window) == add_months(
        "month_start", -1
    )
    change = fractional_change(
        lag("close_price").over(ticker_window), col("close_price")
    )
    return monthly.withColumn("monthly_return", when(is_consecutive, change))


def reconcile_weeks(weekly_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Reconcile each weekly bar with the daily bars from that week's Monday through its trade date.

    If the summed daily volume overflows 64 bits, it is null and the week's status is ``differ``.
    """
    week_key = ["ticker", "week_start"]
    reported = weekly_bars.select(
        *week_key, "trade_date", struct(*BAR_VALUES).alias("reported")
    )
    daily = daily_bars.select(
        col("ticker").alias("daily_ticker"), col("trade_date").alias("day"), *BAR_VALUES
    )
    join_condition = (
        (col("daily_ticker") == col("ticker"))
        & (trunc("day", "week") == col("week_start"))
        & (col("day") <= col("trade_date"))
    )
    aggregated = (
        reported.join(daily, join_condition, "left")
        .groupBy(*reported.columns)
        .agg(
            count("day").alias("daily_sessions"),
            min_by("open_price", "day").alias("daily_open"),
            F.max("high_price").alias("daily_high"),
            F.min("low_price").alias("daily_low"),
            max_by("close_price", "day").alias("daily_close"),
            *_total_volume("daily_volume"),
        )
    )
    values_match = ~col("volume_overflows") & all_of(
        col(f"daily_{field}").eqNullSafe(col("reported")[name])
        for field, name in zip(RAW_BAR_VALUES, BAR_VALUES)
    )
    status = when(col("daily_sessions") == 0, "no_daily").when(values_match, "agree")
    reconciled = aggregated.withColumn("status", status.otherwise("differ"))
    return reconciled.drop("reported", "volume_overflows")
