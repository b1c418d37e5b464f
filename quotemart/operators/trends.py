"""Per-ticker price analysis: moving average crossovers, trend periods, splits and drawdowns.

Each operator reuses the shuffle by ticker that the metrics already require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    rint,
    struct,
    try_divide,
    when,
)

from quotemart.functions.prices import fractional_change, trend_label
from quotemart.functions.rows import case_when
from quotemart.functions.windows import (
    ticker_window,
    preceding_window,
    cumulative_window,
    unbounded_window,
)
from quotemart.schemas import BAR_KEY, MA_30, MA_50, TREND_FLAG

# Recognised ratios for both forward and reverse splits.
SPLIT_RATIOS = (2, 3, 4, 5, 10)


def find_crossovers(
    rolling_metrics: DataFrame, horizons: Sequence[int] = (5, 20)
) -> DataFrame:
    """Return sessions where the trend flag changes, with the forward return for each horizon."""
    trend_flag = col(TREND_FLAG)
    close = col("close_price")
    forward_returns = {
        f"return_{n}_sessions": fractional_change(
            close, lead(close, n).over(ticker_window())
        )
        for n in horizons
    }
    return (
        rolling_metrics.withColumns(
            {
                **forward_returns,
                "_turned": trend_flag != lag(trend_flag).over(ticker_window()),
            }
        )
        .where("_turned")
        .select(
            *BAR_KEY,
            when(trend_flag, "golden").otherwise("death").alias("direction"),
            "close_price",
            MA_30,
            MA_50,
            *forward_returns,
        )
    )


def find_trend_periods(rolling_metrics: DataFrame) -> DataFrame:
    """Find contiguous uptrends and downtrends with their length and return.

    A null trend flag ends the current period.
    """
    trend_flag = col(TREND_FLAG)
    flagged_df = rolling_metrics.withColumns(
        {
            "_turned": ~trend_flag.eqNullSafe(lag(trend_flag).over(ticker_window())),
            "_is_last": lead("trade_date").over(ticker_window()).isNull(),
        }
    )
    return (
        flagged_df.withColumn(
            "_spell", count_if("_turned").over(cumulative_window(ticker_window()))
        )
        .where(trend_flag.isNotNull())
        .groupBy("ticker", "_spell", TREND_FLAG)
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("sessions"),
            min_by("close_price", "trade_date").alias("start_close"),
            max_by("close_price", "trade_date").alias("end_close"),
            F.max("_is_last").alias("is_open"),
        )
        .select(
            "ticker",
            "start_date",
            "end_date",
            trend_label(trend_flag).alias("trend_label"),
            "sessions",
            "start_close",
            "end_close",
            fractional_change(col("start_close"), col("end_close")).alias(
                "spell_return"
            ),
            "is_open",
        )
    )


def _infer_split_ratio(prev_close: Column, open_price: Column) -> Column:
    """Return the known split ratio that matches the overnight price gap within 10%, or 1."""

    def is_within_tolerance(price: Column, expected: Column) -> Column:
        return (price * 10).between(expected * 9, expected * 11)

    ratio = case_when(
        case
        for k in SPLIT_RATIOS
        for case in (
            (is_within_tolerance(prev_close, open_price * k), float(k)),
            (is_within_tolerance(open_price, prev_close * k), 1 / k),
        )
    )
    return coalesce(when((prev_close > 0) & (open_price > 0), ratio), lit(1.0))


def adjust_for_splits(returns: DataFrame) -> DataFrame:
    """Compute split-adjusted closes and returns, inferring splits from overnight price gaps."""
    ratio = col("split_ratio")
    close = col("close_price").cast("double")
    # Descending order makes "all later rows" an expanding frame, which Spark computes in one pass.
    later_sessions_window = preceding_window(
        Window.partitionBy("ticker").orderBy(desc("trade_date"))
    )
    split_day_return = (
        try_divide(close * ratio, col("prev_close_price").cast("double")) - 1
    )
    return (
        returns.withColumn(
            "split_ratio",
            _infer_split_ratio(col("prev_close_price"), col("open_price")),
        )
        .withColumn(
            "adjustment_factor",
            coalesce(product(ratio).over(later_sessions_window), lit(1.0)),
        )
        .select(
            *BAR_KEY,
            "close_price",
            "split_ratio",
            "adjustment_factor",
            try_divide(close, "adjustment_factor").alias("adjusted_close"),
            when(ratio == 1, col("daily_return"))
            .otherwise(split_day_return)
            .alias("adjusted_return"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown from a peak close, and its recovery date if any."""
    close, peak = col("close_price"), col("_peak")
    history_window = cumulative_window(ticker_window())
    is_new_peak = ~peak.eqNullSafe(lag(peak).over(ticker_window()))
    # The minimum struct is the deepest drawdown, with ties going to the earliest date. The depth is
    # rounded so that floating-point error cannot break a tie.
    drawdown = fractional_change(peak, close)
    drawdown_struct = struct(
        rint(drawdown * 1e14).alias("depth"),
        col("trade_date").alias("trough_date"),
        drawdown.alias("change"),
        "peak_date",
        peak.alias("peak"),
    )
    has_recovered = (col("trade_date") > col("worst.trough_date")) & (
        close >= col("worst.peak")
    )
    has_drawdown = col("worst.change") < 0
    return (
        bars.where(close > 0)
        .withColumn("_peak", F.max(close).over(history_window))
        .withColumn("peak_date", when(is_new_peak, col("trade_date")))
        .withColumn("peak_date", F.max("peak_date").over(history_window))
        .withColumn(
            "worst", F.min(drawdown_struct).over(unbounded_window(ticker_window()))
        )
        .groupBy("ticker", "worst")
        .agg(
            count("*").alias("sessions"),
            F.min(when(has_recovered, col("trade_date"))).alias("recovery_date"),
        )
        .select(
            "ticker",
            "sessions",
            F.abs("worst.change").alias("max_drawdown"),
            when(has_drawdown, col("worst.peak_date")).alias("peak_date"),
            when(has_drawdown, col("worst.trough_date")).alias("trough_date"),
            when(has_drawdown, col("recovery_date")).alias("recovery_date"),
        )
    )
