"""Returns, moving averages, volatility and the trend flag.

Metrics are computed with windows partitioned by ticker. Staging deduplicates to one bar per date,
so partition size is bounded by the number of dates regardless of how often a symbol was fetched,
and all windows share one shuffle and one sort. Window lengths are in bars, not calendar days.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    datediff,
    desc,
    lag,
    lead,
    lit,
    rint,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from quotemart.functions.prices import (
    SESSIONS_PER_YEAR,
    fractional_change,
    is_valid_return,
)
from quotemart.functions.windows import (
    ticker_window,
    cumulative_window,
    trailing_window,
)
from quotemart.schemas import (
    BAR_KEY,
    EXTRACTED_AT,
    MA_7,
    MA_30,
    MA_50,
    METRICS,
    MONEY,
    PRICES,
    TREND_FLAG,
    VOLATILITY,
)

RETURN_COLUMNS = (
    *BAR_KEY,
    "prev_trade_date",
    "days_since_prev_session",
    *PRICES,
    "prev_close_price",
    "daily_return",
    "volume",
    EXTRACTED_AT,
)
ROLLING_COLUMNS = (
    *BAR_KEY,
    "session_index",
    *PRICES,
    "prev_close_price",
    "daily_return",
    "days_since_prev_session",
    *METRICS,
    "volume",
    EXTRACTED_AT,
)

# Wide enough to sum one price per day for 10,000 years, while keeping subtraction exact.
_RUNNING_TOTAL_TYPE = DecimalType(MONEY.precision + 8, MONEY.scale)

# The smallest price increment, and the total below which a double safely resolves that increment.
_MONEY_QUANTUM = Decimal(1).scaleb(-MONEY.scale)
_MAX_EXACT_DOUBLE_TOTAL = 10 ** (15 - MONEY.scale)


@dataclass(frozen=True)
class TrendSpec:
    """Window lengths and column names for the trailing metrics.

    ``averages`` maps column names to window lengths. The ``flag`` column is true when the ``fast``
    moving average exceeds the ``slow`` one.
    """

    index: str
    returns: str
    averages: Mapping[str, int]
    volatility: str
    volatility_length: int
    periods_per_year: int
    flag: str
    fast: str
    slow: str

    @property
    def bars_needed(self) -> int:
        """Number of bars needed to compute all metrics for a row, including the row itself."""
        return max(*self.averages.values(), self.volatility_length + 1)


DAILY_TREND = TrendSpec(
    index="session_index",
    returns="daily_return",
    averages={MA_7: 7, MA_30: 30, MA_50: 50},
    volatility=VOLATILITY,
    volatility_length=30,
    periods_per_year=SESSIONS_PER_YEAR,
    flag=TREND_FLAG,
    fast=MA_30,
    slow=MA_50,
)
WEEKLY_TREND = TrendSpec(
    index="week_index",
    returns="weekly_return",
    averages={"close_ma_10_week": 10, "close_ma_40_week": 40},
    volatility="volatility_52_week",
    volatility_length=52,
    periods_per_year=52,
    flag="long_trend_flag",
    fast="close_ma_10_week",
    slow="close_ma_40_week",
)


def with_returns(bars_df: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add the previous bar's date and close, the days since that bar and the simple return."""
    window = window or ticker_window()
    lagged_df = bars_df.withColumns(
        {
            "prev_trade_date": lag("trade_date").over(window),
            "prev_close_price": lag("close_price").over(window),
        }
    )
    return lagged_df.withColumns(
        {
            "days_since_prev_session": datediff("trade_date", "prev_trade_date").cast(
                "bigint"
            ),
            "daily_return": fractional_change(
                col("prev_close_price"), col("close_price")
            ),
        }
    )


def with_trend_metrics(
    returns_df: DataFrame,
    spec: TrendSpec = DAILY_TREND,
    window: WindowSpec | None = None,
) -> DataFrame:
    """Add the row index, moving averages, annualised volatility and trend flag.

    A metric is null until its window is full. Volatility needs one extra row, because the first
    row of a partition has no return. Nulls inside a full window are ignored.
    """
    window = window or ticker_window()
    volatility_window = trailing_window(window, spec.volatility_length)
    running_totals_df = returns_df.withColumns(
        {
            spec.index: row_number().over(window).cast("bigint"),
            "_total": F.sum("close_price")
            .over(cumulative_window(window))
            .cast(_RUNNING_TOTAL_TYPE),
            "_closes": F.count("close_price").over(cumulative_window(window)),
            "_deviation": stddev_samp(spec.returns).over(volatility_window),
        }
    )
    row_index = col(spec.index)
    metrics = {
        name: when(row_index >= length, _trailing_mean(length, window))
        for name, length in spec.averages.items()
    }
    metrics[spec.volatility] = when(
        row_index > spec.volatility_length,
        col("_deviation") * math.sqrt(spec.periods_per_year),
    )
    return (
        running_totals_df.withColumns(metrics)
        .withColumn(spec.flag, col(spec.fast) > col(spec.slow))
        .drop("_total", "_closes", "_deviation")
    )


def _trailing_mean(length: int, window: WindowSpec) -> Column:
    """Compute the mean close over the last ``length`` bars from a difference of running totals.

    Spark recomputes a sliding frame for every row. Decimal arithmetic is exact, so subtracting
    the lagged running total gives the same sum in constant time per row.
    """
    total, count = (
        col(name) - coalesce(lag(name, length).over(window), lit(0))
        for name in ("_total", "_closes")
    )
    return _decimal_mean(total, count, length)


def _decimal_mean(total: Column, count: Column, length: int) -> Column:
    """Divide ``total`` by ``count``, rounding half away from zero to nine decimal places.

    Decimal division is slow, so typical totals take a fast path using scaled integer division.
    The fallback's casts keep enough precision for the ninth decimal place to be correct.
    """
    count_digits = len(str(length))
    total_double = total.cast("double")
    total_units = rint(total_double * 10**MONEY.scale).cast("bigint")
    mean_units = call_function("div", 2 * total_units + count, 2 * count)
    fast_path_mean = mean_units.cast(DecimalType(18, 0)) * lit(_MONEY_QUANTUM)
    fallback_mean = try_divide(
        total.cast(DecimalType(MONEY.precision + count_digits, MONEY.scale)),
        count.cast(DecimalType(count_digits, 0)),
    ).cast(MONEY)
    use_fast_path = (total_double > 0) & (total_double < _MAX_EXACT_DOUBLE_TOTAL)
    return when(use_fast_path, fast_path_mean.cast(MONEY)).otherwise(fallback_mean)


def aggregate_latest_trend(
    bars_df: DataFrame, keys: Sequence[str], spec: TrendSpec = DAILY_TREND
) -> DataFrame:
    """Compute the ``with_trend_metrics`` values for each group's latest bar in one aggregation.

    The input's ``age`` column numbers each group's bars from newest to oldest, starting at 0.
    Only the latest ``spec.bars_needed`` bars are required.
    """
    close = col("close_price")
    age = col("age")
    bar_count = F.count("*")
    prev_close = lead(close).over(Window.partitionBy(*keys).orderBy(age))

    def compute_moving_average(length: int) -> Column:
        recent_close = when(age < length, close)
        return when(
            bar_count >= length,
            _decimal_mean(F.sum(recent_close), F.count(recent_close), length),
        )

    return_stddev = stddev_samp(when(age < spec.volatility_length, col(spec.returns)))
    volatility = return_stddev * math.sqrt(spec.periods_per_year)
    return (
        bars_df.withColumn(spec.returns, fractional_change(prev_close, close))
        .groupBy(*keys)
        .agg(
            F.max("trade_date").alias("trade_date"),
            F.max(when(age == 0, close)).alias("close_price"),
            *(
                compute_moving_average(length).alias(name)
                for name, length in spec.averages.items()
            ),
            when(bar_count > spec.volatility_length, volatility).alias(spec.volatility),
        )
        .withColumn(spec.flag, col(spec.fast) > col(spec.slow))
    )


def with_metrics(bars_df: DataFrame) -> DataFrame:
    """Add all columns of the returns and rolling-window models to the bars."""
    # Pack unused prices into a struct: each window operator decodes and re-encodes every
    # high-precision decimal in a row, but copies a struct as is.
    passthrough_columns = [
        name for name in PRICES if name in bars_df.columns and name != "close_price"
    ]
    metrics_df = with_trend_metrics(
        with_returns(bars_df.withColumn("_prices", struct(*passthrough_columns)))
    )
    return metrics_df.withColumns(
        {name: col("_prices")[name] for name in passthrough_columns}
    ).drop("_prices")


def get_latest_bars(bars_df: DataFrame) -> DataFrame:
    """Return each ticker's most recent bars, enough to compute all metrics for the latest one."""
    recency_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    ranked_df = bars_df.withColumn("_age", row_number().over(recency_window))
    return ranked_df.where(col("_age") <= DAILY_TREND.bars_needed).drop("_age")


def daily_returns(bars_df: DataFrame) -> DataFrame:
    """Build the returns model: each bar with its return and previous session's date and close."""
    return with_returns(bars_df).select(*RETURN_COLUMNS)


def rolling_windows(bars_df: DataFrame) -> DataFrame:
    """Build the rolling-window model: each bar with its trailing metrics."""
    return with_metrics(bars_df).select(*ROLLING_COLUMNS)


def filter_valid_returns(bars_df: DataFrame) -> DataFrame:
    """Return ticker, date and daily return, excluding null returns and likely stock splits."""
    return (
        with_returns(bars_df)
        .where(is_valid_return("daily_return"))
        .select(*BAR_KEY, "daily_return")
    )


def weekly_trend(
    weekly_bars_df: DataFrame, spec: TrendSpec = WEEKLY_TREND
) -> DataFrame:
    """Compute long-term trend metrics from weekly bars, as the daily history is too short."""
    window = Window.partitionBy("ticker").orderBy("week_start")
    close = col("close_price")
    returns_df = weekly_bars_df.withColumn(
        spec.returns, fractional_change(lag(close).over(window), close)
    )
    return with_trend_metrics(returns_df, spec, window).select(
        "ticker",
        "week_start",
        spec.index,
        "close_price",
        spec.returns,
        *spec.averages,
        spec.volatility,
        spec.flag,
    )
